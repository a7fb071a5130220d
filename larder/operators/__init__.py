"""DataFrame-to-DataFrame operators over the recipe feed, store and prices."""
