"""larder: recipe-feed and ingredient-price analytics on Apache Spark.

The package is a library of DataFrame transformations and batch/streaming
jobs.  Column expressions live in ``larder.functions``, DataFrame-to-DataFrame
operators in ``larder.operators``, readers and writers in ``larder.sources``,
named end-to-end queries and jobs in ``larder.plans`` and Structured Streaming
jobs in ``larder.streaming``.
"""

__version__ = "0.1.0"
