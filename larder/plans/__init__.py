"""Named queries and jobs that read a folder of tables and return a DataFrame."""
