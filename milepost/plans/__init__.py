"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the directory of input tables. Queries that write tables or run streams use a new
scratch directory and return the data they wrote.
"""
