"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a warehouse or a plain directory of ``<table>.parquet`` datasets. Queries
never modify it: a query that writes does so on a scratch branch and returns the written
data. The ``.sql`` file next to a query is a minimal reference implementation in DuckDB
SQL, which the tests compare results against.
"""
