"""Named queries: functions of (spark, data_dir) that read the catalogue tables.

Each module also holds reference SQL (DuckDB dialect, over views named after
the tables) for the queries whose result SQL can state exactly; the tests
compare the Spark result with it.
"""
