"""End-to-end jobs over the input tables. Each is a function of ``(spark, data_dir, ...)`` that returns a DataFrame.

Jobs that write tables take an ``out_dir``. Each module has a companion ``<module>_sql`` with DuckDB reference queries,
which the tests use to verify the jobs' results.
"""
