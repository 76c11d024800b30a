"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of Parquet tables. Each module has a companion ``<module>_sql`` with
reference SQL for its queries. That SQL is not designed to scale; the tests run it in DuckDB and
compare the results.
"""
