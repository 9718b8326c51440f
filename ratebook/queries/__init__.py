"""Predefined queries. Each takes `(spark, folder)` and returns a DataFrame.

The folder is either a store or a directory with one `<table>.parquet` per table, and is never
modified. Queries that run a job use a sandbox store in scratch space to preview its output. To
persist the result, run the corresponding `ratebook.plans` job on your own store.

Queries that can be expressed in plain SQL have a DuckDB equivalent in `sql/<name>.sql`.
"""
