"""Entry points that run each job and report against a directory of input tables.

Each function takes `(spark, tables_dir)` and returns a DataFrame. Jobs that write output use a new
directory under `spark.checkpoint.dir`; use `creditloom.plans` and `creditloom.streaming` to choose
the output path. The `sql` directory contains equivalent DuckDB queries used by the tests.
"""
