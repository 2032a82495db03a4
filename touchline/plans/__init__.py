"""Football jobs composed from the operators.

A job is a function of `(spark, source_dir)` that returns a DataFrame. Jobs that also write tables
take an `output_dir`, which defaults to a new folder under `spark.checkpoint.dir`. Each `sql` folder
contains DuckDB reference queries for its package's jobs, which the tests compare results against.
"""
