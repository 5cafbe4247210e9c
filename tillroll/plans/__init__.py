"""Batch jobs.

Most jobs consist of two functions: a DataFrame transformation, for composition and testing, and an
entry point that takes ``(spark, data_dir)``, reads the input tables and returns the final result. Jobs
that write output also take an ``output_dir``. ``steps`` contains the transformations shared across jobs.

Jobs that can be expressed in SQL have a companion ``.sql`` file that computes the same result in DuckDB.
"""
