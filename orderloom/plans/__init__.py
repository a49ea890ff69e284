"""Batch jobs and reports.

Each job is a function that takes DataFrames, tables and paths. Its ``run_*`` entry point takes
``(spark, data_dir)`` and runs it on the tables in that directory, writing only to scratch space.
``sql/`` contains DuckDB reference queries, which the tests compare with the job outputs.
"""
