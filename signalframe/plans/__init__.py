"""Studies and jobs composed from operators, models and sources.

Functions taking ``(spark, data_dir)`` read the standard tables in a data directory and return their result, writing
any files to a new temporary directory. The ``run_*`` jobs take their inputs and output directories as arguments.
A companion ``<module>_sql`` module provides the equivalent DuckDB queries, which tests use as a reference.
"""
