"""Predefined queries over a dataset directory, each a function of `(spark, data_dir)`.

The directory contains the tables in `schemas.DATASET_SCHEMAS` and is treated as read-only. Queries
that write data use a new scratch directory, with stores seeded from the dataset, and return the
data they read back. The companion `*_sql.py` modules define the exact expected results in DuckDB
SQL for the tests.
"""
