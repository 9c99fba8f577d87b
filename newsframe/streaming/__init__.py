"""Structured Streaming jobs.

Each job takes streaming DataFrames, table paths and a checkpoint location, and returns the started
query. It processes all available data and stops, or keeps running if `every` sets a trigger
interval. Jobs whose results depend on row order take an input directory and read it themselves.

Late rows are never dropped, so no job uses a watermark. State that must be kept indefinitely, such
as seen URLs, is held in tables rather than the state store, and each batch updates a table in a
single labelled commit. A job can therefore restart from any point without data loss or duplicates.
These tables are hash-partitioned on their lookup key, so a batch reads only the buckets it needs.
"""
