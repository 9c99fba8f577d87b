"""Readers and writers for feeds, API responses, JSON files, Parquet tables and databases."""
