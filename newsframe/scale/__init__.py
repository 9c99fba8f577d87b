"""Partitioning, skew handling and fault tolerance utilities shared by all operators."""
