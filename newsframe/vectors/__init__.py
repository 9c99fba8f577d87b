"""Embedding, nearest-neighbour search and the analyses built on them.

Spark handles partitioning, shuffling and ranking; NumPy does the matrix multiplication within each
task.
"""
