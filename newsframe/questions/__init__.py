"""Batch question answering: intent classification, routing, context retrieval and generation."""
