"""Spark query plan utilities shared by the operators: checkpointing, iteration, row numbering and skew-safe joins."""
