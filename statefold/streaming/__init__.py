"""Structured Streaming jobs. Each stores its tables and checkpoint in one directory and can be restarted from it."""
