"""Batch jobs that read their input, write results to an output directory and return the primary result."""
