"""Batch jobs that read tables, run operators, and write and verify the output tables."""
