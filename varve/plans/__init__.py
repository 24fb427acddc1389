"""Batch jobs that read from and write to lake tables."""
