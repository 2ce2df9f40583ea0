"""Structured Streaming jobs, job groups and micro-batch processing steps."""
