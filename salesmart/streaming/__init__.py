"""Structured Streaming jobs that incrementally maintain tables matching the output of the batch jobs."""
