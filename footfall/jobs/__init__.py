"""Batch jobs that read inputs and write outputs. Each is safe to rerun after a failure."""
