"""Batch jobs that write output. Each is safe to rerun after an interruption."""
