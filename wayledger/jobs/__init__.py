"""Batch jobs that write to a warehouse. Each is safe to rerun, even after an interruption."""
