"""Batch jobs that read an export and write their results. Each is safe to rerun after an interruption."""
