"""Batch jobs that write to a store. Each can be rerun after an interruption without creating duplicate rows."""
