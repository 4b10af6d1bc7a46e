"""Batch jobs that read from and write to the lake; each is safe to rerun after an interruption."""
