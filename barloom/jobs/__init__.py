"""Batch jobs that read from and write to a warehouse. Every job is safe to rerun after an interruption."""
