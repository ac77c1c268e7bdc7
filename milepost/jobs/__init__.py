"""Batch jobs that write tables or files. Each is safe to retry after a failure."""
