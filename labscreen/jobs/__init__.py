"""Batch jobs that write tables and exports to caller-provided locations."""
