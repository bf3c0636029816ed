"""Batch jobs that write results: the report, the producer, merges and the dashboard."""
