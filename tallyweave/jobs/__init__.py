"""Batch jobs that write their results to a store: text reports and incremental loads."""
