"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive in a directory."""
