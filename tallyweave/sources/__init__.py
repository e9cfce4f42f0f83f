"""Data sources and sinks: input tables, text files, output stores and scratch storage."""
