"""Spark jobs for word counts, web log statistics, purchase sequences and friend graphs."""

__version__ = "0.2.0"
