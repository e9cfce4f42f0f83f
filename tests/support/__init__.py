"""Shared test data, pure Python reference implementations and assertion helpers."""
