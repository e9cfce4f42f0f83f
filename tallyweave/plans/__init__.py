"""Predefined queries over the input tables.

Each query takes a SparkSession and the input table folder, and returns a DataFrame. Queries that persist
data also accept an ``output`` folder, which defaults to scratch space. Where a result can be expressed in SQL,
a ``*_SQL`` constant next to the function gives a DuckDB reference query written directly from the definition.
"""
