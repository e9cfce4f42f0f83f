"""Machine learning models. A fitted model is one or two plain tables, stored and queried like any other data."""
