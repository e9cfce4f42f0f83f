"""Operators that prepare a corpus for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text``. Null text is treated as an empty string.
- A word is a sequence of characters other than space, tab, LF, vertical tab, form feed and CR.
- Operators that add columns overwrite input columns of the same name and preserve the rest.
- Empty input produces an empty result with the usual output schema.
"""
