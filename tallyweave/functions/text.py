"""Split lines into words or fields.

Free text is split into *words* on five whitespace characters. Records (log lines, purchase sequences and
friend lists) are split into *fields* on spaces only, so a tab is treated as part of a field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    split,
    substring_index,
)

# Words are delimited by space, tab, LF, CR or form feed, but not by vertical tab or non-breaking space.
WORD_PATTERN = r"[^ \t\n\r\f]+"
# Matches everything from the first to the last Unicode letter, mark or number.
WORD_CORE_PATTERN = r"(?s)[\p{L}\p{M}\p{N}](?:.*[\p{L}\p{M}\p{N}])?"


def split_words(line: Column | str) -> Column:
    """Split the line into words, preserving order, case and punctuation."""
    return regexp_extract_all(line, lit(WORD_PATTERN), 0)


def fields(line: Column | str) -> Column:
    """Return the line's fields in order, ignoring leading, trailing and repeated spaces."""
    return array_remove(split(line, " "), "")


def first_field(line: Column | str) -> Column:
    """Return the first field without splitting the line, or an empty string for a blank line."""
    return substring_index(ltrim(line), " ", 1)


def last_field(line: Column | str) -> Column:
    """Return the last field without splitting the line, or an empty string for a blank line."""
    return substring_index(rtrim(line), " ", -1)


def normalize_word(word: Column | str) -> Column:
    """Lowercase the word and strip surrounding punctuation. A punctuation-only word becomes an empty string."""
    return lower(regexp_extract(word, WORD_CORE_PATTERN, 0))
