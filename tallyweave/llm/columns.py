"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("bigint")


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(expr), func)[0]


def ngram_hashes(tokens: Column, width: int) -> Column:
    """Return a 64-bit hash of each n-gram of ``width`` tokens, in order. Empty if there are too few tokens."""

    def hash_ngrams(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, greatest(size(hashes) - width + 1, lit(0)))
        return transform(
            starts,
            lambda first, i: xxhash64(first, *(hashes[i + j] for j in range(1, width))),
        )

    return bind_once(transform(tokens, lambda token: xxhash64(token)), hash_ngrams)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    The fields are expanded by a generator, so the struct is evaluated once regardless of downstream filters
    or projections.
    """
    fields = inline(array(struct))
    return df.select(*columns_except(df, *df.select(fields).columns), fields)


def columns_except(
    df: DataFrame, *excluded: str, within: str | None = None
) -> list[Column]:
    """Return the columns of ``df`` except ``excluded``, reading them from the struct column ``within`` if given."""
    remaining_cols = df.drop(*excluded).columns
    if within:
        return [col(within)[name].alias(name) for name in remaining_cols]
    return [col("`" + name.replace("`", "``") + "`") for name in remaining_cols]
