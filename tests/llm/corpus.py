"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyweave.llm.tables import DOCUMENTS_SCHEMA
from tests.support.tables import create_df


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by generated ones."""
    words = split_words(text)
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "  two\vwords\n",
    "two words",
    "no\u00a0break\u2003space \x1c \x85 stays",
    "École école \U0001f600 e\u0301 \x00 İ",
    "12 34 #*$%&|<> -- 56",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a " * 30,
]
LONG_TEXT = "\n".join(generate_text(line, 500) for line in range(120))


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], source: str | None = "site"
) -> DataFrame:
    """Create a DataFrame of English documents from the texts, with IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others likely to collide with an operator's internal columns."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in {*names, "row", "n", "col", "pos", "a.b c"}
        ),
    )


def write_input_table(df: DataFrame, directory: Path, name: str = "documents") -> str:
    pq.write_table(df.toArrow(), directory / f"{name}.parquet")
    return str(directory)
