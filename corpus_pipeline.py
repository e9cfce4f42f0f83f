"""Convert raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
only the columns of ``documents``. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from tallyweave.llm.language import UNDETERMINED, fit_profiles, identify_languages
from tallyweave.llm.mixing import apply_mix
from tallyweave.llm.near_duplicates import drop_near_duplicates
from tallyweave.llm.personal_data import find_personal_data
from tallyweave.llm.queries import pack_with_checksums, plan_standard_mix
from tallyweave.llm.tables import read_documents
from tallyweave.session import build_session
from tallyweave.sources.scratch import materialize, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A sentence in a known language scores about 0.4. Other scripts, gibberish and one- or two-word texts score below
# this threshold.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop documents that match no profile.

    Texts that are null or contain no letters are dropped. If no document is labelled, all are dropped. A missing
    ``lang`` is filled with the predicted language.
    """
    scored = identify_languages(docs, fit_profiles(docs))
    matched = scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return matched.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping one row with the lowest id per cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the masked texts. No rows are dropped."""
    n_chars = when(size("spans") > 0, length("masked_text")).otherwise(col("n_chars"))
    masked = find_personal_data(docs).withColumns(
        {"text": col("masked_text"), "n_chars": n_chars}
    )
    return masked.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix. Texts with no words are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix(docs, plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its chunks with their ids and sequence positions."""
    return pack_with_checksums(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized final result.

    Each stage's result is written as Parquet to the shared checkpoint folder. If ``output`` is given, the final
    result is written to that new folder instead.
    """
    *intermediate_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    docs = read_documents(spark, sf_dir)
    for stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(final_stage(spark, docs, sf_dir), output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
