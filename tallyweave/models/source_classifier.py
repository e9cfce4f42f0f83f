"""Multinomial naive Bayes classifier that predicts a line's source from its words.

MLlib's implementation holds a dense word-by-source matrix in every task. Here the model is a sparse table
joined to the words, so the vocabulary size is not limited.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    ln,
    log1p,
    map_from_entries,
    min_by,
    posexplode_outer,
    struct,
)

from tallyweave.operators.grouping import grand_total, join_skewed_lookup
from tallyweave.operators.words import tokenize
from tallyweave.sources.scratch import materialize
from tallyweave.sources.store import Store, Table

WORD_EVIDENCE = Table("word_evidence", "word string, evidence map<string, double>")
SOURCES = Table("sources", "source string, log_prior double, log_unseen double")
# Scores within this tolerance of the maximum are tied. Ties go to the source name that sorts first.
TIE_TOLERANCE = 1e-6


def fit(store: Store, lines: DataFrame) -> None:
    """Fit the model with add-one smoothing on lines that have at least one word and a non-null ``source``.

    A word's log probability given a source is the source's ``log_unseen`` plus the word's ``evidence`` for it.
    """
    labelled_tokens = tokenize(lines.filter("source is not null"))
    counts = materialize(
        labelled_tokens.groupBy("word", "source").agg(
            count("*").alias("n"), expr("count_if(pos = 0) as n_lines")
        )
    )
    evidence = map_from_entries(collect_list(struct("source", log1p("n"))))
    vocabulary = store.replace(
        WORD_EVIDENCE, counts.groupBy("word").agg(evidence.alias("evidence"))
    )

    totals = counts.groupBy("source").agg(
        F.sum("n").alias("n"), F.sum("n_lines").alias("n_lines")
    )
    log_prior = ln(col("n_lines") / grand_total(counts, "n_lines"))
    log_unseen = -ln(col("n") + grand_total(vocabulary, lit(1)))
    store.publish(
        SOURCES, totals.withColumns({"log_prior": log_prior, "log_unseen": log_unseen})
    )


def predict(store: Store, lines: DataFrame) -> DataFrame:
    """Return ``(line_id, predicted_source, log_score)`` for each line with at least one word.

    Out-of-vocabulary words are ignored. A source that shares no words with a line gets a baseline score that
    depends only on the line's in-vocabulary word count. Baselines are computed once per distinct count, which
    avoids a cross join between lines and sources.
    """
    sources = store.read(SOURCES)
    words = join_skewed_lookup(
        tokenize(lines.select("line_id", "line")),
        store.read(WORD_EVIDENCE),
        ["word"],
        "left",
    )
    evidence = materialize(
        words.select(
            "line_id", posexplode_outer("evidence").alias("entry", "source", "evidence")
        )
        .groupBy("line_id", "source")
        .agg(
            F.sum("evidence").alias("evidence"), expr("count_if(entry = 0) as n_known")
        )
    )
    lengths = evidence.groupBy("line_id").agg(F.sum("n_known").alias("n_known"))
    matched_scores = join_skewed_lookup(
        evidence.drop("n_known").join(lengths, "line_id"), sources, ["source"]
    ).selectExpr(
        "line_id", "source", "log_prior + n_known * log_unseen + evidence as log_score"
    )
    baseline_scores = join_skewed_lookup(
        lengths, _best_baseline_scores(lengths, sources), ["n_known"]
    ).drop("n_known")
    scores = (
        matched_scores.unionByName(baseline_scores)
        .groupBy("line_id", "source")
        .agg(F.max("log_score").alias("log_score"))
    )
    return (
        _filter_top_scores(scores, "line_id")
        .groupBy("line_id")
        .agg(
            F.min("source").alias("predicted_source"),
            min_by("log_score", "source").alias("log_score"),
        )
    )


def _best_baseline_scores(lengths: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the top baseline scores for each line length as ``(n_known, source, log_score)``.

    Lines totalling N words have fewer than sqrt(2N) + 1 distinct lengths, so the collected set stays small.
    """
    distinct_lengths = lengths.agg(collect_set("n_known")).scalar()
    source_lengths = sources.withColumn("lengths", distinct_lengths).withColumn(
        "n_known", explode("lengths")
    )
    scores = source_lengths.selectExpr(
        "n_known", "source", "log_prior + n_known * log_unseen as log_score"
    )
    return _filter_top_scores(scores, "n_known")


def _filter_top_scores(scores: DataFrame, key: str) -> DataFrame:
    score_gap = expr(f"max(log_score) over (partition by {key}) - log_score")
    return (
        scores.withColumn("behind", score_gap)
        .filter(col("behind") <= TIE_TOLERANCE)
        .drop("behind")
    )
