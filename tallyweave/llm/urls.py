"""URL filters: a few hand-written rules, and a learned classifier for the URLs that no rule fits.

The classifier is logistic regression on hashed character n-grams, so it also knows hosts that it never saw by the
words inside their names. Host and path have separate features, each scaled to length 1, so that a long path
neither hides a bad host nor adds up to a block by chance.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    exp,
    expr,
    from_json,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyweave.llm.columns import bind_once, or_empty, with_struct_fields
from tallyweave.sources.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
FEATURES_PER_PART = 1 << 17

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlClassifier:
    """The weight of each hashed feature that has one, and the intercept, on the scale of the log odds of a block."""

    weights: Mapping[int, float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        log_odds = lit(self.intercept)
        if self.weights:
            log_odds += sum(
                bind_once(features, self._weighted_sum)
                for features in _hash_ngram_features(host, path)
            )
        return 1 / (1 + exp(-log_odds))

    def _weighted_sum(self, features: Column) -> Column:
        table = expr(
            "map("
            + ", ".join(
                f"{feature}, {weight!r}d" for feature, weight in self.weights.items()
            )
            + ")"
        )
        weighted = F.filter(features, lambda feature: feature.isin(list(self.weights)))
        return aggregate(
            weighted, lit(0.0), lambda total, feature: total + table[feature]
        ) * _normalized_feature_value(features)


def fit_url_classifier(labelled: DataFrame, penalty: float = 0.01) -> UrlClassifier:
    """Learn from all rows of ``(url, blocked)``. Rows with a null in either are ignored.

    Half of the ``penalty`` is L1, which leaves most n-grams no weight, so unfamiliar URLs do not add up noise.
    If all examples have one outcome, every URL gets it; without examples, every URL is allowed.
    """
    complete = labelled.dropna(subset=["url", "blocked"])
    features = _to_sparse_vector(*_parse_host_and_path("url"))
    examples = complete.select(
        features.alias("features"), col("blocked").cast("double").alias("label")
    )
    examples, measured = materialize_with_metrics(
        examples.hint("rebalance"), blocked=zeroifnull(avg("label"))
    )
    if measured["blocked"] in (0, 1):
        return UrlClassifier({}, math.inf if measured["blocked"] else -math.inf)
    model = LogisticRegression(
        regParam=penalty, elasticNetParam=0.5, tol=1e-3, family="binomial"
    ).fit(examples)
    weights = enumerate(model.coefficients.toArray().tolist())
    return UrlClassifier(
        {feature: weight for feature, weight in weights if weight}, model.intercept
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``, without a shuffle.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; the path follows it up
    to ``?`` or ``#``. Both are empty if the url is null or has no ``://``. The longest rule that fits decides, and
    of equally long ones the first. Where none fits, a probability above ``threshold`` blocks.
    """
    host, path = _parse_host_and_path("url")
    parsed = with_struct_fields(pages, struct(host.alias("host"), path.alias("path")))
    rule = _longest_matching_rule(rules)

    def judged(probability: Column) -> Column:
        verdict = coalesce(
            rule["verdict"], when(probability > threshold, BLOCK).otherwise(ALLOW)
        )
        return struct(
            rule["name"].alias("rule"),
            probability.alias("block_probability"),
            verdict.alias("verdict"),
        )

    return with_struct_fields(
        parsed,
        bind_once(classifier.block_probability(col("host"), col("path")), judged),
    )


def _parse_host_and_path(url: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def if_fitting(rule: Rule) -> Column:
        on_host = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        outcome = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(on_host & col("path").startswith(rule.path), outcome)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(if_fitting, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _hash_ngram_features(*parts: Column) -> list[Column]:
    """For each part of a URL, the distinct features of its n-grams, from a range of numbers that is the part's own."""

    def of_part(number: int, part: Column) -> Column:
        marked = concat(lit("^"), lower(part), lit("$"))
        grams = concat(
            *(
                regexp_extract_all(marked, lit(f"(?s)(?=(.{{{n}}}))"), 1)
                for n in GRAM_LENGTHS
            )
        )
        first = number * FEATURES_PER_PART
        return array_distinct(
            transform(grams, lambda gram: first + pmod(F.hash(gram), FEATURES_PER_PART))
        )

    return [of_part(number, part) for number, part in enumerate(parts)]


def _normalized_feature_value(features: Column) -> Column:
    """The value of each feature of a part, which gives the part length 1."""
    return 1 / sqrt(greatest(size(features), lit(1)))


def _to_sparse_vector(*parts: Column) -> Column:
    """All features as an MLlib vector. SQL has no constructor for one, but can read one from JSON."""
    features = _hash_ngram_features(*parts)
    vector = struct(
        lit(0).alias("type"),
        lit(len(parts) * FEATURES_PER_PART).alias("size"),
        sort_array(concat(*features)).alias("indices"),
        concat(
            *(
                array_repeat(_normalized_feature_value(some), size(some))
                for some in features
            )
        ).alias("values"),
    )
    return from_json(
        to_json(struct(vector.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
