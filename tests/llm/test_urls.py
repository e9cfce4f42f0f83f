"""Tests URL rules on handwritten cases and the classifier on held-out URLs. All URLs are synthetic."""

import pytest

from tallyweave.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    fit_url_classifier,
    classify_urls,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import assert_rows
from tests.support.tables import create_df

SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(BLOCK, "test", "/"),
    Rule(ALLOW, "a.test", "/en/"),
    Rule(BLOCK, "test", "/en/ab"),
    Rule(BLOCK, "b", ""),
]


def make_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    """Return a balanced set of allowed and blocked URLs. Blocked URLs have a gambling keyword in the host or path."""
    templates = [
        "{0}.example/{1}",
        "{0}casino.example/{1}",
        "{0}-{1}.example/",
        "{0}.example/{1}/jackpot",
    ]
    return [
        ("https://" + templates[n % 4].format(*generate_text(n, 2).split()), n % 2 == 1)
        for n in seeds
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_url_classifier(
        create_df(
            spark,
            [
                *make_labelled_urls(range(400)),
                (None, True),
                ("https://a.example/", None),
            ],
            SCHEMA,
        )
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("a.test/en/", "", "", None, ALLOW),
        ("http://A.Test/en/x?y#z", "a.test", "/en/x", "a.test/en/", ALLOW),
        ("http://www.a.test/en/abc", "www.a.test", "/en/abc", "a.test/en/", ALLOW),
        ("http://nota.test/en/", "nota.test", "/en/", "test/", BLOCK),
        ("http://a.test/EN/", "a.test", "/EN/", "test/", BLOCK),
        ("http://a.test?next=http://b/", "a.test", "", None, ALLOW),
        ("://b#/en/", "b", "", "b", BLOCK),
        ("x://É.test:80/a\nb", "É.test:80", "/a\nb", None, ALLOW),
    ]
    pages = create_df(spark, [row[:1] for row in expected], "url string")
    assert_rows(
        classify_urls(pages, UrlClassifier({}, -1.0), RULES).drop("block_probability"),
        expected,
    )


def test_classifier_accuracy_on_held_out_urls(spark, classifier):
    predictions = classify_urls(
        create_df(spark, make_labelled_urls(range(1_000, 1_400)), SCHEMA), classifier
    )
    assert predictions.filter("blocked = (verdict = 'block')").count() >= 396


def test_rules_override_classifier_and_extra_columns_are_preserved(spark, classifier):
    long_urls = [
        f"http://{name}.example/{generate_text(1, 20_000)}"
        for name in ("plain", "casino")
    ]
    urls = [
        "http://casino.a.test/en/",
        *["http://casino.example/"] * 2,
        None,
        *long_urls,
    ]
    pages = create_df(spark, enumerate(urls), "id int, url string")
    pages = with_conflicting_columns(
        pages, "host", "verdict", "features", "probability"
    )
    predictions = classify_urls(pages, classifier, RULES).select(
        "id", "verdict", "features", "probability", "`a.b c`"
    )
    expected_verdicts = [ALLOW, BLOCK, BLOCK, ALLOW, ALLOW, BLOCK]
    assert_rows(
        predictions,
        [
            (n, verdict, "extra", "extra", "extra")
            for n, verdict in enumerate(expected_verdicts)
        ],
    )
    assert classify_urls(pages.limit(0), classifier, RULES).isEmpty()


@pytest.mark.parametrize(
    "examples, verdict", [([], ALLOW), ([("http://a.example/", True)], BLOCK)]
)
def test_empty_or_single_class_training_data_gives_constant_predictions(
    spark, examples, verdict
):
    model = fit_url_classifier(create_df(spark, examples, SCHEMA))
    assert_rows(
        classify_urls(
            create_df(spark, make_labelled_urls(range(2)), SCHEMA), model
        ).select("verdict"),
        [(verdict,)] * 2,
    )
