"""Tests PII detection against reference regexes and handwritten cases. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from tallyweave.llm import queries
from tallyweave.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    write_input_table,
    make_documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import read_column


def extract_digits(span: str) -> list[int]:
    return [int(character) for character in span if character.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            sum(extract_digits(str(digit << index % 2)))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span: 12 <= len(extract_digits(span)) <= 19
        and is_luhn_valid(extract_digits(span)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def compute_reference_result(text: str | None) -> tuple:
    spans_by_kind = [
        [
            (match.start(), index, f"{kind}:{match.start()}:{match.end()}")
            for match in matches
            if is_valid(match[0])
        ]
        for index, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for matches in [re.finditer(pattern, text or "")]
    ]
    serialized_spans = ",".join(span for *_, span in sorted(sum(spans_by_kind, [])))
    return (
        *map(len, spans_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_high_confidence_detectors_match_reference_regexes(
    spark, small_tables, tmp_path
):
    rng = random.Random(1)
    fragments = [
        *"0123456789..- +@a_(é\U0001f600\n",
        "0000",
        "0255.",
        "256",
        "1.2.3.4",
        "x@y.z",
        "+1 555",
        " version ",
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0000 0000 0000",
        *random_texts,
        *read_column(small_tables, "documents", "text"),
    ]
    expected = [
        (doc_id, *compute_reference_result(text)) for doc_id, text in enumerate(texts)
    ]
    assert all(any(row[index] for row in expected) for index in range(1, 5))
    assert_rows(
        queries.personal_data_spans(
            spark, write_input_table(make_documents(spark, texts), tmp_path)
        ).drop("spans"),
        expected,
    )


MASKING_CASES = {
    None: None,
    "": "",
    "\U0001f600 ann@mail.example, 192.0.2.7.": "\U0001f600 [EMAIL], [IP].",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
    "DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432": "[IBAN] or [IBAN]",
    "4111 1111 1111 1111 12/29": "[EMBEDDED_CARD] 12/29",
    "+1 (202) 555-0143 4111111111111111": "[EMBEDDED_PHONE] [EMBEDDED_CARD]",
    "to rené.müller@mail.example": "to [ACCENTED_EMAIL]",
    "GB83WEST12345698765432": "GB83WEST12345698765432",
    "from 2001:db8::17, not 1234:56:78": "from [IPV6], not 1234:56:78",
    "Call (202) 555-0143": "Call [LOCAL_PHONE]",
    "Part 202-555-0143": "Part 202-555-0143",
    "SSN 078-05-1120, SSN 000-05-1120": "SSN [SSN], SSN 000-05-1120",
    "born 29.02.1980, not 29.02.1981": "born [BIRTH_DATE], not 29.02.1981",
    "opened 1980-02-29": "opened 1980-02-29",
    'token = "0123456789abcdef0123456789"': 'token = "[CREDENTIAL]"',
    "key commit 0123456789abcdef0123456789": "key commit 0123456789abcdef0123456789",
    "+192.168.100.200 overlaps": "[PHONE] overlaps",
}


def test_masking_uses_checksums_and_context(spark):
    assert_rows(
        find_personal_data(make_documents(spark, MASKING_CASES)).select(
            "text", "masked_text"
        ),
        MASKING_CASES.items(),
    )


def test_context_keywords_adjust_score(spark):
    texts = [
        "192.0.2.1",
        "client 192.0.2.1",
        "192.0.2.1 version",
        f"client {'.' * 60} 192.0.2.1",
    ]
    scores = collect_rows(
        find_personal_data(make_documents(spark, texts)).selectExpr("spans[0].score")
    )
    assert scores == [(0.7,), (1.0,), (0.5,), (0.7,)]


@pytest.mark.parametrize(
    "filler",
    [LONG_TEXT, "a" * 10**6, "7" * 10**6, "1." * 10**5],
    ids=lambda text: text[:2],
)
def test_masks_pii_at_end_of_long_text(spark, filler):
    result = find_personal_data(
        make_documents(spark, [f"{filler} 300.1.1.1 ann@mail.example"])
    )
    assert result.first()["masked_text"].endswith(" 300.1.1.1 [EMAIL]")


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["ann@mail.example"]), "spans", "masked_text"
    )
    assert_rows(
        find_personal_data(docs.union(docs)).select("masked_text", "row"),
        [("[EMAIL]", "extra")] * 2,
    )
    assert find_personal_data(docs.limit(0)).isEmpty()
