"""Detect and mask personally identifiable information (PII).

For each kind of PII, a regular expression finds candidate spans and a validator checks them, using a checksum where
one exists. A valid span starts with its recognizer's base score, which nearby context words raise or lower. Kinds
prone to false positives, such as dates of birth, start below the threshold and so require a supporting context word.

All patterns run in linear time, even on long runs of letters or digits.
"""

import datetime
import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from tallyweave.llm.columns import with_struct_fields
from tallyweave.llm.workers import decode_texts, prepare_workers, iter_text_chunks

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 48
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit invoice isbn order release serial sku tracking version".split()
)

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
    ]
)
_FINDINGS_TYPE = pa.struct(
    [("spans", pa.list_(_SPAN_TYPE)), ("masked_text", pa.string())]
)
_CONTEXT_WORD = regex.compile(r"\p{L}+")
_NOT_DIGIT = regex.compile(r"[^0-9]+")
_SIXTEEN_DIGITS = r"[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3}"
_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_EMAIL_WORDS = "contact correo courriel email mail mailto"
_PHONE_WORDS = "call fax mobile phone tel telefon teléfono téléphone telephone"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Pattern-based detector for one kind of PII.

    ``clue`` is an RE2 prefilter that must match every text containing a valid span. It allows most texts to be
    skipped in native code. ``context`` is a space-separated list of lowercase words that boost the score.
    """

    kind: str
    pattern: str
    clue: str
    confirms: Callable[[str], bool]
    score: float
    context: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost non-overlapping match that passes validation."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                context = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                nearby_words = set(_CONTEXT_WORD.findall(context.lower()))
                score_delta = CONTEXT_BOOST * bool(
                    nearby_words & set(self.context.split())
                ) - CONTEXT_PENALTY * bool(nearby_words & NEGATIVE_CONTEXT_WORDS)
                yield Span(
                    self.kind, start, end, round(min(self.score + score_delta, 1.0), 6)
                )


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_card(span: str) -> bool:
    digits = _NOT_DIGIT.sub("", span)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(span: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", span)) <= 15


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6(span: str) -> bool:
    return _can_parse(ipaddress.IPv6Address, span)


def _is_date(span: str) -> bool:
    a, b, c = map(int, _NOT_DIGIT.split(span))
    candidates = (a, b, c), (c, b, a), (c, a, b)
    return any(
        year >= 1900 and _can_parse(datetime.date, year, month, day)
        for year, month, day in candidates
    )


def _looks_random(span: str) -> bool:
    return (
        len(set(span)) >= 10
        and any(map(str.isdigit, span))
        and any(map(str.isalpha, span))
    )


def _can_parse(parse: Callable, *args: object) -> bool:
    try:
        parse(*args)
    except ValueError:
        return False
    return True


# These base scores are high enough that the context penalty cannot push them below MIN_SCORE.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        confirms=bool,
        score=0.9,
        context=_EMAIL_WORDS,
    ),
    Recognizer(
        "ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=r"[0-9]\.[0-9]+\.[0-9]",
        confirms=_is_ipv4,
        score=0.7,
        context="address client host ip login server",
    ),
    Recognizer(
        "card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        clue=r"[0-9](?:[ -]?[0-9]){11}",
        confirms=_is_card,
        score=0.75,
        context=_CARD_WORDS,
    ),
    Recognizer(
        "phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        confirms=_is_phone,
        score=0.7,
        context=_PHONE_WORDS,
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    # Next to another number, such as an expiry date, the patterns above match too many digits and fail validation.
    Recognizer(
        "embedded_card",
        pattern=rf"(?<=[0-9][ -]){_SIXTEEN_DIGITS}(?![0-9])|(?<![0-9]){_SIXTEEN_DIGITS}(?=[ -][0-9])",
        clue=r"[0-9](?:[ -]?[0-9]){16}",
        confirms=_is_card,
        score=0.55,
        context=_CARD_WORDS,
    ),
    Recognizer(
        "embedded_phone",
        pattern=r"\+[0-9]{1,3} \(?[0-9]{2,4}\)?[ -][0-9]{3}-[0-9]{4}(?=[ ().-]{1,4}[0-9])",
        clue=r"\+[0-9]",
        confirms=_is_phone,
        score=0.6,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "accented_email",
        pattern=r"(?<![\p{Latin}0-9._%+-])[\p{Latin}0-9._%+-]++@[\p{Latin}0-9-]++(?:\.[\p{Latin}0-9-]++)++",
        clue="@",
        confirms=lambda span: not span.isascii(),
        score=0.8,
        context=_EMAIL_WORDS,
    ),
    Recognizer(
        "iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?![A-Z]{3})[A-Z0-9]{1,3})?)\b",
        clue=r"[A-Z]{2}[0-9]{2}",
        confirms=passes_mod_97,
        score=0.8,
        context="account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ipv6",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        clue=r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]{0,4}:",
        confirms=_is_ipv6,
        score=0.6,
        context="address client host ip ipv login server",
    ),
    Recognizer(
        "local_phone",
        pattern=r"(?<![\w+-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        clue=r"[0-9]{3}[ .-][0-9]{4}",
        confirms=_is_phone,
        score=0.3,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue=r"[0-9]{3}-[0-9]{2}-",
        confirms=_is_ssn,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        "birth_date",
        pattern=r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        clue=r"[0-9][./-][0-9]{1,2}[./-][0-9]",
        confirms=_is_date,
        score=0.2,
        context="birth birthday born dob geboren geburtsdatum nacimiento naissance",
    ),
    Recognizer(
        "credential",
        pattern=r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        clue=r"[0-9][A-Za-z0-9_-]{9}|[A-Za-z0-9_-]{10}[0-9]",
        confirms=_looks_random,
        score=0.3,
        context="apikey bearer key passwd password secret token",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan each document's full ``text`` for PII and add ``spans`` and ``masked_text`` columns.

    ``spans`` lists the ``(kind, start, end, score)`` matches scoring at least ``min_score``, sorted by start offset
    and then by recognizer order. Offsets are zero-based code point positions, and ``end`` is exclusive. In
    ``masked_text``, each span is replaced with a placeholder for its kind, such as ``[EMAIL]``. Spans of different
    kinds may overlap, in which case they share the first span's placeholder.

    Null or empty texts have no spans and are left unchanged. Duplicate rows produce identical results.
    """

    def scan_chunk(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary())
        indices = pc.indices_nonzero(
            pc.match_substring_regex(raw, "|".join(r.clue for r in recognizers))
        )
        candidates = raw.take(indices)
        prefilter_masks = zip(
            *(
                pc.match_substring_regex(candidates, r.clue).to_pylist()
                for r in recognizers
            )
        )

        findings: list[tuple] = [([], None)] * len(texts)
        for index, text, mask in zip(
            indices.to_pylist(), decode_texts(candidates), prefilter_masks
        ):
            matches = (
                span
                for recognizer in compress(recognizers, mask)
                for span in recognizer.spans(text)
            )
            if spans := sorted(
                (span for span in matches if span.score >= min_score),
                key=lambda span: span.start,
            ):
                findings[index] = (spans, _mask_spans(text, spans))
        return pa.array(findings, _FINDINGS_TYPE)

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scan_chunk(chunk) for chunk in iter_text_chunks(texts, max_bytes=4 << 20)]
        )

    prepare_workers(docs.sparkSession)
    # The UDF returns only modified texts, so fall back to the original for the rest.
    return with_struct_fields(docs, detect_pii("text")).withColumn(
        "masked_text", coalesce("masked_text", "text")
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
