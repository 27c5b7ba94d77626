"""Tests for PII detection: reference regexes, checksums and context scoring. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql.functions import concat, lit

from ledgertape.llm import personal_data, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import sort_rows, collect_rows

CARD = "4111 1111 1111 1111"
ACCOUNT = "GB82 WEST 1234 5698 7654 32"


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(text: str) -> list[tuple]:
    return [
        (span.kind, text[span.start : span.end], span.score)
        for span in personal_data.find_spans(text)
    ]


def test_query_matches_reference_patterns(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in read_table_rows(sample_dir, "documents"):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_rows(queries.personal_data_spans(spark, sample_dir)) == sorted(
        expected
    )
    assert all(any(row[i] for row in expected) for i in (1, 2, 3, 4))


def test_linear_time_patterns_match_reference_on_random_text():
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1.",
        "256.",
        "007",
        " ",
        "-",
        "+4",
        "😀",
        " order ",
        CARD,
    ]
    for _ in range(3_000):
        text = "".join(rng.choices(fragments, k=30))
        assert [
            span[:3]
            for span in personal_data.find_spans(text, personal_data.BASE_RECOGNIZERS)
        ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (CARD, [("card", CARD, 0.8)]),
        (f"Visa {CARD}", [("card", CARD, 1.0)]),
        (f"invoice {CARD}", [("card", CARD, 0.6)]),
        (CARD[:-1] + "2", []),
        (f"{ACCOUNT} NOW", [("iban", ACCOUNT, 0.85)]),
        (ACCOUNT.replace("82", "83"), []),
        ("078-05-1120", []),
        ("SSN: 078-05-1120", [("ssn", "078-05-1120", 0.65)]),
        ("SSN: 666-05-1120", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143", 0.65)]),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143", 1.0)]),
    ],
)
def test_checksums_validate_matches_and_context_adjusts_scores(text, expected):
    assert detect_spans(text) == expected


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    assert (
        detect_spans(
            " @ .1 + ".join(
                fragment * 300_000 for fragment in ("a", "7", "a.", "+1", "1 ")
            )
        )
        == []
    )
    assert time.process_time() - start_time < 20


def test_redaction_merges_overlapping_spans_and_preserves_nulls(spark):
    docs = documents(spark, ["é a@example.com, 10.0.0.1@example.com.", "", None])
    assert collect_rows(docs, "doc_id", personal_data.redact_personal_data()) == [
        (0, "é <EMAIL>, <EMAIL>."),
        (1, ""),
        (2, None),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    spans_df = personal_data.find_personal_data(
        odd_docs.withColumn("text", concat("text", lit(" a@example.com")))
    )
    expected = [
        (doc_id, [] if text is None else [len(text) + 1])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_rows(spans_df, "doc_id", "spans.start") == sort_rows(expected)
    assert personal_data.find_personal_data(no_docs).isEmpty()
