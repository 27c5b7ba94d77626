"""Detect and redact personal data (PII) using regex patterns, validators and context-word scoring.

Each recognizer finds the leftmost non-overlapping matches of its pattern and drops those that fail validation,
without retrying substrings. Spans of different kinds may overlap. Offsets are in code points, with an exclusive end.
An empty or null text has no spans. Every pattern runs in linear time, and no shuffle is required.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ledgertape.llm.batches import map_rows, text_bytes
from ledgertape.scaling.skew import ensure_min_parallelism

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A validated match starts at ``score``, which nearby ``support`` words raise and nearby ``doubt`` words lower.
    ``clue`` is a cheap prefilter regex that every match contains, so most texts can be skipped.
    """

    kind: str
    pattern: str
    clue: str
    confirms: Callable[[str], bool]
    score: float
    support: str = ""
    doubt: str = ""


def passes_luhn(match: str) -> bool:
    digits = _digits(match)
    checksum_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(checksum_terms) % 10 == 0


def passes_mod_97(match: str) -> bool:
    """Validate an IBAN checksum (ISO 7064): move the first four characters to the end and map letters to 10..35."""
    iban = match.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _has_phone_length(match: str) -> bool:
    return 9 <= len(_digits(match)) <= 15


def _is_issued_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


# Context words in English, German, French and Spanish. The second list indicates non-personal identifiers.
_PHONE_WORDS = "phone tel call mobile fax telefon téléphone teléfono"
_NON_PII_WORDS = "order invoice isbn serial tracking sku part version build release"

# These scores are high enough that a context penalty never drops them below MIN_SCORE. The lookbehinds do not change
# the matches: they only stop the search from restarting inside a run of characters where it has just failed.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        0.85,
        support="email mail contact write courriel correo kontakt",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]",
        _is_ip_address,
        0.75,
        support="ip address host server client adresse dirección",
        doubt=_NON_PII_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]",
        passes_luhn,
        0.8,
        support="card credit debit visa mastercard amex karte carte tarjeta",
        doubt=_NON_PII_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+",
        _has_phone_length,
        0.75,
        _PHONE_WORDS,
        _NON_PII_WORDS,
    ),
)
# An IBAN is accepted on its checksum alone. The other two formats are ambiguous and need a supporting context word.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4})\b",
        "[0-9]",
        passes_mod_97,
        0.85,
        support="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "-[0-9]",
        _is_issued_ssn,
        0.35,
        support="ssn social security taxpayer",
        doubt=_NON_PII_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-]|[0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        "[0-9]",
        _has_phone_length,
        0.35,
        _PHONE_WORDS,
        _NON_PII_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` of ``(kind, start, end, score)``, ordered by recognizer then start."""

    def detect(text: bytes) -> list[Span]:
        return list(find_spans(text.decode(errors="replace"), recognizers, min_score))

    spans = map_rows(
        lambda: detect,
        "array<struct<kind: string, start: long, end: long, score: double>>",
        text_bytes(),
    )
    return ensure_min_parallelism(docs).select("doc_id", spans.alias("spans"))


def redact_personal_data(
    column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, merging overlapping spans and preserving nulls."""

    def redact(data: bytes) -> str:
        text = data.decode(errors="replace")
        segments = []
        cursor = 0
        for span in sorted(
            find_spans(text, recognizers, min_score),
            key=lambda span: (span.start, -span.end),
        ):
            if span.start >= cursor:
                segments += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*segments, text[cursor:]])

    return when(
        col(column).isNotNull(), map_rows(lambda: redact, "string", text_bytes(column))
    )


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Iterator[Span]:
    matched_prefilters = {
        prefilter
        for prefilter in {recognizer.clue for recognizer in recognizers}
        if re.search(prefilter, text)
    }
    for recognizer in recognizers:
        for match in (
            regex.finditer(recognizer.pattern, text)
            if recognizer.clue in matched_prefilters
            else ()
        ):
            if (
                recognizer.confirms(match[0])
                and (score := _score_match(recognizer, text, *match.span()))
                >= min_score
            ):
                yield Span(recognizer.kind, *match.span(), score)


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(re.findall(r"\w+", context.lower()))
    boost = CONTEXT_BOOST * (not context_words.isdisjoint(recognizer.support.split()))
    penalty = CONTEXT_PENALTY * (not context_words.isdisjoint(recognizer.doubt.split()))
    return round(min(recognizer.score + boost - penalty, 1.0), 2)
