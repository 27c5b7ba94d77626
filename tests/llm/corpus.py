"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_no row_key _row_key doc_key size group pattern copies fingerprint root component_id score predicted label "
    "held_out spans findings blob path tokens seed page places curve_index _salt _slice"
).split()
_SYLLABLES = "ba ke ri so tu mé nü la pi do ga ver sch ion".split()


def generate_text(seed, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def tokenize(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, texts) -> DataFrame:
    return make_df(
        spark, DOCUMENTS_SCHEMA, [make_document(*pair) for pair in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    ]


# Nulls in every column, empty and very long texts, ties, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    make_document(1, generate_text(1, 80)),
    make_document(1, generate_text(1, 80)),
    make_document(2, generate_text(1, 80), "de", "books"),
    make_document(3, None),
    make_document(4, "", None, None),
    make_document(5, " \t\r\n\x0b\x0c "),
    make_document(6, "Ünï 😀 ÀB c\x1cd\x00e f  TWO", "fr", ""),
    make_document(7, generate_text(7, 60_000), "fr", "books"),
    make_document(8, "x" * 100_000),
    make_document(9, generate_text(9, 40)),
    make_document(9, generate_text(10, 40), source=None),
    make_document(-(2**62), "one"),
    make_document(None, generate_text(11, 50)),
    make_document(None, None, None, None),
]
