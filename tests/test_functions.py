import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgertape.functions.dates import strict_date
from ledgertape.functions.identifiers import padded_cik
from ledgertape.functions.numbers import (
    amount_change_pct,
    amount_share_pct,
    price_change_pct,
    truncate_to_long,
)
from tests.support import make_df

AMOUNTS = st.none() | st.decimals(min_value=-(10**15), max_value=10**15, places=4)
MAX_AMOUNT = Decimal("9" * 34)


def evaluate_column_function(spark, function, sql_type, *columns):
    column_names = [f"c{index}" for index in range(len(columns))]
    df = make_df(
        spark, ", ".join(f"{name} {sql_type}" for name in column_names), zip(*columns)
    )
    return [row[0] for row in df.select(function(*map(col, column_names))).collect()]


def exact_pct(part, whole):
    if part is None or not whole:
        return None
    basis_points = Fraction(part) * 10_000 / Fraction(whole)
    return math.copysign(
        math.floor(abs(basis_points) + Fraction(1, 2)) / 100, basis_points
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=50, max_size=100))
@example(
    [
        (Decimal(1), Decimal(800)),
        (Decimal(-1), Decimal(800)),
        (Decimal("0.1005"), Decimal(10)),
    ]
)
@example(
    [
        (Decimal("499.9996"), Decimal(10_000_000)),
        (Decimal(5), Decimal(0)),
        (Decimal(0), Decimal(-3)),
    ]
)
def test_amount_percentages_round_exactly(spark, pairs):
    numerators, denominators = zip(*pairs)
    assert evaluate_column_function(
        spark, amount_share_pct, "DECIMAL(38,4)", numerators, denominators
    ) == list(map(exact_pct, numerators, denominators))


def test_max_decimal_amounts_do_not_overflow(spark):
    changes = evaluate_column_function(
        spark,
        amount_change_pct,
        "DECIMAL(38,4)",
        [MAX_AMOUNT, MAX_AMOUNT],
        [MAX_AMOUNT.copy_negate(), Decimal(1)],
    )
    assert changes[0] == -200.0 and math.isclose(changes[1], 1e36)


def test_price_changes_round_half_away_from_zero(spark):
    changes = evaluate_column_function(
        spark, price_change_pct, "DOUBLE", [8.25, 7.75, 5.0, None], [8.0, 8.0, 0.0, 8.0]
    )
    assert changes == [3.13, -3.13, None, None]


def test_strict_date_parses_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T00",
    ]
    invalid += ["0000-01-01", "", None]
    assert evaluate_column_function(
        spark, strict_date, "STRING", ["2024-02-29", *invalid]
    ) == [date(2024, 2, 29)] + [None] * len(invalid)


def test_volumes_truncate_toward_zero_within_long_range(spark):
    volumes = [2.9, -2.9, -(2.0**63), 2.0**63, math.nan, None]
    assert evaluate_column_function(spark, truncate_to_long, "DOUBLE", volumes) == [
        2,
        -2,
        -(2**63),
        None,
        None,
        None,
    ]


def test_ciks_are_zero_padded_without_truncation(spark):
    assert evaluate_column_function(
        spark, padded_cik, "BIGINT", [42, 12345678901, None]
    ) == ["0000000042", "12345678901", None]
