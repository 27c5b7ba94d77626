"""Tests for the foreign issuer load against hand-computed expected values."""

import json
from decimal import Decimal

import pytest

from ledgertape.jobs import repair
from ledgertape.jobs.inputs import Sources
from ledgertape.sources.store import Store
from tests.support import make_document, make_entry, collect_rows, write_tables

RATES = [
    (1, "CNY", 2020, Decimal("0.2")),
    (2, "CNY", 2020, Decimal("0.15")),
    (3, "CNY", 2020, Decimal(0)),
]


def make_filing(*fact_rows) -> str:
    facts = {}
    for taxonomy, tag, unit, year, value, form in fact_rows:
        units = facts.setdefault(taxonomy, {}).setdefault(tag, {"units": {}})["units"]
        units.setdefault(unit, []).append(make_entry(year, value, form=form))
    return json.dumps({"facts": facts})


def make_ifrs_fact(tag: str, unit: str, year: int, value: int) -> tuple:
    return "ifrs-full", tag, unit, year, value, "20-F"


@pytest.fixture
def loaded(spark, tmp_path):
    def run_load(*fact_rows, foreign_fact_rows=()):
        data_dir = write_tables(
            tmp_path,
            watchlist=[("AAA",)],
            ticker_directory=[(0, 42, "AAA", None)],
            fact_documents=[make_document(42, make_filing(*fact_rows))],
            foreign_documents=[make_document(42, make_filing(*foreign_fact_rows))],
            exchange_rates=RATES,
        )
        store = Store(spark, data_dir)
        financials = repair.load_foreign_financials(Sources(store), store)
        return collect_rows(
            financials,
            "fiscal_year_filed",
            "metric",
            "amount",
            "currency",
            "amount_usd",
        )

    return run_load


def test_excludes_domestic_forms_custom_taxonomies_and_per_share_units(loaded):
    assert not loaded(
        ("us-gaap", "Revenues", "EUR", 2018, 5, "10-K"),
        ("ifrs-full", "Revenue", "EUR", 2019, 5, "10-K"),
        ("acme", "Revenues", "USD", 2020, 5, "20-F"),
        make_ifrs_fact("ProfitLoss", "CNY/shares", 2021, 5),
    )


def test_load_skips_years_with_domestic_filings_and_is_idempotent(loaded):
    forms = [(2019, "40-F"), (2020, "20-F"), (2020, "10-K")]
    fact_rows = [("us-gaap", "Revenues", "USD", year, 5, form) for year, form in forms]
    assert loaded(*fact_rows) == [(2019, "Revenue", 5, "USD", 5)]
    assert loaded(*fact_rows) == []


def test_prefers_reporting_currency_over_usd_translations(loaded):
    cny_facts = [
        make_ifrs_fact("Revenue", "CNY", 2020, 700),
        make_ifrs_fact("Revenue", "CNY", 2021, 770),
        make_ifrs_fact("ProfitLoss", "CNY", 2021, 77),
    ]
    assert loaded(
        make_ifrs_fact("Revenue", "USD", 2021, 110),
        make_ifrs_fact("Revenue", "CNY", 2020, 1),
        foreign_fact_rows=cny_facts,
    ) == [
        (2020, "Revenue", 700, "CNY", 105),
        (2021, "NetIncomeLoss", 77, "CNY", None),
        (2021, "Revenue", 770, "CNY", None),
    ]


def test_selects_one_currency_per_year_after_currency_change(loaded):
    facts_before = [
        make_ifrs_fact("Revenue", "GBP", year, 1) for year in (2017, 2018, 2019)
    ]
    facts_after = [
        make_ifrs_fact("Revenue", "EUR", 2020, 2),
        make_ifrs_fact("ProfitLoss", "EUR", 2020, 3),
        make_ifrs_fact("ProfitLoss", "USD", 2020, 4),
    ]
    assert [row[3] for row in loaded(*facts_before, *facts_after)] == ["GBP"] * 3 + [
        "EUR"
    ] * 2
