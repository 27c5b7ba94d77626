"""Tests for parsing, the annual filter, tag reconciliation and ticker lookup against hand-computed expected values."""

from decimal import Decimal

import pytest

from ledgertape.operators import (
    directory,
    documents,
    filing_audits,
    reconcile,
    revenue_tags,
)
from ledgertape.sources.schemas import default_tag_map
from tests.support import (
    make_body,
    parse_date,
    make_document,
    make_entry,
    collect_rows,
    table,
)

VALID_BODY = make_body(Revenues=[make_entry(2020, 100)])
# Synthetic test data, intentionally malformed.
UNREADABLE_BODIES = [
    None,
    "",
    "<html>Slow down</html>",
    '{"error": "no such filer"}',
    '{"facts": []}',
    VALID_BODY[:-1],
    VALID_BODY + "}",
    VALID_BODY + "]}",
    VALID_BODY + ",{}",
    VALID_BODY + "\n" + VALID_BODY,
    f"[{VALID_BODY}]",
    VALID_BODY.replace('"', "'"),
    VALID_BODY.replace("100", "NaN"),
    VALID_BODY.replace("}]", "},]"),
    VALID_BODY[:-1] + ', "unused": [1, }',
]


@pytest.fixture
def filings(spark):
    """Return a factory that builds reconciliation inputs for one ticker from a document body."""

    def build_inputs(body):
        watchlist = table(spark, "watchlist", [("aaa",)])
        ticker_directory = table(spark, "ticker_directory", [(0, 42, "AAA", None)])
        fact_documents = table(spark, "fact_documents", [make_document(42, body)])
        return watchlist, ticker_directory, fact_documents, default_tag_map(spark)

    return build_inputs


def test_skips_unreadable_documents_and_parses_valid_ones(spark):
    fact_documents = table(
        spark,
        "fact_documents",
        [
            make_document(*pair)
            for pair in enumerate([f"\n{VALID_BODY} ", *UNREADABLE_BODIES])
        ],
    )
    expected = [(0, True, 1, 1, 1)] + [
        (cik + 1, False, 0, 0, 0) for cik in range(len(UNREADABLE_BODIES))
    ]
    assert collect_rows(documents.document_inventory(fact_documents)) == expected
    assert collect_rows(documents.explode_facts(fact_documents), "cik") == [(0,)]
    assert collect_rows(
        documents.mapped_entries(fact_documents, default_tag_map(spark)), "cik"
    ) == [(0,)]


def test_annual_filter(spark):
    cases = [
        (make_entry(2020, 1), True),
        (make_entry(2020, None), True),
        (make_entry(2020, 1, fy=2021), False),
        (make_entry(2020, 1, fy=None), False),
        (make_entry(2020, 1, form="10-K/A"), False),
        (make_entry(2020, 1, form="10-k"), False),
        (make_entry(2020, 1, start="2020-10-01"), False),
        (make_entry(2020, 1, start="2020-03-06"), False),
        (make_entry(2020, 1, start="2020-03-05"), True),
        (make_entry(2020, 1, start="2015-01-01"), True),
        (make_entry(2020, 1, start="2020-02-30"), False),
        (make_entry(2020, 1, start="2020-02-01", end="2021-01-31"), False),
        (make_entry(2021, 1, start="2020-02-01", end="2021-01-31"), True),
        ({}, False),
    ]
    facts = documents.explode_facts(
        table(
            spark,
            "fact_documents",
            [make_document(1, make_body(Any=[entry for entry, _ in cases]))],
        )
    )
    assert facts.count() == len(cases)
    assert collect_rows(documents.annual_facts(facts), "pos") == [
        (pos,) for pos, (_, is_annual) in enumerate(cases) if is_annual
    ]
    assert collect_rows(documents.annual_facts(facts, forms=["10-K/A"]), "pos") == [
        (4,)
    ]


def test_amounts_preserve_decimal_precision(spark):
    digits = "1234567890123456789012345678901234.5678"
    facts = documents.explode_facts(
        table(
            spark,
            "fact_documents",
            [make_document(1, VALID_BODY.replace("100", digits))],
        )
    )
    assert collect_rows(facts, "val") == [(Decimal(digits),)]


def test_type_mismatch_affects_only_the_invalid_field(filings):
    # Synthetic test data with intentional type mismatches.
    entries = [
        make_entry(2018, "n/a"),
        make_entry(2019, 9, fy="last"),
        make_entry(2020, 100),
        make_entry(2021, {"low": 1}, start=[]),
    ]
    financials = reconcile.build_financials(*filings(make_body(Revenues=entries)))
    assert collect_rows(financials, "fiscal_year_filed", "amount") == [
        (2018, None),
        (2020, 100),
    ]


@pytest.mark.parametrize("n_tags", [1, 100, 101])
def test_tag_map_size_does_not_affect_results(spark, filings, n_tags):
    tags = [
        ("Revenues", "Revenue", 0),
        *((f"Unused{n}", "Revenue", n) for n in range(1, n_tags)),
    ]
    *inputs, _ = filings(
        make_body(Revenues=[make_entry(2020, 100)], Unmapped="corrupted for the test")
    )
    assert collect_rows(
        reconcile.build_financials(*inputs, table(spark, "tag_map", tags)), "amount"
    ) == [(100,)]


def test_deduplicates_periods_by_tag_priority_then_entry_order(filings):
    body = make_body(
        SalesRevenueNet=[
            make_entry(2019, 80),
            make_entry(2020, 99),
            make_entry(2021, 7),
        ],
        Revenues=[make_entry(2020, 100), make_entry(2020, 101), make_entry(2021, None)],
        Assets=[make_entry(2018, 5)],
    )
    financials = reconcile.build_financials(*filings(body))
    expected = [
        ("aaa", "Revenue", 2019, 80),
        ("aaa", "Revenue", 2020, 100),
        ("aaa", "Revenue", 2021, None),
    ]
    assert (
        collect_rows(financials, "ticker", "metric", "fiscal_year_filed", "amount")
        == expected
    )


def test_unmapped_revenue_tags_only_fill_gaps(filings):
    body = make_body(
        Revenues=[make_entry(2020, 100)],
        LeaseRevenue=[make_entry(2020, 1), make_entry(2021, 2)],
        CostOfRevenue=[make_entry(2022, 3)],
    )
    reconciled = reconcile.reconcile_all_revenue_tags(*filings(body))
    assert collect_rows(reconciled, "fiscal_year_filed", "source_tag") == [
        (2020, "Revenues"),
        (2021, "LeaseRevenue"),
    ]


def test_gaps_include_only_years_missing_from_all_revenue_tags(filings):
    body = make_body(
        Revenues=[make_entry(2015, 1), make_entry(2021, 1)],
        LeaseRevenue=[
            make_entry(2018, None),
            make_entry(2018, 2, start="2018-01-02"),
            make_entry(2020, 2),
        ],
        CostOfRevenue=[make_entry(2016, 3)],
        NetIncomeLoss=[make_entry(2017, 4), make_entry(2023, 4)],
    )
    expected = [
        ("aaa", 2016, 2015, 2018),
        ("aaa", 2017, 2015, 2018),
        ("aaa", 2019, 2018, 2020),
    ]
    assert (
        collect_rows(revenue_tags.find_revenue_gaps_across_tags(*filings(body)))
        == expected
    )


def test_cik_lookup_uppercases_only_watchlist_ticker_and_uses_first_match(spark):
    ticker_directory = table(
        spark,
        "ticker_directory",
        [(5, 43, "AAA", None), (2, 42, "AAA", None), (0, 7, "bbb", None)],
    )
    watchlist = table(spark, "watchlist", [("aaa",), ("aaa",), ("AAA ",), ("bbb",)])
    assert collect_rows(directory.resolve_cik(watchlist, ticker_directory)) == [
        ("AAA ", None),
        ("aaa", "0000000042"),
        ("bbb", None),
    ]


def test_tag_discovery_is_case_sensitive_and_includes_tags_without_entries(filings):
    *_, fact_documents, tag_map = filings(
        make_body(
            Revenues=[make_entry(2020, 1)],
            DeferredRevenue=[],
            Nonrevenue=[make_entry(2020, 1)],
        )
    )
    assert collect_rows(revenue_tags.discover_revenue_tags(fact_documents)) == [
        (42, "DeferredRevenue"),
        (42, "Revenues"),
    ]
    assert collect_rows(
        revenue_tags.summarize_unmapped_tags(fact_documents, tag_map)
    ) == [(42, "DeferredRevenue", 0)]


def test_reports_restatement_only_when_latest_amount_differs_from_original(filings):
    restated = [
        make_entry(2019, 10),
        make_entry(2019, 12, fy=2020, filed="2021-03-01"),
        make_entry(2019, 11, form="10-K/A"),
    ]
    reverted = [make_entry(2017, 5), make_entry(2017, 6, fy=2018, filed="2019-03-01")]
    reverted += [make_entry(2017, 5, fy=2019, filed="2020-03-01")]
    *_, fact_documents, tag_map = filings(make_body(Revenues=restated + reverted))
    restatements = filing_audits.restatements(fact_documents, tag_map)
    assert collect_rows(
        restatements, "original_amount", "restated_amount", "restated_on"
    ) == [(10, 12, parse_date("2021-03-01"))]
