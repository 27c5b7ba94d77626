"""Random test tables drawn from small value domains, so ties, duplicates, nulls and boundary values often coincide.

All data is synthetic, including the corrupted documents. Tables are skewed: one ticker has about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOT = "HOT"
TICKERS = [HOT, "AAA", "aaa", "AAA ", "BBB", "BRK-B", "CCC", "DDD", 'É,"Q"', "", "null"]
UNSTORED_TICKERS = ["NEW", "new", "NOREV", "BROKEN", "NOWHERE"]
MAPPED_TAGS = [
    ("Revenues", "Revenue", 0),
    ("SalesRevenueNet", "Revenue", 1),
    ("Turnover", "Revenue", 1),
]
MAPPED_TAGS += [
    ("NetIncomeLoss", "NetIncomeLoss", 5),
    ("revenues", "Other", -7),
    ("a.`b` c", "Other", 0),
    ("", "Other", 0),
]
UNMAPPED_TAGS = [
    "DeferredRevenue",
    "CostOfRevenue",
    "LeaseRevenue",
    "Revenue",
    "ProfitLoss",
    "Assets",
]
BOUNDARY_DATES = [
    date(1989, 12, 31),
    date(1990, 1, 1),
    date(2019, 12, 31),
    date(2020, 1, 1),
]
BOUNDARY_DATES += [date(2024, 6, 30), date(2024, 7, 1)]
INVALID_DATES = [
    None,
    "",
    "n/a",
    "2021-02-30",
    "2021-1-5",
    "2021",
    " 2021-01-05",
    "2021-01-05T00",
    "0000-01-01",
]
NAN = float("nan")
# Not exactly representable as a double.
HUGE_ID = 2**62 + 1

_PRICE_FIELDS = dict.fromkeys(
    ["open_price", "high_price", "low_price", "close_price"], pa.float64()
)
_BAR_FIELDS = {
    "ticker": pa.string(),
    "trade_date": pa.date32(),
    **_PRICE_FIELDS,
    "volume": pa.int64(),
}
_TEXT = pa.string()
_LONG = pa.int64()
_DATE = pa.date32()
_TIME = pa.timestamp("us")


def write(output_dir: Path, seed: int) -> None:
    for builder in _BUILDERS:
        columns, rows = builder(random.Random(f"{seed}{builder.__name__}"))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(arrow_table, output_dir / f"{builder.__name__}.parquet")


def stock_prices(rng):
    def random_price():
        return (
            rng.choice([None, 0.0, -3.0, 8.0])
            if rng.random() < 0.04
            else rng.randrange(640, 1280) / 64
        )

    trading_days = [date(2021, 3, 15) + timedelta(days=offset) for offset in range(240)]
    keys = [
        (ticker, day)
        for ticker in (HOT, "AAA", "BBB")
        for day in trading_days
        if rng.random() < 0.99
    ]
    keys += [(_random_ticker(rng), _random_date(rng)) for _ in range(400)] + [
        (HOT, date(2021, 9, 2))
    ] * 40
    keys += [
        ("CCC", date(1988, 5, 5)),
        ("STALE", date(1988, 5, 5)),
        ("AAA ", date(2024, 7, 3)),
    ]
    bars = [
        (
            ticker,
            day,
            random_price(),
            random_price(),
            random_price(),
            random_price(),
            rng.choice([None, 7, 2**40]),
        )
        for ticker, day in keys
    ]
    return (
        _BAR_FIELDS,
        _with_duplicates(rng, bars)
        + [(HOT, date(2021, 10, 2), 1.0, 1.0, 1.0, 1.0, 1)] * 60,
    )


def price_feed(rng):
    def random_price():
        return (
            rng.choice([None, NAN, 0.0])
            if rng.random() < 0.15
            else rng.randrange(640, 1280) / 64
        )

    bars = []
    for bar_id in rng.sample(range(-100, 5000), 1200):
        ticker = (
            rng.choice(UNSTORED_TICKERS[:3] + ["STALE"])
            if rng.random() < 0.1
            else _random_ticker(rng)
        )
        fetched_at = datetime(2021, 6, 1, 23, 59) + timedelta(
            days=rng.randrange(9), minutes=rng.randrange(3)
        )
        trade_date = rng.choice(
            [
                None,
                fetched_at.date() - timedelta(days=rng.randrange(3)),
                *BOUNDARY_DATES,
            ]
        )
        trade_date = trade_date if rng.random() < 0.2 else _random_date(rng)
        bars.append(
            (
                bar_id,
                ticker,
                trade_date,
                random_price(),
                random_price(),
                random_price(),
                random_price(),
                rng.choice([None, 2**40]),
                fetched_at,
            )
        )
    bars.append(
        (HUGE_ID, "BROKEN", None, None, None, None, None, None, datetime(2021, 7, 1))
    )
    return {"bar_id": _LONG, **_BAR_FIELDS, "fetched_at": _TIME}, _with_duplicates(
        rng, bars
    )


def price_frames(rng):
    def random_heading():
        name = rng.choice(
            [
                "Open",
                "HIGH",
                "low",
                "Close",
                "close",
                "Volume",
                "Adj Close",
                " Open",
                None,
            ]
        )
        return rng.choice([None, *[{"field_name": name, "symbol": "X"}] * 9])

    def random_bar():
        cells = rng.choices(
            [None, NAN, 1.5, -2.9, 0.0, 2.0**63, -(2.0**63), 1e30, 5e9],
            k=rng.randrange(8),
        )
        bar_date = (
            rng.choice(INVALID_DATES) if rng.random() < 0.3 else str(_random_date(rng))
        )
        return rng.choice(
            [
                None,
                {"bar_date": bar_date, "cells": None},
                *[{"bar_date": bar_date, "cells": cells}] * 9,
            ]
        )

    def random_array(make_element):
        return (
            None
            if rng.random() < 0.1
            else [make_element() for _ in range(rng.randrange(8))]
        )

    columns = {
        "frame_id": _LONG,
        "ticker": _TEXT,
        "headings": pa.list_(pa.struct({"field_name": _TEXT, "symbol": _TEXT})),
        "bars": pa.list_(
            pa.struct({"bar_date": _TEXT, "cells": pa.list_(pa.float64())})
        ),
    }
    return columns, [
        (
            frame_id,
            _random_ticker(rng),
            random_array(random_heading),
            random_array(random_bar),
        )
        for frame_id in range(60)
    ]


def financials(rng):
    def random_fact(ticker, metric, year, day_offsets):
        start, end = (
            boundary + timedelta(days=rng.choice(day_offsets))
            for boundary in (date(year, 1, 1), date(year, 12, 31))
        )
        typical_amounts = [rng.randrange(-300, 900) for _ in range(14)]
        amount = rng.choice(
            [None, 0, 800, 1, -1, -40, "0.0005", "100.5", *typical_amounts]
        )
        start = rng.choice([date(year - 2, 1, 1), date(year + 1, 6, 1), *[start] * 20])
        return (
            ticker,
            metric,
            start,
            end,
            None if amount is None else Decimal(amount),
            year,
            "10-K",
        )

    core_metrics = ["Revenue", "NetIncomeLoss"]
    annual_keys = [
        (t, m, year)
        for t in TICKERS[1:]
        for m in core_metrics
        for year in range(2013, rng.choice([2020, 2023, 2024]))
    ]
    facts = [random_fact(*key, [0]) for key in annual_keys if rng.random() < 0.85]
    for _ in range(160):
        ticker, metric = rng.choice([HOT, _random_ticker(rng)]), rng.choice(
            [*core_metrics * 4, "revenue"]
        )
        facts.append(
            random_fact(
                ticker,
                metric,
                rng.randrange(2018, 2022),
                [0, 0, 0, 0, -1, 7, -7, -8, -14, -21],
            )
        )
    columns = {
        "ticker": _TEXT,
        "metric": _TEXT,
        "period_start": _DATE,
        "period_end": _DATE,
    }
    columns |= {
        "amount": pa.decimal128(38, 4),
        "fiscal_year_filed": pa.int32(),
        "form": _TEXT,
    }
    return (
        columns,
        _with_duplicates(rng, facts) + [random_fact(HOT, "Revenue", 2020, [0])] * 30,
    )


def fact_documents(rng):
    def random_entry(forms):
        year = rng.randrange(2018, 2024)
        end = date(year, 12, 31)
        entry = {
            "start": str(
                end
                - timedelta(
                    days=rng.choice(
                        [364, 364, 364, 364, 365, 301, 300, 90, 730, -5, 250_000]
                    )
                )
            ),
            "end": str(end),
            "val": rng.choice([None, 0, 5, 5, -7.25, 10**15, rng.randrange(1000)]),
            "fy": rng.choice([year, year, year, year + 1]),
            "form": rng.choice(forms),
            "filed": str(_random_date(rng)),
        }
        field_to_corrupt = rng.choice(list(entry))
        if rng.random() < 0.04:
            del entry[field_to_corrupt]
        elif rng.random() < 0.06:
            entry[field_to_corrupt] = (
                rng.choice(INVALID_DATES)
                if field_to_corrupt in ("start", "end", "filed")
                else None
            )
        return entry

    def random_taxonomy(tag_names, forms):
        def random_tag():
            units = rng.sample(
                ["USD", "USD", "USD", "USD", "EUR", "usd", "USD/shares"], 2
            )
            populated_tag = {
                "units": {
                    unit: [random_entry(forms) for _ in range(rng.randrange(14))]
                    for unit in units
                }
            }
            return rng.choice(
                [
                    None,
                    {},
                    {"units": {}},
                    {"units": {"USD": None}},
                    *[populated_tag] * 20,
                ]
            )

        return {name: random_tag() for name in tag_names if rng.random() < 0.8}

    def random_body(cik):
        forms = (
            ["20-F", "40-F", "10-k"]
            if cik in (4, 9)
            else ["10-K"] * 7 + ["10-K/A", "10-Q", "20-F"]
        )
        tag_names = UNMAPPED_TAGS + (
            [] if cik == 12 else [tag for tag, _, _ in MAPPED_TAGS]
        )
        facts = {
            "us-gaap": random_taxonomy(tag_names, forms),
            "ifrs-full": random_taxonomy(tag_names[2:5], forms),
            "dei": None,
        }
        return json.dumps(
            {"cik": 999, "entityName": 'Ünï "Co"', "facts": facts},
            indent=rng.choice([None, 1]),
        )

    valid_body = random_body(0)
    invalid_bodies = [
        valid_body[:-1],
        valid_body[:300],
        valid_body + "x",
        valid_body + valid_body,
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    invalid_bodies += [
        None,
        "",
        " ",
        "<html>\n</html>",
        "null",
        '{"error": "no"}',
        '{"facts": []}',
        '{"facts": null}',
    ]
    bodies = (
        [random_body(cik) for cik in range(13)]
        + invalid_bodies
        + ['{"facts": {}}', '{"facts": {"us-gaap": null}}']
    )
    documents = [(cik, datetime(2024, 7, 1), body) for cik, body in enumerate(bodies)]
    return {"cik": _LONG, "fetched_at": _TIME, "body": _TEXT}, [
        *documents,
        (HUGE_ID, datetime(2024, 7, 1), valid_body),
    ]


def foreign_documents(rng):
    def random_units():
        def random_entry(year):
            form = rng.choice(
                ["20-F"] * 9 + ["40-F", "6-K", "10-K" if year == 2015 else "20-F/A"]
            )
            period = {"start": f"{year}-01-01", "end": f"{year}-12-31"}
            return {
                **period,
                "val": rng.choice([None, rng.randrange(1000)]),
                "fy": year,
                "form": form,
            }

        return {
            unit: list(map(random_entry, rng.choices(range(2012, 2022), k=4)))
            for unit in ("USD", "CNY", "EUR/shares")
        }

    def random_body():
        tags_by_taxonomy = {"ifrs-full": ["Revenue", "ProfitLoss"], "own": ["Revenue"]}
        return json.dumps(
            {
                "facts": {
                    taxonomy: {tag: {"units": random_units()} for tag in tags}
                    for taxonomy, tags in tags_by_taxonomy.items()
                }
            }
        )

    bodies = {
        4: random_body(),
        12: random_body(),
        77: random_body(),
        9: None,
        1: random_body()[:-5],
    }
    documents = [(cik, datetime(2024, 7, 1), body) for cik, body in bodies.items()]
    return {"cik": _LONG, "fetched_at": _TIME, "body": _TEXT}, documents


def foreign_tag_map(rng):
    tags = [
        ("ifrs-full", "Revenue", "Revenue"),
        ("ifrs-full", "ProfitLoss", "NetIncomeLoss"),
    ]
    tags += [("us-gaap", "Revenues", "Revenue"), ("ifrs-full", "Turnover", "Revenue")]
    columns = {"priority": pa.int32(), "taxonomy": _TEXT, "tag": _TEXT, "metric": _TEXT}
    return columns, [(priority, *tag) for priority, tag in enumerate(tags)]


def exchange_rates(rng):
    currencies = ["EUR", "CNY", "eur", None]
    rates = [None, Decimal(0), Decimal("0.125"), Decimal("1.1")]
    rows = [
        (rate_id, rng.choice(currencies), rng.randrange(2012, 2024), rng.choice(rates))
        for rate_id in range(80)
    ]
    return {
        "rate_id": _LONG,
        "currency": _TEXT,
        "rate_year": pa.int32(),
        "usd_per_unit": pa.decimal128(18, 8),
    }, rows


def ticker_directory(rng):
    ticker_ciks = [
        (_random_ticker(rng), rng.choice([1, rng.randrange(12)])) for _ in range(20)
    ]
    ticker_ciks = [
        ("NEW", 1),
        ("NOREV", 12),
        ("BROKEN", 14),
        ("STALE", 27),
        ("DDD", 4),
        ("CCC", HUGE_ID),
        *ticker_ciks,
    ]
    ticker_ciks += [(f"CLASS{i}", 1) for i in range(30)] + [("LOST", 77)]
    cik_chain = rng.sample(range(100, 200), 12)
    ticker_ciks += [(f"OLD{i}", cik) for i in range(11) for cik in cik_chain[i : i + 2]]
    titles = [None, "", 'A "quoted" name\n', "Sociéte \\ 株式会社"]
    entries = [
        (3 * i, cik, ticker, rng.choice(titles))
        for i, (ticker, cik) in enumerate(ticker_ciks)
    ]
    rng.shuffle(entries)
    return {
        "entry_no": _LONG,
        "cik_str": _LONG,
        "ticker": _TEXT,
        "title": _TEXT,
    }, entries


def companies(rng):
    sectors = ["Solar", "Solar", "Solar", "solar", "Wind ", "All", None]
    tickers = [*TICKERS[:-2], "NEW", "NOREV", None, "BBB", *[HOT] * 4]
    rows = [
        (ticker, rng.choice([None, "Name, Inc."]), rng.choice(sectors))
        for ticker in tickers
    ]
    return dict.fromkeys(["ticker", "company_name", "sector"], _TEXT), _with_duplicates(
        rng, rows
    )


def policy_events(rng):
    event_dates = [
        None,
        date(1969, 12, 25),
        date(2030, 1, 1),
        date(2019, 1, 1),
        date(2020, 12, 31),
        date(2021, 9, 2),
    ]
    event_dates += [
        date(2021, 9, 3),
        date(2021, 10, 2),
        date(2021, 8, 1),
        *(_random_date(rng) for _ in range(8)),
    ]
    events = [
        (day, rng.choice([None, "levy", "Levy ", "é\nquota"]))
        for day in event_dates + event_dates[4:7]
    ]
    return {"event_date": _DATE, "description": _TEXT}, _with_duplicates(rng, events)


def policy_targets(rng):
    targets = [
        (date(2019, 1, 1), "Solar"),
        (date(2020, 12, 31), "Wind"),
        (date(2021, 9, 2), None),
        (None, "All"),
    ]
    return {"event_date": _DATE, "sector": _TEXT}, targets * 2


def watchlist(rng):
    tracked_tickers = (
        [ticker for ticker in TICKERS if ticker != "BRK-B"]
        + UNSTORED_TICKERS
        + ["STALE", "LOST", "CLASS1"]
        + [HOT] * 8
    )
    return {"ticker": _TEXT}, _with_duplicates(
        rng, [(ticker,) for ticker in tracked_tickers]
    )


def tag_map(rng):
    return {"tag": _TEXT, "metric": _TEXT, "priority": pa.int32()}, rng.sample(
        MAPPED_TAGS, len(MAPPED_TAGS)
    )


def selections(rng):
    def random_tickers():
        return [
            rng.choice([None, "NOWHERE", *(_random_ticker(rng) for _ in range(8))])
            for _ in range(rng.randrange(6))
        ]

    def random_date_range():
        start, end = sorted(
            rng.choice([_random_date(rng), date(rng.randrange(2015, 2025), 12, 31)])
            for _ in range(2)
        )
        return rng.choice(
            [(None, end), (start, None), (end, start), (end, end), *[(start, end)] * 10]
        )

    rows = [
        (
            selection_id,
            None if selection_id == 0 else random_tickers(),
            *random_date_range(),
        )
        for selection_id in range(60)
    ]
    rows.append((60, [HOT, "AAA"], date(1, 1, 1), date(9999, 12, 31)))
    return {
        "selection_id": _LONG,
        "tickers": pa.list_(_TEXT),
        "range_start": _DATE,
        "range_end": _DATE,
    }, rows


def tag_reviews(rng):
    reviews = [
        (
            review_id,
            rng.randrange(16),
            rng.choice(UNMAPPED_TAGS),
            rng.choice([True, False, None]),
        )
        for review_id in range(80)
    ]
    return {
        "review_id": _LONG,
        "cik": _LONG,
        "tag": _TEXT,
        "is_revenue": pa.bool_(),
    }, reviews


def _random_ticker(rng):
    return HOT if rng.random() < 0.3 else rng.choice(TICKERS)


def _random_date(rng):
    start, span_days = rng.choice([(date(2021, 6, 1), 150), (date(2019, 6, 1), 1200)])
    return start + timedelta(days=rng.randrange(span_days))


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8 + 1)
    rng.shuffle(rows)
    return rows


_BUILDERS = (
    stock_prices,
    price_feed,
    price_frames,
    financials,
    fact_documents,
    foreign_documents,
    foreign_tag_map,
    exchange_rates,
    ticker_directory,
    companies,
    policy_events,
    policy_targets,
    watchlist,
    tag_map,
    selections,
    tag_reviews,
)
