"""Parse filing documents ``(cik, body)`` into typed rows.

A body has the shape ``{"facts": {TAXONOMY: {TAG: {"units": {UNIT: [ENTRY, ...]}}}}}``. It is *readable* if it is
a single valid JSON object whose ``facts`` is an object. An unreadable body yields no entries, not even partial ones.

Parsing is the main cost of every filings job. Bodies are parsed once, before any join or aggregation, and each
function uses the narrowest schema it can, because the parser skips all other fields without converting them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    datediff,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    try_variant_get,
    when,
    year,
    zeroifnull,
)

from ledgertape.functions.dates import strict_date

TAXONOMY = "us-gaap"
UNIT = "USD"
ANNUAL_FORM = "10-K"
# A period must be longer than this to count as a year.
MIN_ANNUAL_DAYS = 300

# Numeric fields are read with permissive types and cast afterwards, so a type mismatch nulls only that value. Unlike
# STRING, VARIANT preserves the full precision of an amount.
_ENTRIES_SCHEMA = "ARRAY<STRUCT<`start`: STRING, `end`: STRING, val: VARIANT, fy: STRING, form: STRING, filed: STRING>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def document_inventory(documents: DataFrame) -> DataFrame:
    """Report whether each document is readable, and count its taxonomies, tags and entries."""

    def sum_map_values(map_col: Column, count_fn) -> Column:
        return aggregate(
            map_values(map_col),
            lit(0).cast("bigint"),
            lambda acc, x: acc + zeroifnull(count_fn(x)),
        )

    def safe_size(items: Column) -> Column:
        return greatest(size(items), lit(0)).cast("bigint")

    facts = col("facts")
    n_entries = sum_map_values(
        facts,
        lambda tags: sum_map_values(
            tags, lambda tag: sum_map_values(tag["units"], safe_size)
        ),
    )
    return _parse_facts(documents, _all_facts_schema("ARRAY<STRUCT<>>")).select(
        "cik",
        facts.isNotNull().alias("readable"),
        safe_size(facts).alias("n_taxonomies"),
        zeroifnull(sum_map_values(facts, safe_size)).alias("n_tags"),
        zeroifnull(n_entries).alias("n_entries"),
    )


def all_entries(documents: DataFrame) -> DataFrame:
    """Return one row per entry across all taxonomies, tags and units."""
    return explode_entries(_explode_all_units(documents, _ENTRIES_SCHEMA))


def filing_dates(documents: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """Return each filer's distinct ``filed_date`` values for a form, across all tags. Other entry fields are skipped."""
    entries = _explode_all_units(
        documents, "ARRAY<STRUCT<form: STRING, filed: STRING>>"
    ).select("cik", inline("entries"))
    filings = entries.filter(col("form") == form).select("cik", "filed").distinct()
    return filings.select("cik", strict_date(col("filed")).alias("filed_date")).dropna()


def tag_names(documents: DataFrame, taxonomy: str = TAXONOMY) -> DataFrame:
    """Return one ``(cik, tag)`` row per tag in the taxonomy, without parsing the entries."""
    parsed = _parse_facts(
        documents, _struct_schema([taxonomy], "MAP<STRING, STRUCT<>>")
    )
    return parsed.select("cik", explode(map_keys(col("facts")[taxonomy])).alias("tag"))


def document_tags(
    documents: DataFrame, taxonomy: str = TAXONOMY, unit: str = UNIT
) -> DataFrame:
    """Return one ``(cik, tag, entries)`` row per tag in the taxonomy. ``entries`` is null if the tag lacks the unit."""
    parsed = _parse_facts(
        documents,
        _struct_schema([taxonomy], f"MAP<STRING, {_single_unit_schema(unit)}>"),
    )
    tags = parsed.select("cik", explode(col("facts")[taxonomy]).alias("tag", "fact"))
    return tags.select("cik", "tag", col("fact.units")[unit].alias("entries"))


def mapped_tags(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Return ``(cik, tag, metric, priority, entries)`` rows for the tags in the tag map, in USD under us-gaap.

    Every readable document yields at least one row, possibly with null ``entries``. A single parse can therefore
    distinguish a filer with nothing to load from one whose download failed.
    """
    tags = [tag for (tag,) in tag_map.select("tag").collect()] or [""]
    # Spark resolves struct fields case-insensitively but tags are case-sensitive, so select the fields by position.
    positions = [str(i) for i in range(len(tags))]
    facts_by_tag = map_from_arrays(
        lit(tags), array(*(col("by_place")[position] for position in positions))
    )
    entries = when(col("metric").isNotNull(), col("fact.units")[UNIT])
    return (
        _parse_facts(
            documents,
            _struct_schema([TAXONOMY], _struct_schema(tags, _single_unit_schema(UNIT))),
        )
        .filter(col("facts").isNotNull())
        .select(
            "cik",
            col("facts")[TAXONOMY]
            .cast(_struct_schema(positions, _single_unit_schema(UNIT)))
            .alias("by_place"),
        )
        .select("cik", explode(facts_by_tag).alias("tag", "fact"))
        .join(broadcast(tag_map), "tag", "left")
        .select("cik", "tag", "metric", "priority", entries.alias("entries"))
    )


def explode_entries(tags: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``entries`` into one typed row per entry. With ``keep_empty``, a null or empty array yields a null row."""
    passthrough_cols = [name for name in tags.columns if name != "entries"]
    explode_fn = posexplode_outer if keep_empty else posexplode
    return (
        tags.select(*passthrough_cols, explode_fn("entries").alias("pos", "entry"))
        .select(
            *passthrough_cols,
            "pos",
            strict_date(col("entry.start")).alias("period_start"),
            strict_date(col("entry.end")).alias("period_end"),
            try_variant_get("entry.val", "$", "decimal(38,4)").alias("val"),
            col("entry.fy").try_cast("int").alias("fy_filed_in"),
            "entry.form",
            strict_date(col("entry.filed")).alias("filed"),
        )
        .withColumn("duration_days", datediff("period_end", "period_start"))
    )


def is_annual(
    forms: Sequence[str] = (ANNUAL_FORM,), min_days: int = MIN_ANNUAL_DAYS
) -> Column:
    """Return whether an entry covers a full year and comes from that year's own annual report. Never null.

    An annual report includes prior-year comparatives under its own fiscal year; the last condition excludes those.
    """
    condition = (
        col("form").isin(*forms)
        & (col("duration_days") > min_days)
        & (year("period_end") == col("fy_filed_in"))
    )
    return coalesce(condition, lit(False))


def explode_facts(
    documents: DataFrame, taxonomy: str = TAXONOMY, unit: str = UNIT
) -> DataFrame:
    """Return every entry for one taxonomy and unit, including incomplete ones, with its period duration."""
    return explode_entries(document_tags(documents, taxonomy, unit)).select(
        "cik",
        "tag",
        "pos",
        "period_start",
        "period_end",
        "duration_days",
        "val",
        "fy_filed_in",
        "form",
    )


def annual_facts(
    facts: DataFrame,
    forms: Sequence[str] = (ANNUAL_FORM,),
    min_days: int = MIN_ANNUAL_DAYS,
) -> DataFrame:
    """Drop quarters, amendments and prior-year comparatives. Nothing is deduplicated."""
    return facts.filter(is_annual(forms, min_days))


def mapped_entries(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Return every entry for the mapped tags, with the tag's ``metric`` and ``priority``."""
    return explode_entries(mapped_tags(documents, tag_map))


def _parse_facts(documents: DataFrame, facts_schema: str) -> DataFrame:
    """Parse documents into ``(cik, facts)``, with null ``facts`` for an unreadable body.

    Spark's parser stops after the first JSON value and ignores trailing content. To detect this, the body is wrapped
    in an array with a sentinel, which parses as the second element only if the body was exactly one value. The result
    goes through a generator to stop the optimizer from duplicating the parse in each filter that uses it.
    """
    body_length = octet_length("body").cast("string")
    wrapped_json = concat(
        lit('{"items":['), "body", lit(',{"closes":'), body_length, lit("}]}")
    )
    schema = (
        f"items ARRAY<STRUCT<facts: {facts_schema}, closes: STRING>>, broken STRING"
    )
    parsed = from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    is_valid = (
        col("broken").isNull()
        & (size("items") == 2)
        & (get("items", 1)["closes"] == col("length"))
    )
    return documents.select(
        "cik", body_length.alias("length"), inline(array(parsed))
    ).select("cik", when(is_valid, get("items", 0)["facts"]).alias("facts"))


def _explode_all_units(documents: DataFrame, entries_schema: str) -> DataFrame:
    return (
        _parse_facts(documents, _all_facts_schema(entries_schema))
        .select("cik", explode("facts").alias("taxonomy", "tags"))
        .select("cik", "taxonomy", explode("tags").alias("tag", "fact"))
        .select(
            "cik", "taxonomy", "tag", explode("fact.units").alias("unit", "entries")
        )
    )


def _all_facts_schema(entries_schema: str) -> str:
    return f"MAP<STRING, MAP<STRING, STRUCT<units: MAP<STRING, {entries_schema}>>>>"


def _single_unit_schema(unit: str) -> str:
    return f"STRUCT<units: {_struct_schema([unit], _ENTRIES_SCHEMA)}>"


def _struct_schema(field_names: Sequence[str], field_schema: str) -> str:
    fields = ", ".join(
        f"`{name.replace('`', '``')}`: {field_schema}" for name in field_names
    )
    return f"STRUCT<{fields}>"
