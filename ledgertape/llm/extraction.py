"""Extract the main text of web pages by removing each site's template (Gibson et al., "The Volume and Evolution of Web
Page Templates", 2005).

Every DOM subtree is hashed, Spark counts the hashes per host, and subtrees that recur across a host's pages are
removed. Adverts and comments vary between pages, and a host may have only one page, so the remaining blocks are also
filtered by the page's own markup: boilerplate (page furniture) and link-only blocks are dropped, as is everything
outside the article if the page marks one. Character references are decoded, whitespace within a block is collapsed,
and blocks are joined with a blank line.

Duplicate pages count once, so duplication never causes an article to be classified as template. Pages without a host,
including those with null URLs, have no template. A null or empty page yields an empty string. Every input row produces
one output row.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from ledgertape.llm.batches import map_rows, text_bytes
from ledgertape.llm.markup import Page, parse_page
from ledgertape.llm.rows import salted_left_join
from ledgertape.scaling.skew import broadcast_if_fits, ensure_min_parallelism
from ledgertape.sources.folders import materialize, scratch_scope


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of a site's template.

    Outside a marked article, appearing on at least ``min_pages`` of a host's distinct pages is enough. Inside one, or
    on pages that mark none, the fraction of pages must also exceed ``share_in_content``, since different articles can
    quote the same passages.
    """

    min_pages: int = 3
    share_in_content: float = 0.5


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Extract each page's main ``text`` from its ``html``, keeping ``page_id`` and ``url``.

    ``n_template_blocks`` counts the blocks removed as template, and ``n_furniture_blocks`` those then removed based on
    markup. Pages are parsed map-side. The joins shuffle only hashes and, if the template block lists are too large to
    broadcast, the candidate text blocks.
    """
    keyed = ensure_min_parallelism(pages).select(
        "page_id", "url", "html", xxhash64("page_id", "url", "html").alias("page")
    )
    with scratch_scope() as scope:
        template_blocks = scope.keep(
            _find_template_blocks(_explode_subtrees(keyed), thresholds)
        )
    blocks = map_rows(
        lambda: _extract_candidate_blocks, "array<string>", text_bytes("html")
    )
    non_template_indices = array_except(
        transform("blocks", lambda _, i: i), coalesce("template", array())
    )
    return (
        keyed.select("page_id", "url", "page", blocks.alias("blocks"))
        .join(
            broadcast_if_fits(template_blocks, size("template") * 4 + 80),
            "page",
            "left",
        )
        .withColumn("left", transform(non_template_indices, lambda i: get("blocks", i)))
        .select(
            "page_id",
            "url",
            array_join("left", "\n\n").alias("text"),
            (size("blocks") - size("left")).alias("n_template_blocks"),
            size(F.filter("left", lambda block: block.isNull())).alias(
                "n_furniture_blocks"
            ),
        )
    )


def find_site_templates(
    subtrees: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each recurring ``subtree``. ``is_common`` flags those frequent enough to remove from articles too."""
    distinct_subtrees = subtrees.select("host", "subtree", "article").distinct()
    counts = materialize(
        distinct_subtrees.groupBy("host", "subtree")
        .count()
        .filter(col("count") >= thresholds.min_pages)
    )
    hosts = subtrees.groupBy("host").agg(count_distinct("article").alias("n_pages"))
    is_common = col("count") > thresholds.share_in_content * col("n_pages")
    return salted_left_join(counts, hosts, "host", spread_by="subtree").select(
        "subtree", is_common.alias("is_common")
    )


def extract_host(url: Column) -> Column:
    """Return the lower-cased host name without user info or port, or null if the URL has no host."""
    return nullif(
        lower(
            regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
        ),
        lit(""),
    )


def _find_template_blocks(
    subtrees: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each ``page`` that has template blocks, with their indices in ``template``."""
    block_ranges = subtrees.select("page", "subtree", "first", "end", "in_content")
    return (
        salted_left_join(
            block_ranges,
            find_site_templates(subtrees, thresholds),
            "subtree",
            spread_by="page",
        )
        .filter(col("is_common") | col("is_common").isNotNull() & ~col("in_content"))
        .select("page", explode(sequence("first", col("end") - 1)).alias("block"))
        .groupBy("page")
        .agg(collect_set("block").alias("template"))
    )


def _explode_subtrees(keyed_pages: DataFrame) -> DataFrame:
    """Explode pages to one row per subtree. ``subtree`` hashes include the host; duplicate pages share ``article``."""
    schema = "article long, subtrees array<struct<hash: long, first: int, end: int, in_content: boolean>>"
    host = extract_host(col("url"))
    hashed_pages = keyed_pages.filter(host.isNotNull()).select(
        "page",
        xxhash64(host).alias("host"),
        map_rows(lambda: _hash_subtrees, schema, text_bytes("html")).alias("read"),
    )
    return (
        materialize(hashed_pages.select("page", "host", "read.*"))
        .select("page", "host", "article", inline("subtrees"))
        .withColumn("subtree", xxhash64("host", "hash"))
    )


def _hash_subtrees(html: bytes) -> tuple[int, list[tuple[int, int, int, bool]]]:
    page = parse_page(html.decode(errors="replace"))
    mask = _main_content_mask(page)
    cumsum = [0, *accumulate(mask)]
    article_hash = (
        xxh3_64_intdigest(
            "\n".join(block for block, keep in zip(page.blocks, mask) if keep).encode()
        )
        >> 1
    )
    return article_hash, [
        (digest, start, end, cumsum[end] > cumsum[start])
        for digest, start, end in page.subtrees
    ]


def _extract_candidate_blocks(html: bytes) -> list[str | None]:
    """Return the page's text blocks in order, replacing those excluded by markup with None."""
    page = parse_page(html.decode(errors="replace"))
    return [
        block if keep else None
        for block, keep in zip(page.blocks, _main_content_mask(page))
    ]


def _main_content_mask(page: Page) -> list[bool]:
    """Flag the blocks that could be main text, using only the page's own markup."""
    boilerplate = _ranges_to_mask(page, page.furniture)
    content = [
        inside and not excluded
        for inside, excluded in zip(_ranges_to_mask(page, page.content), boilerplate)
    ]
    return (
        content
        if any(content)
        else [not drop for drop in _ranges_to_mask(page, page.furniture + page.links)]
    )


def _ranges_to_mask(page: Page, ranges: list[tuple[int, int]]) -> list[bool]:
    deltas = [0] * (len(page.blocks) + 1)
    for start, end in ranges:
        deltas[start] += 1
        deltas[end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]
