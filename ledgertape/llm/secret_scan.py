"""Incrementally scan all file versions for secrets, running each rule only once per distinct content.

A *blob* is a text identified by its SHA-256. A rule's *version* is a hash of its definition. The ledger is a Parquet
directory in which each row records the rule versions run on a blob and their findings. A scan appends the missing
(blob, version) pairs and joins the findings back to all paths, so a new commit scans only new content and editing a
rule reruns only that rule. Only built-in Spark functions are used. The ledger stores offsets, never secret values.

Ledger rows are self-contained, so the next scan completes an interrupted one. Null text is treated as the empty blob,
which has no findings. Paths may be null or duplicated; every row gets its blob's findings.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ledgertape.llm.rows import salted_left_join, with_row_id, text_or_empty
from ledgertape.sources import folders

_LEDGER_SCHEMA = "blob binary, versions array<string>, findings array<struct<version: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of the Java regex ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are discarded. The pattern must not match the empty
    string. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private key headers, JSON Web Tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,128}+:[^\s/@]{3,128}+@"),
)


@dataclass(frozen=True)
class ScanLedger:
    """Incremental scan state, persisted in ``folder``. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return one row per blob and scan, with the rule ``versions`` that ran and their ``findings``."""
        if not folders.exists(self.spark, self.folder):
            return (
                self.spark.range(0)
                .select(lit(None).cast(f"struct<{_LEDGER_SCHEMA}>").alias("row"))
                .select("row.*")
            )
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def scan(
        self,
        history: DataFrame,
        path_columns: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Update the ledger from ``history`` and return each row's ``path_columns`` and ``findings``.

        ``path_columns`` identify a ``text``, for example by repository, commit and file name. Findings are
        ``(kind, start, end)`` with end-exclusive code point offsets, sorted by start and then by order in ``rules``.
        """
        rules = list(dict.fromkeys(rules))
        hashed = history.select(
            struct(*path_columns).alias("path"),
            xxhash64(*path_columns).alias("path_hash"),
            unhex(sha2(text_or_empty(), 256)).alias("blob"),
            text_or_empty().alias("text"),
        )
        index = with_row_id(hashed.drop("text"))
        pending = folders.materialize(self._unseen(index, rules))
        if not pending.isEmpty():
            # Fetch each blob from a single path so that heavily duplicated content does not skew the join.
            blobs = hashed.join(pending, ["blob", "path_hash"]).dropDuplicates(
                ["blob", "path_hash"]
            )
            _run_rules(blobs, rules).write.mode("append").parquet(self.folder)
        findings = coalesce("findings", array()).alias("findings")
        return salted_left_join(index, self._findings(rules), "blob").select(
            "path.*", findings
        )

    def _unseen(self, index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the blobs that need scanning, each with its missing rule ``versions`` and one path hash."""
        scanned = (
            self.read()
            .groupBy("blob")
            .agg(flatten(collect_list("versions")).alias("seen"))
        )
        missing = array_except(_rule_versions(rules), coalesce("seen", array())).alias(
            "versions"
        )
        blobs = index.groupBy("blob").agg(F.min("path_hash").alias("path_hash"))
        return (
            blobs.join(scanned, "blob", "left")
            .select("blob", "path_hash", missing)
            .filter(size("versions") > 0)
        )

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return each blob's findings for ``rules``. Findings of other versions are ignored but stay in the ledger."""
        rule_no = array_position(_rule_versions(rules), col("version")).cast("int")
        kinds = lit([rule.kind for rule in rules])

        def to_span(finding: Column) -> Column:
            kind = element_at(kinds, finding["rule_no"])
            return struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        sorted_findings = sort_array(
            collect_set(struct("start", rule_no.alias("rule_no"), "end"))
        )
        active_findings = (
            self.read().select("blob", inline("findings")).filter(rule_no > 0)
        )
        return active_findings.groupBy("blob").agg(
            transform(sorted_findings, to_span).alias("findings")
        )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules])


def _run_rules(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan ``blobs`` into ledger rows. End offsets are running totals of gap and match lengths per blob and rule."""
    matches = concat(*(_match_rule(rule) for rule in rules))
    window = (
        Window.partitionBy("blob", "version")
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = struct("version", (col("end") - col("length")).alias("start"), "end")
    return (
        blobs.select("blob", "versions", inline_outer(matches))
        .repartition("blob")
        .withColumn("end", F.sum(col("gap") + col("length")).over(window))
        .groupBy("blob", "versions")
        .agg(collect_list(when(col("passes"), finding)).alias("findings"))
    )


def _match_rule(rule: Rule) -> Column:
    """Return the length of each match and its preceding gap, or an empty array if ``rule`` already ran on the blob."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def to_match_struct(segment: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            index.alias("match_no"),
            length(segment["gap"]).alias("gap"),
            length(segment["whole"]).alias("length"),
            (length(segment["value"]) >= rule.min_length).alias("passes"),
        )

    should_extract = array_contains("versions", rule.version) & regexp_like(
        "text", pattern
    )
    return when(should_extract, transform(segments, to_match_struct)).otherwise(array())
