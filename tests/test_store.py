from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from ledgertape.sources.folders import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from ledgertape.sources.layout import BUCKETS_SETTING
from ledgertape.sources.schemas import BAR_KEY
from ledgertape.sources.store import Store
from tests.support import (
    make_bar,
    parse_date,
    collect_rows,
    settings,
    table,
    write_tables,
)

OLD = make_bar("AAA", "2024-01-02", 1)
NEW = make_bar("AAA", "2024-01-03", 2)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, write_tables(tmp_path / "a store", stock_prices=[OLD]))


def test_missing_stored_table_is_empty_but_missing_input_raises(store):
    assert store.read("financials").isEmpty()
    with pytest.raises(FileNotFoundError, match="watchlist"):
        store.read("watchlist")


def test_reads_csv_reference_table_and_raises_on_malformed_row(store):
    events_path = Path(store.root, "policy_events.csv")
    events_path.write_text(
        'event_date,description\n2022-08-16,"Credit, ""final"" text"\n'
    )
    assert collect_rows(store.scratch_copy().read("policy_events")) == [
        (parse_date("2022-08-16"), 'Credit, "final" text')
    ]
    events_path.write_text("event_date,description\n16.08.2022,Credit\n")
    with pytest.raises(Exception, match="policy_events.csv"):
        store.read("policy_events").collect()


def test_append_returns_new_rows_without_affecting_earlier_reads(spark, store):
    snapshot = store.read("stock_prices")
    assert collect_rows(
        store.append("stock_prices", table(spark, "stock_prices", [NEW]))
    ) == [NEW]
    assert collect_rows(store.read("stock_prices")) == [OLD, NEW]
    assert collect_rows(snapshot) == [OLD]


def test_append_enforces_table_schema(spark, store):
    bars = table(spark, "stock_prices", [NEW])
    reordered = bars.withColumn("volume", col("volume").cast("int")).select(
        *reversed(bars.columns), lit("extra")
    )
    assert collect_rows(store.append("stock_prices", reordered)) == [NEW]
    with pytest.raises(AnalysisException, match="volume"):
        store.append("stock_prices", bars.drop("volume"))


def test_uncommitted_batch_is_ignored_and_does_not_block_next_append(spark, store):
    uncommitted_dir = Path(store.root, "stock_prices", "00000001-append")
    write_tables(uncommitted_dir, stock_prices=[make_bar("AAA", "2024-01-09", 9)])
    store.append("stock_prices", table(spark, "stock_prices", [NEW]))
    assert collect_rows(store.read("stock_prices")) == [OLD, NEW]
    assert store.unused_batches("stock_prices") == [str(uncommitted_dir)]


def test_empty_append_creates_no_batch(store):
    assert store.append(
        "stock_prices", store.read("stock_prices").filter("volume < 0")
    ).isEmpty()
    assert list(Path(store.root).glob("stock_prices/*")) == []


def test_read_and_upsert_prune_partitions_after_bucket_setting_changes(spark, store):
    bars = [
        make_bar(f"T{n}", f"{year}-01-02", 1)
        for n in range(10, 50)
        for year in (2023, 2024)
    ]
    with settings(spark, {BUCKETS_SETTING: "5"}):
        store.append("stock_prices", table(spark, "stock_prices", bars))
    updates = [make_bar("AAA", "2024-01-02", 7), make_bar("T10", "2023-01-02", 7)]
    partitions = store.partitions_of(
        "stock_prices", table(spark, "stock_prices", updates[1:])
    )
    assert len(store.read("stock_prices", partitions).inputFiles()) == 2
    store.upsert("stock_prices", table(spark, "stock_prices", updates), BAR_KEY)
    assert (
        len(list(Path(store.root).glob("stock_prices/*-rewrite/buckets=5/part=*"))) == 2
    )
    assert collect_rows(store.read("stock_prices")) == updates + bars[1:]


def test_rewrite_that_empties_a_partition_invalidates_saved_high_water_marks(
    spark, store
):
    newer_bars = table(spark, "stock_prices", [make_bar("AAA", "2025-01-02", 3)])
    store.append("stock_prices", newer_bars, marks=newer_bars)
    store.append(
        "stock_prices", table(spark, "stock_prices", [make_bar("BBB", "2020-01-02", 3)])
    )
    assert collect_rows(store.marks("stock_prices")) == [
        ("AAA", parse_date("2025-01-02")),
        ("BBB", parse_date("2020-01-02")),
    ]
    store.rewrite(
        "stock_prices",
        newer_bars.limit(0),
        store.partitions_of("stock_prices", newer_bars),
    )
    assert collect_rows(store.marks("stock_prices")) == [
        ("AAA", parse_date("2024-01-02")),
        ("BBB", parse_date("2020-01-02")),
    ]
    assert [Path(path).name for path in store.unused_batches("stock_prices")] == [
        "00000001-append"
    ]


def test_compaction_preserves_rows_and_deletes_no_files(spark, store):
    store.append("stock_prices", table(spark, "stock_prices", [NEW]))
    files_before = set(Path(store.root).rglob("*"))
    store.compact("stock_prices")
    assert collect_rows(store.read("stock_prices")) == [OLD, NEW]
    assert files_before < set(Path(store.root).rglob("*"))
    assert [Path(path).name for path in store.unused_batches("stock_prices")] == [
        "00000001-append"
    ]


def test_writes_to_scratch_copy_do_not_modify_original_store(spark, store):
    scratch_store = store.scratch_copy()
    scratch_store.append("stock_prices", table(spark, "stock_prices", [NEW]))
    assert collect_rows(scratch_store.read("stock_prices")) == [OLD, NEW]
    scratch_store.replace(
        "stock_prices", scratch_store.without_base().read("stock_prices")
    )
    assert collect_rows(scratch_store.read("stock_prices")) == [NEW]
    assert collect_rows(store.read("stock_prices")) == [OLD]


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_SETTING: str(tmp_path),
    }
    with settings(spark, checkpoint_conf):
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_scratch_scope_deletes_own_folders_but_preserves_retained_results(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope() as scope:
        scoped_df = materialize(spark.range(3))
        scratch_files = scoped_df.inputFiles()
        retained_df = scope.keep(scoped_df.union(outer_df))
    assert not any(
        Path(path.removeprefix("file://")).exists() for path in scratch_files
    )
    assert (outer_df.count(), retained_df.count()) == (2, 5)


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
