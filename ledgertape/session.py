"""Build a SparkSession tuned for this workload. The tuning is optional; any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small load still writes one file per table partition, so avoid coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A filing document can be several megabytes, and the vectorized reader holds a whole batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Listing one batch's partitions on the driver is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # A refresh or a single streaming micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes plans slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ledgertape",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
