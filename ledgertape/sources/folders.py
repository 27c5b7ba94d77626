"""File system helpers and shared scratch space. Uses the Hadoop API to support any file system Spark can read."""

import posixpath
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class ScratchScope:
    """Cleanup callbacks for the scratch folders created inside one ``scratch_scope`` block."""

    outer: "ScratchScope | None"
    discards: list[Callable[[], None]] = field(default_factory=list)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the enclosing scope so that it outlives this one."""
        token = _SCOPE.set(self.outer)
        try:
            return materialize(df)
        finally:
            _SCOPE.reset(token)


_SCOPE: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path).close()


def create_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder and return a callback that deletes it. Raise ``FileExistsError`` if the path already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} is there already; is another job writing to it?")
    file_system.mkdirs(hadoop_path)

    def delete_folder() -> None:
        file_system.delete(hadoop_path, True)

    return delete_folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder accessible to all executors. It is deleted when its scope or the application exits."""
    path = posixpath.join(
        _get_checkpoint_root(spark), f"ledgertape-{purpose}-{uuid4().hex}"
    )
    cleanup = create_folder(spark, path)
    if scope := _SCOPE.get():
        scope.discards.append(cleanup)
    else:
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """On exit, delete the scratch folders created inside the block so they do not accumulate in long-running jobs."""
    scope = ScratchScope(_SCOPE.get())
    token = _SCOPE.set(scope)
    try:
        yield scope
    finally:
        _SCOPE.reset(token)
        for cleanup in scope.discards:
            cleanup()


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate size statistics, so
    a join broadcasts the result only if it is under the session's threshold.
    """
    spark = df.sparkSession
    path = posixpath.join(create_scratch_folder(spark, "stage"), "rows")
    df.write.options(**(options or {})).parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that tasks resolve it the same way as Spark."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
