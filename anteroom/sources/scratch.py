"""Intermediate tables stored in the shared checkpoint folder, so they survive executor loss."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from types import SimpleNamespace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from anteroom.sources import files

# The tables are mostly UUIDs and free text, which Spark's default codec barely compresses.
COMPRESSION = "zstd"

_scoped_folders: ContextVar[list[files.TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


class NoSharedFolderError(RuntimeError):
    """Raised when the session has no folder configured that all nodes can access."""


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to its warehouse folder.

    On a cluster, a warehouse on the local file system is rejected because nodes do not share it.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith(("file:", "/")) and not re.fullmatch(
        r"local(\[.*\])?", sc.master
    ):
        raise NoSharedFolderError(
            f"Set spark.checkpoint.dir: {warehouse} is not a shared folder"
        )
    return warehouse


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the enclosing scope or the application exits."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def own_scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new shared folder that is deleted on exit, independently of any scratch scope."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders and tables created inside the block when it exits."""
    tracked_folders: list[files.TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(
    df: DataFrame,
    folder: str | None = None,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch folder and reading it back.

    This truncates the lineage like a checkpoint, but also gives downstream steps column pruning
    and accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], num_buckets: int | None
) -> DataFrame:
    """Materialize ``df`` bucketed by ``keys``, or return it unchanged if ``num_buckets`` is None.

    Tables with the same bucketing can be repeatedly joined and grouped on those keys without a
    shuffle, and their compressed columns take a fraction of the space of shuffled rows.
    """
    if num_buckets is None:
        return df
    spark = df.sparkSession
    table_name = f"anteroom_{uuid4().hex}"
    path = files.qualify_path(spark, f"{create_scratch_folder(spark)}/rows")
    writer = df.write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(table_name, "parquet", path=path, compression=COMPRESSION)
    # Bucketing requires a catalog entry, which can be dropped once the table has been resolved.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, SimpleNamespace]:
    """Materialize ``df`` and return it with its row count (``rows``) and the given metrics.

    Metrics are observed during the write, so they need no extra job. They are computed in the
    final stage, so a retried task is counted only once.
    """
    observation, metrics = Observation(), {"rows": count("*"), **metrics}
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, compression=COMPRESSION), SimpleNamespace(
        **observation.get
    )
