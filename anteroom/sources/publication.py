"""Read and write the published datasets and their manifest under one base path.

    BASE/releases/RELEASE/filings.parquet/    written once, so it never contains stale files
    BASE/manifest.json                        points to the current folder of each dataset

The manifest is replaced atomically as the last step. Readers see either the old publication or the
new one, never a mix, and a failed run leaves the old one in place. Superseded releases are deleted
if the current application wrote them. Those from earlier applications are only listed.
"""

import json
import math
import re
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, lit, when, xxhash64

from anteroom import schemas
from anteroom.session import run_concurrently
from anteroom.sources import files
from anteroom.sources.scratch import COMPRESSION, materialize, scratch_scope
from anteroom.sources.sizes import (
    MAX_BUCKETS,
    choose_bucket_count,
    input_bytes,
    estimate_sort_partitions,
)

ROW_GROUP_ROWS = 500_000
TARGET_FILE_BYTES = 512 * 2**20
MIN_FILE_BYTES = 8 * 2**20

# Spark's estimate for an input of unknown size exceeds this value.
_UNKNOWN_BYTES = 2**62

# Rows sampled per range to pick the range boundaries. This affects only the sizes of the ranges.
_SAMPLES_PER_RANGE = 100

ROW_KEYS = {
    "filings": "filing_uuid",
    "activities": "activity_id",
    "org_first_seen": "name_norm",
}
_TIME_COLUMNS = {
    "filings": "dt_posted",
    "activities": "dt_posted",
    "org_first_seen": "first_date",
}

_created_releases: dict[str, files.UniqueFolder] = {}


def get_sort_order(dataset: str) -> list[Column]:
    """Return a dataset's sort order: newest first, nulls last, with the row key as tiebreaker."""
    return [desc_nulls_last(_TIME_COLUMNS[dataset]), asc(ROW_KEYS[dataset])]


class Publication:
    """Reads and replaces the datasets at ``base``, leaving other files there untouched."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._manifest_path = f"{base}/manifest.json"

    def manifest(self) -> dict:
        """Return the current manifest, or an empty one if nothing has been published."""
        if not files.exists(self.spark, self._manifest_path):
            return {"version": 0, "folders": {}, "files": {}, "row_counts": {}}
        return json.loads(files.read_text(self.spark, self._manifest_path))

    def read(self, dataset: str, manifest: Mapping | None = None) -> DataFrame:
        """Read the ``filings``, ``activities`` or ``org_first_seen`` dataset.

        The path is resolved from ``manifest``, which defaults to the current manifest.
        """
        manifest = manifest or self.manifest()
        if dataset not in manifest["files"]:
            raise FileNotFoundError(f"No {dataset} have been published at {self.base}")
        path = (
            f"{self.base}/{manifest['folders'][dataset]}/{manifest['files'][dataset]}"
        )
        return self.spark.read.schema(schemas.DATASETS[dataset]).parquet(path)

    def read_manifest(self) -> DataFrame:
        """Read the manifest as a single-row DataFrame."""
        reader = self.spark.read.schema(schemas.MANIFEST)
        return reader.json(self._manifest_path, multiLine=True, mode="FAILFAST")

    def replace(
        self,
        datasets: Mapping[str, DataFrame],
        now: datetime | None = None,
        file_count: int | None = None,
        **metadata: object,
    ) -> dict:
        """Publish the datasets, replacing their previous versions, and return the new manifest.

        The manifest version comes from ``now``, which defaults to the current time. Row counts and
        the date range come from the written files, and any extra entries from ``metadata``.
        """
        now = (now or datetime.now(UTC)).astimezone(UTC)
        version = int(now.timestamp())
        release = files.UniqueFolder(
            self.spark, f"{self.base}/releases", prefix=str(version)
        )
        folder = f"releases/{release.name}"
        writes = [
            partial(self._write, folder, *entry, file_count)
            for entry in datasets.items()
        ]
        try:
            summaries = dict(
                zip(datasets, run_concurrently(self.spark, writes), strict=True)
            )
        except Exception:
            release.remove()
            raise

        manifest = self.manifest() | metadata
        manifest |= {"version": version, "built_at": f"{now:%Y-%m-%dT%H:%M:%SZ}"}
        for name, summary in summaries.items():
            manifest["folders"][name] = folder
            manifest["files"][name] = f"{name}.parquet"
            manifest["row_counts"][name] = summary.rows
        if filings := summaries.get("filings"):
            manifest["date_range"] = {
                "min_dt_posted": filings.first,
                "max_dt_posted": filings.last,
            }
        manifest_json = json.dumps(manifest, indent=2, sort_keys=True)
        files.write_text(self.spark, self._manifest_path, manifest_json, replace=True)

        _created_releases[release.path] = release
        for path in _created_releases.keys() & self.superseded_folders():
            _created_releases.pop(path).remove()
        return manifest

    def superseded_folders(self) -> list[str]:
        """List releases the manifest no longer references, except any that may be in progress."""
        manifest = self.manifest()
        superseded = []
        for name in files.list_names(self.spark, f"{self.base}/releases"):
            path = f"{self.base}/releases/{name}"
            match = re.fullmatch("([0-9]+)-[0-9a-f]+", name)
            is_finished = path in _created_releases or (
                match and int(match[1]) <= manifest["version"]
            )
            if is_finished and f"releases/{name}" not in manifest["folders"].values():
                superseded.append(path)
        return superseded

    def _write(
        self, folder: str, dataset: str, rows: DataFrame, file_count: int | None
    ) -> Row:
        """Write a dataset as ZSTD Parquet and return the written row count and time range.

        Rows are sorted newest first across the files, in file name order. Row groups are few and
        large because clients using HTTP range requests incur a cost per request.
        """
        schema = schemas.DATASETS[dataset]
        path = f"{self.base}/{folder}/{dataset}.parquet"
        with scratch_scope():
            (
                _sort_into_partitions(
                    rows.to(schema), dataset, file_count or self._file_count(rows)
                )
                .write.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
                .parquet(path, compression="zstd")
            )
        time_col = _TIME_COLUMNS[dataset]
        written_df = self.spark.read.schema(schema).parquet(path)
        return written_df.agg(
            F.count("*").alias("rows"),
            F.min(time_col).cast("string").alias("first"),
            F.max(time_col).cast("string").alias("last"),
        ).first()

    def _file_count(self, rows: DataFrame) -> int:
        """Choose a file count for the target file size, or a higher one to keep all cores busy."""
        size_bytes = input_bytes(rows)
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // MIN_FILE_BYTES
        )
        if size_bytes > _UNKNOWN_BYTES:
            return parallelism
        return max(1, parallelism, math.ceil(size_bytes / TARGET_FILE_BYTES))


def _sort_into_partitions(rows: DataFrame, dataset: str, count: int) -> DataFrame:
    """Globally sort the rows into ``count`` range partitions, using the dataset's sort order.

    When the input size allows, rows are staged in a partitioned scratch table: names and labels
    are so repetitive that a shuffle takes several times the space. A large file cannot be sorted
    in memory, so its task sorts and writes several small ranges sequentially.
    """
    sort_order = get_sort_order(dataset)
    if choose_bucket_count(rows) is None or count > MAX_BUCKETS:
        return rows.repartitionByRange(count, *sort_order).sortWithinPartitions(
            *sort_order
        )
    ranges_per_file = math.ceil(estimate_sort_partitions(input_bytes(rows)) / count)
    staged_df = _partition_by_range(rows, dataset, count * ranges_per_file)
    range_dfs = [
        staged_df.where(col("range") == range_id)
        .coalesce(1)
        .sortWithinPartitions(*sort_order)
        for range_id in range(count * ranges_per_file)
    ]
    file_dfs = [
        reduce(DataFrame.union, range_dfs[start : start + ranges_per_file]).coalesce(1)
        for start in range(0, len(range_dfs), ranges_per_file)
    ]
    # Spark collapses a union of single-partition inputs into one partition. The empty scan
    # prevents that.
    return reduce(DataFrame.union, [*file_dfs, staged_df.where(col("range") < 0)]).drop(
        "range"
    )


def _partition_by_range(rows: DataFrame, dataset: str, count: int) -> DataFrame:
    """Materialize the rows as a scratch table partitioned by a zero-based sort ``range`` id."""
    range_id = _assign_range_id(
        dataset, _compute_range_boundaries(rows, dataset, count)
    )
    with_range_df = rows.withColumn("range", range_id)
    return materialize(with_range_df, partition_by="range", compression=COMPRESSION)


def _compute_range_boundaries(rows: DataFrame, dataset: str, count: int) -> list[Row]:
    """Sample the rows to pick the starting time (as a string) and key of ranges after the first."""
    time_col = _TIME_COLUMNS[dataset]
    key_col = ROW_KEYS[dataset]
    sample_df = (
        rows.select(time_col, key_col)
        .orderBy(xxhash64(key_col))
        .limit(count * _SAMPLES_PER_RANGE)
    )
    samples = (
        sample_df.orderBy(*get_sort_order(dataset))
        .select(col(time_col).cast("string"), key_col)
        .collect()
    )
    return (
        [samples[len(samples) * i // count] for i in range(1, count)] if samples else []
    )


def _assign_range_id(dataset: str, boundaries: list[Row], offset: int = 0) -> Column:
    """Return each row's range id, counted from ``offset``, by binary search over ``boundaries``."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    time_col, (mid_time_str, mid_key) = col(_TIME_COLUMNS[dataset]), boundaries[mid]
    mid_time = lit(mid_time_str).cast(
        schemas.DATASETS[dataset][_TIME_COLUMNS[dataset]].dataType
    )
    is_older = time_col.isNull() | (time_col < mid_time)
    in_right_half = when(
        time_col.eqNullSafe(mid_time), col(ROW_KEYS[dataset]) >= mid_key
    ).otherwise(is_older)
    right_id = _assign_range_id(dataset, boundaries[mid + 1 :], offset + mid + 1)
    return when(in_right_half, right_id).otherwise(
        _assign_range_id(dataset, boundaries[:mid], offset)
    )
