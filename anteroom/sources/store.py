"""Partitioned Parquet tables with atomic multi-table commits.

    LOCATION/data/TABLE/write=42-UUID/partition=202401/    immutable data files written by Spark
    LOCATION/commits/000000000042.json                     manifest of each table's folders

A job appends its new rows, rewrites the partitions that have deletes, and writes one commit file
last. Readers use the latest commit, so a failed job leaves the previous version intact, and only
one of two concurrent jobs can commit. ``PartitionLayout`` defines how the tables are partitioned.
"""

import json
import re
from collections import ChainMap, Counter
from collections.abc import Callable, Container, Iterator, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from anteroom import schemas
from anteroom.operators.change import Change
from anteroom.operators.joins import lookup
from anteroom.schemas import PARTITION_COLUMN
from anteroom.session import LISTING_SETTINGS, apply_defaults, run_concurrently
from anteroom.sources import files
from anteroom.sources.layout import (
    DEFAULT_PERIOD,
    PERIOD_FORMATS,
    DEFAULT_NUM_SHARDS,
    PartitionLayout,
    gathered,
    write_partitions,
)
from anteroom.sources.scratch import scratch_scope
from anteroom.sources.sizes import choose_bucket_count, is_fragmented
from anteroom.sources.tables import Tables, create_literal_table, read_table

Updates = Mapping[str, Change | DataFrame]

# A partition that spans this many folders is compacted into one on the next update.
MAX_FOLDERS = 16

# The filing or activity columns needed to derive the partition of their child rows.
_PARTITION_LOOKUP_COLUMNS = (
    "filing_uuid",
    "activity_id",
    "dt_posted",
    PARTITION_COLUMN,
)


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job has committed to the store since this job opened it."""


class Store(Tables):
    """The latest version of the tables at ``location``. Unwritten tables are read as empty.

    A new store can be initialized from ``seed``, a plain folder with at least the seven filing
    tables. Each table is read from the seed until its first update; the seed is never modified.
    ``period`` and ``shards`` configure the ``PartitionLayout`` of a new store.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seed: str | None = None,
        tables: Mapping[str, StructType] = schemas.STORE_TABLES,
        period: str = DEFAULT_PERIOD,
        shards: int = DEFAULT_NUM_SHARDS,
    ):
        apply_defaults(spark, LISTING_SETTINGS)
        self.spark = spark
        self.location = location
        self._schemas = tables
        self._opened: dict[str, DataFrame] = {}
        commit_files = files.list_names(spark, f"{location}/commits")
        versions = [
            int(name.removesuffix(".json"))
            for name in commit_files
            if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        self._state = {
            "period": PERIOD_FORMATS[period],
            "shards": shards,
            "tables": {},
            "notes": {},
        }
        if self.version:
            self._state |= json.loads(
                files.read_text(spark, self._commit_path(self.version))
            )
        else:
            self._state["seed"] = seed and files.qualify_path(spark, seed)
        self.layout = PartitionLayout(self._state["period"], self._state["shards"])

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._schemas:
            raise KeyError(f"The store at {self.location} has no table {name}")
        if name not in self._opened:
            self._opened[name] = self.read(name).drop(PARTITION_COLUMN)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)

    @property
    def notes(self) -> Mapping[str, str | int | None]:
        """Key-value metadata that jobs have committed along with their tables."""
        return self._state["notes"]

    def read(self, name: str, within: Container[int] | None = None) -> DataFrame:
        """Read a table with its ``partition`` column, pruned to the ``within`` partitions if given.

        A table that is not partitioned yet, such as a seed table, is read in full without it.
        """
        schema = self._schemas[name]
        folders = self._folders(name)
        if self._is_seeded(name):
            return read_table(self.spark, self._state["seed"], name, schema).drop(
                PARTITION_COLUMN
            )
        base_path = f"{self.location}/data/{name}"
        reader = self.spark.read.schema(schema)
        if not self._is_partitioned(name) and folders:
            return reader.parquet(f"{base_path}/{folders[0]}").drop(PARTITION_COLUMN)
        paths = [
            f"{base_path}/{folder}"
            for folder in folders
            if within is None or _parse_partition_value(folder) in within
        ]
        if not paths:
            return create_literal_table(self.spark, schema)
        return reader.option("basePath", base_path).parquet(*paths).drop("write")

    def partitioned(self, name: str) -> DataFrame:
        """Return a table with its ``partition`` column, deriving it if it is not stored yet."""
        return self._placed(name, self.read(name))

    def changed_in(self, name: str) -> int:
        """Return the version that last modified a table, or 0 if it was never modified."""
        return self._state["tables"].get(name, {}).get("version", 0)

    def commit(
        self, *parts: Updates | Callable[[], Updates], **notes: str | int | None
    ) -> None:
        """Atomically apply a ``Change`` to each named table, or overwrite it with a DataFrame.

        The parts must update disjoint tables. A part that needs Spark jobs to compute can be
        passed as a callable so that it does not block the others.
        """
        write_results = run_concurrently(
            self.spark, [partial(self._write_part, part) for part in parts]
        )
        updated_tables = dict(ChainMap(*write_results))
        state = self._state | {
            "tables": self._state["tables"] | updated_tables,
            "notes": self._state["notes"] | notes,
        }
        try:
            files.write_text(
                self.spark, self._commit_path(self.version + 1), json.dumps(state)
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self.location} has a newer version"
            ) from error
        self.version += 1
        self._state = state
        self._opened = {
            name: df for name, df in self._opened.items() if name not in updated_tables
        }

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders left by earlier versions and failed commits.

        The store never deletes files. Writes for the next version are excluded because they may
        still be in progress.
        """
        unreferenced = []
        for name in self._schemas:
            base_path, active_folders = f"{self.location}/data/{name}", self._folders(
                name
            )
            for write_folder in files.list_names(self.spark, base_path):
                version_match = re.fullmatch(
                    "write=([0-9]+)-[0-9a-f]{32}", write_folder
                )
                if not version_match or int(version_match[1]) > self.version:
                    continue
                in_use = any(
                    folder.startswith(write_folder) for folder in active_folders
                )
                folders = self._list(name, write_folder) if in_use else [write_folder]
                unreferenced += [
                    f"{base_path}/{folder}"
                    for folder in folders
                    if folder not in active_folders
                ]
        return unreferenced

    def _write_part(self, part: Updates | Callable[[], Updates]) -> dict[str, dict]:
        updates = part() if callable(part) else part
        write_tasks = [
            partial(self._update, name, update) for name, update in updates.items()
        ]
        return {
            name: {"version": self.version + 1, "folders": folders}
            for name, folders in zip(
                updates, run_concurrently(self.spark, write_tasks), strict=True
            )
        }

    def _update(self, name: str, update: Change | DataFrame) -> list[str]:
        """Write the data files for an update and return the table's resulting folders."""
        if not isinstance(update, Change):
            return self._write(name, update)
        change = update.mapped(partial(self._placed, name))
        folders = self._folders(name)
        if not self._is_partitioned(name):
            existing_df = self.read(name)
            with scratch_scope():
                retained_df = self._placed(
                    name, change.kept(existing_df), choose_bucket_count(existing_df)
                )
                return self._write(name, change.added_to(retained_df))
        folder_counts = Counter(map(_parse_partition_value, folders))
        partitions_with_deletes = (
            change.losing_partitions(partial(self.read, name)) if folders else ()
        )
        partitions_to_rewrite = {
            p
            for p, count in folder_counts.items()
            if p in partitions_with_deletes or count >= MAX_FOLDERS
        }
        unchanged_folders = [
            folder
            for folder in folders
            if _parse_partition_value(folder) not in partitions_to_rewrite
        ]
        if not partitions_to_rewrite:
            return (
                unchanged_folders
                if change.rows is None
                else unchanged_folders + self._write(name, change.rows)
            )
        existing_df = self.read(name, partitions_to_rewrite)
        if is_fragmented(existing_df, len(partitions_to_rewrite)):
            return unchanged_folders + self._write(name, change.apply(existing_df))
        # The retained rows are already clustered by partition, so only the new rows are shuffled.
        return unchanged_folders + self._write(
            name, change.mapped(gathered).apply(existing_df), gather=False
        )

    def _placed(
        self, name: str, rows: DataFrame, buckets: int | None = None
    ) -> DataFrame:
        """Add the partition column if missing, derived from the rows or from their parent table."""
        if (
            PARTITION_COLUMN in rows.columns
            or PARTITION_COLUMN not in self._schemas[name].names
        ):
            return rows
        if name not in schemas.PARENT_TABLES or "dt_posted" in rows.columns:
            return rows.withColumn(PARTITION_COLUMN, self.layout.partition(name))
        join_key = schemas.TABLE_KEYS[name]
        parent_table = schemas.PARENT_TABLES[name]
        parent_df = self.read(parent_table)
        parent_df = parent_df.select(
            *(
                column
                for column in _PARTITION_LOOKUP_COLUMNS
                if column in parent_df.columns
            )
        )
        lookup_df = self._placed(parent_table, parent_df, buckets).select(
            join_key, PARTITION_COLUMN
        )
        joined_df = lookup(
            rows, lookup_df, join_key, spread_by=rows.columns, buckets=buckets
        )
        return joined_df.fillna(0, PARTITION_COLUMN)

    def _write(self, name: str, rows: DataFrame, *, gather: bool = True) -> list[str]:
        write_folder = f"write={self.version + 1}-{uuid4().hex}"
        schema = self._schemas[name]
        path = f"{self.location}/data/{name}/{write_folder}"
        if PARTITION_COLUMN in rows.columns:
            typed_df = rows.to(schema)
            write_partitions(
                gathered(typed_df) if gather else typed_df,
                path,
                schemas.TABLE_KEYS.get(name),
            )
            return self._list(name, write_folder)
        rows.to(
            StructType([field for field in schema if field.name != PARTITION_COLUMN])
        ).write.parquet(path)
        return [write_folder]

    def _is_seeded(self, name: str) -> bool:
        if not (seed := self._state["seed"]) or self.changed_in(name):
            return False
        return name in schemas.FILING_TABLES or files.exists(
            self.spark, f"{seed}/{name}.parquet"
        )

    def _is_partitioned(self, name: str) -> bool:
        all_partitioned = all(
            f"/{PARTITION_COLUMN}=" in folder for folder in self._folders(name)
        )
        return (
            all_partitioned
            and PARTITION_COLUMN in self._schemas[name].names
            and not self._is_seeded(name)
        )

    def _list(self, name: str, write_folder: str) -> list[str]:
        entries = files.list_names(
            self.spark, f"{self.location}/data/{name}/{write_folder}"
        )
        return [
            f"{write_folder}/{entry}"
            for entry in entries
            if entry.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _folders(self, name: str) -> list[str]:
        return self._state["tables"].get(name, {}).get("folders", [])

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/commits/{version:012d}.json"


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
