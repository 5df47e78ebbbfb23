"""Partitioning scheme for store tables, and a Parquet layout optimized for key lookups."""

from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, pmod, shiftright, zeroifnull

from anteroom import schemas
from anteroom.schemas import PARTITION_COLUMN
from anteroom.sources.scratch import COMPRESSION
from anteroom.sources.sizes import estimate_tasks_if_small

# Date formats that derive a partition value from the posting timestamp.
PERIOD_FORMATS = {
    "day": "yyyyMMdd",
    "month": "yyyyMM",
    "quarter": "yyyyQ",
    "year": "yyyy",
}

# Reports cluster around quarterly deadlines, so monthly partitions would triple the file count
# for little gain.
DEFAULT_PERIOD = "quarter"
DEFAULT_NUM_SHARDS = 16

# Log tables assign blocks of 2**20 consecutive ids round-robin to this many partitions.
_LOG_ID_BITS, _LOG_PARTITIONS = 20, 4096

# Sized so that a row group's Bloom filter stays selective for lookups of thousands of keys.
_ROW_GROUP_ROWS = 100_000
_FILTER_BYTES = 2**19
_FALSE_POSITIVES = 1e-6


@dataclass(frozen=True)
class PartitionLayout:
    """The partitioning scheme of a store.

    Filings are partitioned by posting ``period``, one of the ``PERIOD_FORMATS``, with undated
    filings in partition 0. Registrants, clients and lobbyists are hash-partitioned by id into
    ``shards`` partitions. Log tables (quarantines and the ledger) are partitioned by id range.
    """

    period: str = PERIOD_FORMATS[DEFAULT_PERIOD]
    shards: int = DEFAULT_NUM_SHARDS

    def partition(self, table: str) -> Column:
        """Return the table's partition expression, based on its key or ``dt_posted``."""
        if table in schemas.PARTY_TABLES:
            value = F.crc32(col(schemas.TABLE_KEYS[table]).cast("string")) % self.shards
        elif table in schemas.LOG_TABLES:
            value = pmod(
                shiftright(schemas.TABLE_KEYS[table], _LOG_ID_BITS), _LOG_PARTITIONS
            )
        else:
            value = date_format("dt_posted", self.period)
        return zeroifnull(value.try_cast("int"))

    def shards_of(self, party_ids: Iterable[int]) -> set[int]:
        """Return the partitions that the given party ids hash to."""
        return {crc32(str(party_id).encode()) % self.shards for party_id in party_ids}


def gathered(rows: DataFrame) -> DataFrame:
    """Repartition so each table partition uses as few tasks, and so files, as its size allows."""
    # For small inputs the file count dominates the cost, and AQE would write them all in one task.
    if (num_tasks := estimate_tasks_if_small(rows)) is None:
        return rows.hint("rebalance", PARTITION_COLUMN)
    return (
        rows.repartition(num_tasks, PARTITION_COLUMN)
        if num_tasks > 1
        else rows.coalesce(1)
    )


def write_partitions(rows: DataFrame, path: str, key: str | None) -> None:
    """Write partitioned Parquet. If ``key`` is given, sort by it and add Bloom filters on it.

    A lookup for a list of keys then reads only the row groups that contain a match.
    """
    writer = rows.write
    if key is not None:
        parquet_options = {
            "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": _FILTER_BYTES,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.fpp#{key}": _FALSE_POSITIVES,
            f"parquet.bloom.filter.candidates.number#{key}": 8,
        }
        writer = rows.sortWithinPartitions(PARTITION_COLUMN, key).write.options(
            **parquet_options
        )
    writer.parquet(path, partitionBy=PARTITION_COLUMN, compression=COMPRESSION)
