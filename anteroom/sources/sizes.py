"""Estimate DataFrame sizes from file statistics, without running a Spark job."""

from pyspark.sql import DataFrame

# Minimum input per task, size below which Spark never splits input, and maximum input per task.
_LEAST_TASK_BYTES = 2**19
_UNSPLIT_BYTES = 2**22
_MOST_TASK_BYTES = 2**27

# Minimum input size worth bucketing, and the bucket size that a task can sort in memory.
_LEAST_BUCKETED_BYTES = 2**22
_BUCKET_BYTES = 2**25

# Every task writes one file per bucket, so more buckets would produce too many small files.
MAX_BUCKETS = 512

# A table needs one file per partition plus one per _FILE_BYTES of data. It counts as fragmented
# above _SPARE_FILES times that number.
_FILE_BYTES, _SPARE_FILES = 2**27, 8


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the distinct source relations in the DataFrame's plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relations = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(relation.stats().sizeInBytes()) for relation in relations.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's entire input fits within the broadcast join threshold.

    This check is safe for DataFrames that filter or aggregate their input, but do not explode it.
    """
    return input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_tasks_if_small(rows: DataFrame) -> int | None:
    """Estimate a task count for a small input, or return None if it would not fit in one task."""
    size = input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        min(size // _LEAST_TASK_BYTES + 1, cores) if size <= _MOST_TASK_BYTES else None
    )


def choose_bucket_count(*tables: DataFrame) -> int | None:
    """Return the bucket count for joining the tables, or None if their size favors a shuffle."""
    size = sum(map(input_bytes, tables))
    if not _LEAST_BUCKETED_BYTES <= size < MAX_BUCKETS * _BUCKET_BYTES:
        return None
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(
        min(size // _LEAST_TASK_BYTES + 2, cores, MAX_BUCKETS),
        estimate_sort_partitions(size),
    )


def estimate_sort_partitions(size: int) -> int:
    """Estimate how many partitions ``size`` bytes of input need for each to sort in memory."""
    return size // _BUCKET_BYTES + 1


def is_fragmented(df: DataFrame, num_partitions: int) -> bool:
    """Return whether a table is tiny or has far more files than its size and partitions require."""
    size = input_bytes(df)
    expected_files = num_partitions + size // _FILE_BYTES
    return size < _UNSPLIT_BYTES or len(df.inputFiles()) > _SPARE_FILES * expected_files


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce a DataFrame to one partition if it is tiny, so grouping it needs no shuffle."""
    return rows.coalesce(1) if input_bytes(rows) < _UNSPLIT_BYTES else rows


def repartition_small_file(rows: DataFrame) -> DataFrame:
    """Repartition a single file too small for Spark to split, to parallelize costly row work."""
    if rows.isStreaming or not _LEAST_TASK_BYTES <= input_bytes(rows) < _UNSPLIT_BYTES:
        return rows
    return (
        rows.repartition(estimate_tasks_if_small(rows))
        if len(rows.inputFiles()) == 1
        else rows
    )
