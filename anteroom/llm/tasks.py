"""Run vectorized functions inside Spark tasks, on slices of bounded size."""

import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count, pairwise
from pathlib import Path
from typing import Tuple
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from anteroom.llm.arrays import run_start_mask, counts_to_offsets, to_struct_array
from anteroom.session import apply_defaults
from anteroom.sources import files
from anteroom.sources.scratch import get_shared_folder

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

# Target slice size; a longer text is never split. Processing needs about 50x this much memory.
SLICE_BYTES = 2**20

_WORKER_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet = WeakSet()


def with_computed(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``input_cols``.

    The first input column determines the slice size. Non-input columns stay in the JVM. An
    existing column with the same name as an output column is replaced.
    """
    prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    output_names = return_type.names

    def compute_batches(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, stop in _iter_slices(
                _row_sizes(columns[0]), np.arange(len(columns[0]))
            ):
                result = compute(*(column[start:stop] for column in columns))
                yield to_struct_array(**{name: result[name] for name in output_names})
        _release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = arrow_udf(compute_batches, return_type).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    output_cols = {name: col(result_col)[name] for name in output_names}
    return (
        df.withColumn(result_col, compute_udf(*input_cols))
        .withColumns(output_cols)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's iterator of Arrow record batches."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in compute(batches):
            yield pa.record_batch(dict(result), output_schema)
        _release_memory()

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    *,
    sized_by: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute`` to batches of complete groups, passing the group offsets with each batch.

    The ``key`` column must be numeric, and the caller must ensure that no group is large.
    """

    def compute_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        group_starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
        for start, stop in _iter_slices(_row_sizes(batch[sized_by]), group_starts):
            group_offsets = (
                np.append(
                    group_starts[(group_starts >= start) & (group_starts < stop)], stop
                )
                - start
            )
            yield compute(batch[start:stop], group_offsets)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            yield from compute_slices(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        for batch in pending:
            yield from compute_slices(batch)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order), map_partition, schema
    )


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to executors that may not have it."""
    apply_defaults(spark, _WORKER_CONF)
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = files.qualify_path(
        spark, files.TemporaryFolder(spark, get_shared_folder(spark)).path
    )
    zip_path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def _release_memory() -> None:
    """Release unused Arrow pool memory, since Python workers are reused across tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _row_sizes(column: pa.Array) -> np.ndarray:
    is_list = pa.types.is_list(column.type)
    return (
        (column.value_lengths() if is_list else pc.binary_length(column))
        .fill_null(0)
        .to_numpy()
    )


def _iter_slices(
    sizes: np.ndarray, allowed_starts: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges of about ``SLICE_BYTES`` that begin only at ``allowed_starts``."""
    starts = allowed_starts[
        run_start_mask(counts_to_offsets(sizes)[allowed_starts] // SLICE_BYTES)
    ]
    return pairwise([*starts.tolist(), len(sizes)])
