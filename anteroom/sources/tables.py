"""Read Parquet tables from a plain folder, each a file or subfolder named ``NAME.parquet``."""

import json
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from anteroom import schemas
from anteroom.functions.names import name_key, person_key
from anteroom.sources import files
from anteroom.sources.sizes import input_bytes

Tables = Mapping[str, DataFrame]

FILES_PER_BATCH = 1000

_SCHEMAS = schemas.FILING_TABLES | schemas.SETTING_TABLES | schemas.INPUT_TABLES
_TEXT_TABLES = ("lobbying_activities", "backfill_pages")
_BYTES_PER_TASK = 2**20


class TableFolder(Tables):
    """A mapping of table names to DataFrames, read from a folder with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, _SCHEMAS[name])

    def __iter__(self) -> Iterator[str]:
        return iter(_SCHEMAS)

    def __len__(self) -> int:
        return len(_SCHEMAS)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_parquet(
            self.spark, f"{self.folder}/{name}.parquet", _SCHEMAS[name]
        )


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table from a plain folder with the given schema."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.schema(schema).parquet(path)
    return with_name_key(
        name, repartition_if_unsplittable(df, path) if name in _TEXT_TABLES else df
    )


def repartition_if_unsplittable(rows: DataFrame, path: str) -> DataFrame:
    """Repartition the rows read from ``path`` if it has too few row groups for a parallel scan.

    Some tools write a large file as a single row group, which only one task can read.
    """
    spark = rows.sparkSession
    num_tasks = min(
        spark.sparkContext.defaultParallelism, input_bytes(rows) // _BYTES_PER_TASK
    )
    if num_tasks > 2 and files.has_fewer_row_groups(spark, path, num_tasks / 2):
        return rows.repartition(num_tasks)
    return rows


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or folder as a stream that picks up files as they are added."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # The streaming file source only accepts a single file if the path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def with_name_key(table_name: str, rows: DataFrame) -> DataFrame:
    """Populate missing ``name_norm`` values in the registrant, client and lobbyist tables."""
    if table_name in ("registrants", "lobby_clients"):
        key = name_key("name")
    elif table_name == "lobbyists":
        key = person_key("first_name", "last_name")
    else:
        return rows
    if "name_norm" in rows.columns:
        key = coalesce("name_norm", key)
    return rows.withColumn("name_norm", key)


def create_literal_table(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, this starts no Python worker."""
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    df = spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )
    return df if rows else df.limit(0)
