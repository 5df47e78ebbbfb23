"""Readers for the listing pages that a downloader has fetched to storage.

Each function takes ``spark.read``, or ``spark.readStream`` to pick up new files as they arrive. It
returns one row per fetch, with ``fetch_id``, ``filing_year``, ``page_no`` and the raw response
``body``, so that malformed responses can be reported downstream.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from anteroom import schemas

Reader = DataFrameReader | DataStreamReader

_PAGE_FILE_PATTERN = r"^([0-9]{4})_([0-9]+)_([0-9]+)\.json"


def read_fetch_table(reader: Reader, path: str) -> DataFrame:
    """Read a Parquet table of fetches, which may be partitioned by ``filing_year``."""
    return reader.schema(schemas.FETCHES).parquet(path)


def read_fetch_log(reader: Reader, folder: str) -> DataFrame:
    """Read JSON Lines files with one fetch per line.

    A malformed line fails the read, because the lost page can no longer be identified.
    """
    return reader.schema(schemas.FETCHES).option("mode", "FAILFAST").json(folder)


def read_page_files(reader: Reader, folder: str) -> DataFrame:
    """Read files named ``YEAR_PAGE_FETCH.json``, each containing one response.

    An empty file yields a fetch with a null body, so that it stops a backfill. Streaming reads
    skip empty files.
    """
    responses_df = reader.text(folder, wholetext=True).select(
        "_metadata.file_name", "value"
    )
    if not responses_df.isStreaming:
        empty_files_df = _list_empty_files(responses_df.sparkSession, folder)
        responses_df = responses_df.unionByName(
            empty_files_df, allowMissingColumns=True
        )
    name = col("file_name")
    validated_name = when(name.rlike(_PAGE_FILE_PATTERN), name).otherwise(
        raise_error(
            concat(lit("Expected a file called YEAR_PAGE_FETCH.json, not "), name)
        )
    )
    return responses_df.select(
        regexp_extract(validated_name, _PAGE_FILE_PATTERN, 3)
        .cast("long")
        .alias("fetch_id"),
        regexp_extract(validated_name, _PAGE_FILE_PATTERN, 1)
        .cast("int")
        .alias("filing_year"),
        regexp_extract(validated_name, _PAGE_FILE_PATTERN, 2)
        .cast("long")
        .alias("page_no"),
        col("value").alias("body"),
    )


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each empty file, which Spark lists but produces no row for.

    Reuses Spark's existing file listing and parallelizes it without leaving the JVM.
    """
    non_empty_df = (
        spark.read.format("binaryFile").load(folder).select("_metadata.file_name")
    )
    jvm = spark._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        non_empty_df._jdf.inputFiles()
    )
    rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(paths)
    ).rdd()
    paths_ds = spark._jsparkSession.createDataset(
        rdd, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    names_df = DataFrame(paths_ds.toDF(), spark).select(
        substring_index("value", "/", -1)
    )
    return names_df.toDF("file_name").subtract(non_empty_df)
