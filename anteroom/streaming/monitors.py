"""Monitoring tables maintained incrementally from the feed.

Each function takes a stream of deliveries and a dedicated ``location`` for its output table and
checkpoint. It processes all available input, updates the table after each micro-batch, and returns
the table. The state depends on the given topics or search, so changing them needs a new location.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    col,
    current_timestamp,
    explode,
    flatten,
    isnotnull,
    max_by,
    min_by,
    pmod,
    quarter,
    size,
    struct,
    to_date,
    unix_micros,
    when,
    year,
    zeroifnull,
)

from anteroom.functions.names import name_key
from anteroom.functions.values import sum_amounts
from anteroom.operators.change import Change, collect_partitions
from anteroom.operators.counting import count_as
from anteroom.operators.tagging import match_nested_topics
from anteroom.operators.validation import get_valid_deliveries
from anteroom.schemas import PARTITION_COLUMN
from anteroom.sources.dictionary import Topic
from anteroom.sources.scratch import materialize
from anteroom.sources.store import Store
from anteroom.streaming.runner import for_each_batch

_POSTING_COUNTS = ["deliveries", "filings", "registrants"]


def topic_counts(
    feed_df: DataFrame, topics: Sequence[Topic], location: str
) -> DataFrame:
    """Aggregate activities, filings and income by topic and year from each filing's latest version.

    Text is tagged before the shuffle, so the state holds only a few small values per filing. Tagged
    filings are partitioned by year, and each batch recomputes only the groups that its filings are
    added to or removed from, in the same commit.
    """
    tags = flatten(match_nested_topics(col("lobbying_activities"), topics))
    filing_struct = struct("filing_year", "income", tags.alias("tags"))
    latest_df = (
        get_valid_deliveries(feed_df)
        .select("filing_uuid", "arrival", filing_struct.alias("copy"))
        .groupBy("filing_uuid")
        .agg(max_by("copy", "arrival").alias("copy"))
        .select("filing_uuid", "copy.*")
        .withColumn(PARTITION_COLUMN, zeroifnull(pmod("filing_year", 10_000)))
    )
    store = _open_store(
        location,
        tagged=latest_df,
        counts=_aggregate_topic_groups(_with_topic_group(latest_df)),
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(batch_df)
        existing_df = store.partitioned("tagged")
        tagged_change = Change(
            updates_df.select("filing_uuid"), updates_df.where(size("tags") > 0)
        )
        affected_filings_df = _with_topic_group(
            tagged_change.removed(existing_df).unionByName(tagged_change.rows)
        )
        groups_df = materialize(
            affected_filings_df.select(PARTITION_COLUMN, "group").distinct()
        )
        merged_df = tagged_change.apply(
            existing_df.where(col(PARTITION_COLUMN).isin(collect_partitions(groups_df)))
        )
        counts_df = _aggregate_topic_groups(_with_topic_group(merged_df)).join(
            groups_df, "group", "left_semi"
        )
        store.commit(
            {
                "tagged": tagged_change,
                "counts": Change(groups_df.select("group"), counts_df),
            }
        )

    for_each_batch(latest_df, f"{location}/checkpoint", write_batch)
    return store["counts"].select("group.*", "activities", "filings", "income")


def detect_new_orgs(
    feed_df: DataFrame, known_orgs_df: DataFrame, location: str
) -> DataFrame:
    """Return the first-posted filing per organization (``name_norm``) not in ``known_orgs_df``."""
    filing_struct = struct(
        col("dt_posted").alias("first_posted"),
        "delivery_id",
        "filing_uuid",
        col("client.name").alias("display_name"),
    )
    earliest_df = (
        get_valid_deliveries(feed_df)
        .where(isnotnull("dt_posted"))
        .groupBy(name_key("client.name").alias("name_norm"))
        .agg(F.min(filing_struct).alias("debut"))
        .select("name_norm", "debut.*")
        .drop("delivery_id")
    )
    known_keys_df = materialize(known_orgs_df.select("name_norm"))

    def filter_new_orgs(updates_df: DataFrame) -> DataFrame:
        return updates_df.where(col("name_norm") != "").join(
            known_keys_df, "name_norm", "left_anti"
        )

    return _upsert_aggregate(
        earliest_df, "name_norm", "first_posted", location, filter_new_orgs
    )


def generate_search_alerts(
    feed_df: DataFrame, predicate: Callable[[Column], Column], location: str
) -> DataFrame:
    """Emit one alert per filing, for its first delivery with an activity matching ``predicate``."""
    client_name = col("client.name").alias("client_name")
    alert_struct = struct("delivery_id", "dt_posted", client_name, "matches")
    first_matches_df = (
        get_valid_deliveries(feed_df)
        .withColumn(
            "matches",
            array_size(F.filter("lobbying_activities", predicate)).cast("long"),
        )
        .where(col("matches") > 0)
        .groupBy("filing_uuid")
        .agg(min_by(alert_struct, "arrival").alias("alert"))
        .select("filing_uuid", "alert.*")
    )
    return _upsert_aggregate(first_matches_df, "filing_uuid", "dt_posted", location)


def count_daily_postings(feed_df: DataFrame, location: str) -> DataFrame:
    """Count deliveries, distinct filings and distinct registrants per posting date.

    Streaming does not support distinct aggregations. Instead, the state holds each value once per
    day, pre-aggregated before the shuffle, and each batch increments the stored counts by the
    values first seen in that batch.
    """
    daily_values_df = (
        get_valid_deliveries(feed_df)
        .where(isnotnull("dt_posted"))
        .withColumn("batch", unix_micros(current_timestamp()))
        .select(
            to_date("dt_posted").alias("posted_date"),
            "batch",
            col("batch").cast("string").alias("deliveries"),
            col("filing_uuid").alias("filings"),
            col("registrant.id").cast("string").alias("registrants"),
        )
        .unpivot(["posted_date", "batch"], _POSTING_COUNTS, "measure", "value")
        .where(isnotnull("value"))
        .groupBy("posted_date", "measure", "value")
        .agg(count_as("rows"), (F.min("batch") == F.max("batch")).alias("is_new"))
    )
    increment = when(col("measure") == "deliveries", col("rows")).otherwise(1)

    def compute_increments(df: DataFrame) -> DataFrame:
        columns = {
            m: when(col("measure") == m, increment).otherwise(0)
            for m in _POSTING_COUNTS
        }
        new_values_df = df.where("is_new").withColumns(columns)
        return new_values_df.select(
            "posted_date", *columns, _quarter_partition("posted_date")
        )

    store = _open_store(location, counts=compute_increments(daily_values_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = materialize(_sum_by_day(compute_increments(batch_df)))
        if store.notes.get("batch") != str(batch_id):
            existing_df = store.partitioned("counts").join(
                increments_df, "posted_date", "left_semi"
            )
            counts_change = Change(
                increments_df.select("posted_date"),
                _sum_by_day(existing_df.unionByName(increments_df)),
            )
            store.commit({"counts": counts_change}, batch=str(batch_id))

    for_each_batch(daily_values_df, f"{location}/checkpoint", write_batch)
    return store["counts"]


def _sum_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy("posted_date", PARTITION_COLUMN).agg(
        *(F.sum(m).alias(m) for m in _POSTING_COUNTS)
    )


def _with_topic_group(filings_df: DataFrame) -> DataFrame:
    topics_df = filings_df.withColumn("topic_key", explode(array_distinct("tags")))
    return topics_df.withColumn("group", struct("topic_key", "filing_year"))


def _aggregate_topic_groups(topics_df: DataFrame) -> DataFrame:
    occurrences = size("tags") - size(array_remove("tags", col("topic_key")))
    return topics_df.groupBy("group", PARTITION_COLUMN).agg(
        F.sum(occurrences).alias("activities"),
        count_as("filings"),
        sum_amounts("income"),
    )


def _upsert_aggregate(
    aggregate_df: DataFrame,
    key_column: str,
    time_column: str,
    location: str,
    filter_updates: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table and return the table.

    The table is partitioned by the quarter of ``time_column``. ``filter_updates`` selects which
    changed rows to upsert.
    """
    output_df = aggregate_df.select("*", _quarter_partition(time_column))
    store = _open_store(location, rows=output_df)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        store.commit(
            {"rows": Change.upsert(filter_updates(materialize(batch_df)), key_column)}
        )

    for_each_batch(output_df, f"{location}/checkpoint", write_batch)
    return store["rows"]


def _quarter_partition(time_column: str) -> Column:
    return zeroifnull(year(time_column) * 10 + quarter(time_column)).alias(
        PARTITION_COLUMN
    )


def _open_store(location: str, **template_dfs: DataFrame) -> Store:
    spark = next(iter(template_dfs.values())).sparkSession
    table_schemas = {name: df.schema.toNullable() for name, df in template_dfs.items()}
    return Store(spark, location, tables=table_schemas)
