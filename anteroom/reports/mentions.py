"""Metrics shared by the topic and ad-hoc search reports.

Both start from *mentions*: one row per filing (and topic) with the filing's columns and its number
of matching ``activities``. Aggregating to filing level first avoids counting a filing's amounts
once per activity and prevents skew in the join with the filings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, when

from anteroom.functions.values import sum_amounts
from anteroom.operators.counting import count_as, with_counts
from anteroom.operators.ordering import page, top_n
from anteroom.operators.tagging import explode_topics
from anteroom.sources.publication import get_sort_order

VOLUME_METRICS = ("activities", "filings", "clients")


def get_topic_mentions(tagged: DataFrame, filings: DataFrame) -> DataFrame:
    """Return one mention per filing and ``topic_key``, given activities with their ``topics``."""
    counts = (
        explode_topics(tagged)
        .groupBy("filing_uuid", "topic_key")
        .agg(count_as("activities"))
    )
    return counts.join(filings, "filing_uuid")


def get_search_mentions(matches: DataFrame, filings: DataFrame) -> DataFrame:
    """Count the matching activities per filing and join the filing's columns."""
    return (
        matches.groupBy("filing_uuid")
        .agg(count_as("activities"))
        .join(filings, "filing_uuid")
    )


def aggregate_volume(
    mentions: DataFrame, spine: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``activities``, ``filings`` and ``clients`` counts to each spine row, defaulting to 0."""
    counts = mentions.groupBy(*group_cols).agg(
        F.sum("activities").alias("activities"),
        count_as("filings"),
        count_distinct("client_id").alias("clients"),
    )
    return with_counts(spine, counts, group_cols)


def trend(
    mentions: DataFrame, spine: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate volume, with nulls for rows that are not ``covered`` so that charts show a gap."""
    masked_metrics = {name: when(col("covered"), col(name)) for name in VOLUME_METRICS}
    return aggregate_volume(mentions, spine, group_cols).withColumns(masked_metrics)


def rank_organizations(
    mentions: DataFrame, limit: int, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank organizations by matching filing count and sum the amounts reported on those filings."""
    totals = mentions.groupBy(*partition_cols, "name_norm").agg(
        count_as("filings"),
        F.sum("activities").alias("activities"),
        sum_amounts("income"),
        sum_amounts("expenses"),
    )
    ranked = top_n(totals, limit, [desc("filings"), "name_norm"], partition_cols)
    return ranked.select(
        *partition_cols,
        "rank",
        "name_norm",
        "filings",
        "activities",
        "income",
        "expenses"
    )


def build_drilldown(matches: DataFrame) -> DataFrame:
    """Return the exact text and filing details of denormalized activities, numbered newest first."""
    detail_cols = [
        "filing_uuid",
        "filing_year",
        "filing_period",
        "dt_posted",
        "client_name",
        "registrant_name",
        "general_issue_code",
        "description",
    ]
    numbered = page(
        matches.select("activity_id", *detail_cols), get_sort_order("activities")
    )
    return numbered.select("activity_id", "position", *detail_cols)
