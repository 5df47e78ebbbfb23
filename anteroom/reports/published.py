"""Reports for consumers who have only the published ``filings`` and ``activities`` tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    equal_null,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from anteroom.functions.names import name_key
from anteroom.functions.text import matching_labels
from anteroom.functions.values import sum_amounts
from anteroom.operators.counting import count_as
from anteroom.operators.ordering import with_rank
from anteroom.operators.tagging import explode_topics, one_per_label
from anteroom.sources.scratch import materialize_bucketed
from anteroom.sources.sizes import choose_bucket_count


def summarize_topics(
    activities: DataFrame, filings: DataFrame, manifest: Mapping
) -> DataFrame:
    """Return volume, rank, amounts and latest description per topic, year and organization.

    Filings without an organization form a separate group with a null rank.
    """
    # Null timestamps sort first, so the maximum is the latest activity, with the lowest id on ties.
    recency_key = struct("dt_posted", bitwise_not("activity_id"), "description")
    mentions = (
        explode_topics(activities)
        .groupBy("topic_key", "filing_uuid")
        .agg(count_as("activities"), F.max(recency_key).alias("latest"))
        .join(filings, "filing_uuid")
    )
    partition_cols = ["topic_key", "filing_year"]
    totals = mentions.groupBy(
        *partition_cols, name_key("client_name").alias("name_norm")
    ).agg(
        F.sum("activities").alias("activities"),
        count_as("filings"),
        sum_amounts("income"),
        sum_amounts("expenses"),
        bool_or("is_first_time_org").alias("first_time"),
        F.max("latest")["description"].alias("latest_description"),
    )
    is_unnamed = col("name_norm") == ""
    is_covered = col("filing_year").isin(manifest["years_covered"])
    return with_rank(
        totals, partition_cols, [is_unnamed, desc("filings"), "name_norm"]
    ).select(
        *partition_cols,
        "name_norm",
        when(~is_unnamed, col("rank").cast("int")).alias("rank"),
        "activities",
        "filings",
        "income",
        "expenses",
        coalesce(is_covered, lit(False)).alias("covered"),
        (col("first_time") & lit(manifest["first_time_reliable"])).alias("first_time"),
        "latest_description",
    )


def find_matching_filings(
    activities: DataFrame, filings: DataFrame, searches: Mapping[str, Column]
) -> DataFrame:
    """Return the matching activity ids per named search and filing, scanning the text once."""
    matches = (
        one_per_label(activities, matching_labels(searches), "search_name")
        .groupBy("search_name", "filing_uuid")
        .agg(sort_array(collect_list("activity_id")).alias("activity_ids"))
    )
    return matches.join(filings, "filing_uuid").select(
        *matches.columns,
        "dt_posted",
        "client_name",
        "registrant_name",
        "income",
        "expenses",
    )


def diff_rows(before: DataFrame, after: DataFrame, key_col: str) -> DataFrame:
    """Return each added, removed or changed ``row_key`` with its ``changed_columns``."""
    value_cols = sorted(name for name in before.columns if name != key_col)
    num_buckets = choose_bucket_count(before, after)
    old_df, new_df = (
        materialize_bucketed(df, [key_col], num_buckets).select(
            key_col, struct(*value_cols).alias(side)
        )
        for side, df in (("old", before), ("new", after))
    )
    changed_cols = matching_labels(
        {name: ~equal_null(f"old.{name}", f"new.{name}") for name in value_cols}
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        old_df.join(new_df, key_col, "full")
        .where(~equal_null("old", "new"))
        .select(
            col(key_col).cast("string").alias("row_key"),
            change_type.alias("change"),
            when(change_type == "changed", changed_cols)
            .otherwise(array())
            .alias("changed_columns"),
        )
    )
