"""Organization reports across client ids. ``org_filings`` are filings with a ``name_norm``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    isnotnull,
    lit,
    sort_array,
    substr,
    to_date,
    when,
    year,
)

from anteroom.functions.values import sum_amounts
from anteroom.operators.counting import count_as
from anteroom.operators.graph import pagerank
from anteroom.reports.mentions import get_topic_mentions


def profiles(org_filings: DataFrame, tagged: DataFrame) -> DataFrame:
    """Return one summary row per organization, given activities with their ``topics``."""
    totals = org_filings.groupBy("name_norm").agg(
        count_as("filings"),
        count_distinct("client_id").alias("client_ids"),
        count_distinct("registrant_id").alias("registrants"),
        to_date(F.min("dt_posted")).alias("first_date"),
        to_date(F.max("dt_posted")).alias("last_date"),
        sum_amounts("income"),
        sum_amounts("expenses"),
    )
    topics = (
        get_topic_mentions(tagged, org_filings)
        .groupBy("name_norm")
        .agg(sort_array(collect_set("topic_key")).alias("topics"))
    )
    summary = totals.join(topics, "name_norm", "left")
    return summary.withColumn("topics", coalesce("topics", array()))


def compute_cohort_retention(org_filings: DataFrame) -> DataFrame:
    """Return active organizations and retention rate per first-year cohort and calendar year."""
    active_years = (
        org_filings.where(isnotnull("dt_posted"))
        .select("name_norm", year("dt_posted").alias("posted_year"))
        .distinct()
    )
    cohort_year = F.min("posted_year").over(Window.partitionBy("name_norm"))
    # Every member is active in the cohort's first year, so the maximum count is the cohort size.
    cohort_size = F.max("organizations").over(Window.partitionBy("debut_year"))
    return (
        active_years.withColumn("debut_year", cohort_year)
        .groupBy("debut_year", "posted_year")
        .agg(count_as("organizations"))
        .withColumn("share", col("organizations") / cohort_size)
    )


def compute_network_rank(org_filings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for firms and organizations, weighting edges by shared filing count."""
    edges = (
        org_filings.where(isnotnull("registrant_id"))
        .groupBy("registrant_id", "name_norm")
        .agg(count_as("weight"))
        .select(
            concat(lit("r"), "registrant_id").alias("a"),
            concat(lit("o"), "name_norm").alias("b"),
            "weight",
        )
    )
    node_type = when(col("node").startswith("r"), "registrant").otherwise(
        "organization"
    )
    return pagerank(edges, iterations).select(
        node_type.alias("kind"),
        substr("node", lit(2)).alias("node"),
        "neighbours",
        "score",
    )
