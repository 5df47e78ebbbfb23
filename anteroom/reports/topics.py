"""Reports on lobbying volume, trends and participants by topic.

``tagged`` is any table of activities with a ``topics`` array, such as the published one. Only
activities whose filing is in ``filings`` are counted. ``org_filings`` are filings with the
``name_norm`` of their organization.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    size,
    sort_array,
    to_date,
    when,
)

from anteroom.functions.values import sum_amounts
from anteroom.operators.counting import count_as, cross_join_values, with_counts
from anteroom.operators.coverage import Coverage, build_year_spine
from anteroom.operators.joins import lookup, join_activities, join_filings
from anteroom.operators.tagging import explode_topics, filter_without_pushdown
from anteroom.reports import lobbyists, mentions
from anteroom.reports.mentions import VOLUME_METRICS, get_topic_mentions
from anteroom.schemas import QUARTERS
from anteroom.sources.dictionary import Topic, topics_to_table
from anteroom.sources.scratch import materialize

# 2^14 registers per sketch give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def aggregate_topic_volume(
    tagged: DataFrame, filings: DataFrame, topics: Sequence[Topic]
) -> DataFrame:
    """Count the activities, filings and distinct client ids per topic across all years."""
    labels = topics_to_table(filings.sparkSession, topics).select("topic_key", "label")
    return mentions.aggregate_volume(
        get_topic_mentions(tagged, filings), labels, ["topic_key"]
    )


def compute_yearly_trend(
    tagged: DataFrame, filings: DataFrame, topics: Sequence[Topic], coverage: Coverage
) -> DataFrame:
    """Return each topic's volume by reporting year, null for years that are not fully loaded."""
    spine = cross_join_values(
        build_year_spine(filings, coverage),
        "topic_key",
        [topic.key for topic in topics],
    )
    topic_mentions = get_topic_mentions(tagged, filings.where(coverage.is_done()))
    return mentions.trend(topic_mentions, spine, ["topic_key", "filing_year"])


def compute_quarterly_trend(
    tagged: DataFrame, filings: DataFrame, topics: Sequence[Topic], coverage: Coverage
) -> DataFrame:
    """Return topic volume and share of all activities by quarter; non-quarters map to ``other``."""
    period = col("filing_period")
    covered_filings = filings.where(coverage.is_done()).withColumn(
        "period", when(period.isin(*QUARTERS), period).otherwise("other")
    )
    periods = cross_join_values(
        build_year_spine(filings, coverage), "period", [*QUARTERS, "other"]
    )
    totals = (
        mentions.get_search_mentions(tagged, covered_filings)
        .groupBy("filing_year", "period")
        .agg(F.sum("activities").alias("total"))
    )
    period_totals = periods.join(totals, ["filing_year", "period"], "left")
    spine = cross_join_values(
        period_totals, "topic_key", [topic.key for topic in topics]
    )
    group_cols = ["topic_key", "filing_year", "period"]
    return mentions.trend(
        get_topic_mentions(tagged, covered_filings), spine, group_cols
    ).select(
        *group_cols, *VOLUME_METRICS, (col("activities") / col("total")).alias("share")
    )


def get_top_clients(
    tagged: DataFrame, org_filings: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the organizations with the most filings for each topic."""
    return mentions.rank_organizations(
        get_topic_mentions(tagged, org_filings), limit, ["topic_key"]
    )


def aggregate_reported_amounts(tagged: DataFrame, filings: DataFrame) -> DataFrame:
    """Sum the amounts reported on filings that mention each topic, by year.

    These are not per-topic spending: a filing with two topics counts in full under both.
    """
    return (
        get_topic_mentions(tagged, filings)
        .groupBy("topic_key", "filing_year")
        .agg(
            count_as("filings"),
            count(coalesce("income", "expenses")).alias("filings_with_amount"),
            sum_amounts("income"),
            sum_amounts("expenses"),
        )
    )


def compute_overlap(tagged: DataFrame, filings: DataFrame) -> DataFrame:
    """Return co-occurring topic pairs with shared filing and activity counts and Jaccard index."""
    activity_topics = _get_tagged_activities(tagged, filings)
    by_filing = explode_topics(activity_topics).groupBy("filing_uuid")
    filing_topics = by_filing.agg(sort_array(collect_set("topic_key")).alias("topics"))

    # A topic's self-pair includes all of its filings, so the maximum on each side is its total.
    total_a, total_b = (
        F.max("filings").over(Window.partitionBy(side))
        for side in ("topic_a", "topic_b")
    )
    shared_count = col("filings")
    pairs = (
        _count_topic_pairs(filing_topics, "filings")
        .withColumn("jaccard", shared_count / (total_a + total_b - shared_count))
        .where(col("topic_a") < col("topic_b"))
    )
    pair_stats = with_counts(
        pairs, _count_topic_pairs(activity_topics, "activities"), ["topic_a", "topic_b"]
    )
    return pair_stats.select("topic_a", "topic_b", "filings", "activities", "jaccard")


def government_entities(
    tagged: DataFrame, filings: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return the entities named in each topic's activities, with their share of those activities."""
    tags = explode_topics(_get_tagged_activities(tagged, filings))
    totals = tags.groupBy("topic_key").agg(count_as("total"))
    group_cols = ["topic_key", "entity_name"]
    return (
        join_activities(entities.where(isnotnull("entity_name")), tags, "entity_name")
        .select(*group_cols, "activity_id", "filing_uuid")
        .distinct()
        .groupBy(*group_cols)
        .agg(count_as("activities"), count_distinct("filing_uuid").alias("filings"))
        .join(broadcast(totals), "topic_key")
        .withColumn("share", col("activities") / col("total"))
        .drop("total")
    )


def find_first_topic_mentions(
    tagged: DataFrame, org_filings: DataFrame, first_seen: DataFrame
) -> DataFrame:
    """Return each organization's first mention date per topic and days since its first filing."""
    return (
        get_topic_mentions(tagged, org_filings.where(isnotnull("dt_posted")))
        .groupBy("topic_key", "name_norm")
        .agg(to_date(F.min("dt_posted")).alias("first_topic_date"))
        .join(first_seen, "name_norm")
        .select(
            "topic_key",
            "name_norm",
            "first_topic_date",
            "first_date",
            datediff("first_topic_date", "first_date").alias("days_after_debut"),
        )
    )


def compute_client_turnover(
    tagged: DataFrame,
    org_filings: DataFrame,
    topics: Sequence[Topic],
    coverage: Coverage,
) -> DataFrame:
    """Count each topic's added, retained and churned organizations between fully loaded years."""
    topic_mentions = get_topic_mentions(tagged, org_filings.where(coverage.is_done()))
    # Each mention sets "now" for its own year and "before" for the following year.
    lag = col("lag")
    activity_flags = (
        cross_join_values(topic_mentions, "lag", [0, 1], "int")
        .groupBy(
            "topic_key", (col("filing_year") + lag).alias("filing_year"), "name_norm"
        )
        .agg(bool_or(lag == 0).alias("now"), bool_or(lag == 1).alias("before"))
    )
    is_active = col("now")
    was_active = col("before")
    counts = activity_flags.groupBy("topic_key", "filing_year").agg(
        count_if(is_active & ~was_active).alias("entered"),
        count_if(is_active & was_active).alias("stayed"),
        count_if(was_active & ~is_active).alias("dropped"),
    )
    comparable_years = [
        year for year in coverage.done_years if year - 1 in coverage.done_years
    ]
    spine = cross_join_values(
        _select_topic_keys(org_filings.sparkSession, topics),
        "filing_year",
        comparable_years,
        "int",
    )
    return with_counts(spine, counts, ["topic_key", "filing_year"])


def reach(tagged: DataFrame, org_filings: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct organization counts for each topic.

    Cumulative counts merge the yearly HyperLogLog sketches instead of reaggregating the filings.
    """
    yearly_sketches = (
        get_topic_mentions(tagged, org_filings.where(isnotnull("filing_year")))
        .groupBy("topic_key", "filing_year")
        .agg(
            F.sum("activities").alias("activities"),
            hll_sketch_agg("name_norm", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("topic_key").orderBy("filing_year")
    )
    return yearly_sketches.select(
        "topic_key",
        "filing_year",
        "activities",
        hll_sketch_estimate("sketch").alias("organizations"),
        hll_sketch_estimate(cumulative_sketch).alias("organizations_to_date"),
    )


def former_officials(
    tagged: DataFrame,
    filings: DataFrame,
    topics: Sequence[Topic],
    activity_lobbyists: DataFrame,
) -> DataFrame:
    """Count each topic's lobbyists, former officials, and activities naming a former official."""
    tags = join_filings(explode_topics(tagged), filings, counted=tagged).select(
        "activity_id", "topic_key"
    )
    topic_lobbyists = lookup(
        join_activities(activity_lobbyists, tags, "lobbyist_id"),
        lobbyists.former_officials(activity_lobbyists).withColumn(
            "official", lit(True)
        ),
        "lobbyist_id",
        spread_by="activity_id",
        counted=activity_lobbyists,
    )

    def count_distinct_if_official(column: str) -> Column:
        return count_distinct(when(col("official"), col(column)))

    counts = topic_lobbyists.groupBy("topic_key").agg(
        count_distinct("lobbyist_id").alias("lobbyists"),
        count_distinct_if_official("lobbyist_id").alias("former_officials"),
        count_distinct_if_official("activity_id").alias("activities_with_official"),
    )
    return with_counts(
        _select_topic_keys(filings.sparkSession, topics), counts, ["topic_key"]
    )


def _select_topic_keys(spark: SparkSession, topics: Sequence[Topic]) -> DataFrame:
    return topics_to_table(spark, topics).select("topic_key")


def _get_tagged_activities(tagged: DataFrame, filings: DataFrame) -> DataFrame:
    """Materialize the ids and topics of stored filings' tagged activities so matching runs once."""
    activities = join_filings(
        filter_without_pushdown(tagged, size("topics") > 0), filings, counted=tagged
    )
    return materialize(activities.select("activity_id", "filing_uuid", "topics"))


def _count_topic_pairs(df: DataFrame, count_col: str) -> DataFrame:
    """Count the rows whose ``topics`` contain both ``topic_a`` and ``topic_b``.

    Rows are pre-aggregated by ``topics``, so pairs are generated once per distinct array.
    """
    return (
        df.groupBy("topics")
        .count()
        .withColumn("topic_a", explode("topics"))
        .withColumn("topic_b", explode("topics"))
        .groupBy("topic_a", "topic_b")
        .agg(F.sum("count").alias(count_col))
    )
