"""Queries on the topics defined in the topic dictionary."""

from pyspark.sql import DataFrame, SparkSession

from anteroom.operators.parties import org_first_seen
from anteroom.plans.inputs import Inputs
from anteroom.reports import engagements, mentions, topics


def topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lobbying volume by topic."""
    inputs = Inputs(spark, data_dir)
    return topics.aggregate_topic_volume(
        inputs.tagged, inputs["filings"], inputs.topics
    )


def topic_trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's trend by reporting year, with gaps for years not fully loaded."""
    inputs = Inputs(spark, data_dir)
    return topics.compute_yearly_trend(
        inputs.tagged, inputs["filings"], inputs.topics, inputs.coverage
    )


def topic_trend_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's volume and share of all lobbying by reporting period."""
    inputs = Inputs(spark, data_dir)
    return topics.compute_quarterly_trend(
        inputs.tagged, inputs["filings"], inputs.topics, inputs.coverage
    )


def topic_top_clients(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top organizations by filing count for each topic."""
    inputs = Inputs(spark, data_dir)
    return topics.get_top_clients(inputs.tagged, inputs.org_filings, limit)


def client_drilldown(
    spark: SparkSession,
    data_dir: str,
    topic: str = "import_levies",
    client: str = "Veltrasko Harbor Mills, Inc.",
) -> DataFrame:
    """Return the verbatim text an organization filed on a topic, across all its name variants."""
    inputs = Inputs(spark, data_dir)
    return mentions.build_drilldown(inputs.find(inputs.on_topic(topic), client))


def topic_reported_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the amounts reported on filings that mention each topic, by year."""
    inputs = Inputs(spark, data_dir)
    return topics.aggregate_reported_amounts(inputs.tagged, inputs["filings"])


def topic_standing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts on effective reports by topic and year, so amended reports count once."""
    inputs = Inputs(spark, data_dir)
    return topics.aggregate_reported_amounts(
        inputs.tagged, engagements.drop_superseded_reports(inputs["filings"])
    )


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic co-occurrence."""
    inputs = Inputs(spark, data_dir)
    return topics.compute_overlap(inputs.tagged, inputs["filings"])


def topic_government_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the government entities lobbied on each topic."""
    inputs = Inputs(spark, data_dir)
    entities = inputs["activity_government_entities"]
    return topics.government_entities(inputs.tagged, inputs["filings"], entities)


def topic_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each organization's first mention of each topic."""
    inputs = Inputs(spark, data_dir)
    first_seen = org_first_seen(inputs["filings"], inputs["lobby_clients"])
    return topics.find_first_topic_mentions(
        inputs.tagged, inputs.org_filings, first_seen
    )


def topic_client_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organizations each topic gains, retains and loses year over year."""
    inputs = Inputs(spark, data_dir)
    return topics.compute_client_turnover(
        inputs.tagged, inputs.org_filings, inputs.topics, inputs.coverage
    )


def topic_former_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each topic's lobbying involves former government officials."""
    inputs = Inputs(spark, data_dir)
    activity_lobbyists = inputs["activity_lobbyists"]
    return topics.former_officials(
        inputs.tagged, inputs["filings"], inputs.topics, activity_lobbyists
    )


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative distinct organization counts for each topic."""
    inputs = Inputs(spark, data_dir)
    return topics.reach(inputs.tagged, inputs.org_filings)
