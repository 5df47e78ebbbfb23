"""Maintain the topic dictionary and the issue codes that it relies on."""

from pyspark.sql import DataFrame, SparkSession

from anteroom.models import issue_codes, missed_mentions, themes
from anteroom.models.features import get_activities_with_text
from anteroom.operators.tagging import explode_topics
from anteroom.plans.inputs import Inputs
from anteroom.reports import dictionary


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags per topic, including unused topics."""
    inputs = Inputs(spark, data_dir)
    return dictionary.count_tags(explode_topics(inputs.tagged), inputs.topics)


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits each keyword contributes to its topic, to find unused and redundant ones."""
    inputs = Inputs(spark, data_dir)
    return dictionary.count_keyword_hits(inputs["lobbying_activities"], inputs.topics)


def topic_rule_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keyword hits rejected by a topic's strip patterns or allowed issue codes."""
    inputs = Inputs(spark, data_dir)
    return dictionary.find_rule_rejections(inputs["lobbying_activities"], inputs.topics)


def keyword_suggestions(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Suggest words that co-occur with each topic but are not among its keywords."""
    inputs = Inputs(spark, data_dir)
    return dictionary.suggest_keywords(inputs.tagged, inputs.topics, limit)


def approx_untagged_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams in text that matches no topic."""
    return dictionary.find_untagged_phrases(Inputs(spark, data_dir).tagged)


def predict_issue_codes(
    spark: SparkSession, data_dir: str, last_training_year: int = 2019
) -> DataFrame:
    """Predict issue codes from the text of newer activities and those without a code."""
    return issue_codes.predict_issue_codes(
        _load_activities_with_text(Inputs(spark, data_dir)), last_training_year
    )


def score_missed_mentions(
    spark: SparkSession,
    data_dir: str,
    topic: str = "import_levies",
    last_training_year: int = 2019,
) -> DataFrame:
    """Score each newer activity's relevance to a topic, whether or not it contains a keyword."""
    inputs = Inputs(spark, data_dir)
    activities = _load_activities_with_text(inputs)
    return missed_mentions.score_mentions(
        activities, inputs.topic(topic), last_training_year
    )


def discover_themes(
    spark: SparkSession, data_dir: str, theme_count: int = 24
) -> DataFrame:
    """Discover themes in activity text and return their top terms and yearly volume."""
    activities = _load_activities_with_text(Inputs(spark, data_dir))
    return themes.aggregate_yearly_volume(themes.with_themes(activities, theme_count))


def _load_activities_with_text(inputs: Inputs) -> DataFrame:
    return get_activities_with_text(inputs["lobbying_activities"], inputs["filings"])
