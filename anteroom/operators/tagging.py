"""Tag activities with topics, in one pass over the text and with no shuffle.

A keyword index narrows each text to a few candidate topics, and only those are evaluated.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode_outer,
    isnotnull,
    lit,
    sort_array,
    transform,
)

from anteroom.functions.text import (
    has_keyword,
    mask_phrases,
    may_have_keyword,
    upper_case,
)
from anteroom.operators.keyword_index import match_topic_keys
from anteroom.sources.dictionary import Topic
from anteroom.sources.sizes import repartition_small_file

UPPER_TEXT_COLUMN = "_upper_text"


def is_code_allowed(topic: Topic, code: Column) -> Column:
    """Check whether the topic allows this issue code. Null passes only if it lists no codes."""
    return coalesce(code.isin(*topic.codes), lit(False)) if topic.codes else lit(True)


def with_upper_text(activities: DataFrame) -> DataFrame:
    """Add ``UPPER_TEXT_COLUMN`` so the description is uppercased once for all substring checks."""
    return activities.withColumn(UPPER_TEXT_COLUMN, upper_case("description"))


def with_topics(activities: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Add ``topics``, the sorted topic keys of each activity (empty, never null, if none match)."""
    return repartition_small_file(activities).withColumn(
        "topics", _topic_keys_expr(tuple(topics))
    )


def with_stored_topics(activities: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``topics`` from a table of precomputed tags instead of matching the text."""
    topics_by_activity = tags.groupBy("activity_id").agg(
        collect_list("topic_key").alias("topics")
    )
    joined = activities.join(topics_by_activity, "activity_id", "left")
    return joined.withColumn("topics", coalesce(sort_array("topics"), array()))


def has_topic(topic: Topic) -> Column:
    """Check whether an activity matches the topic; null if it has no text.

    The predicates are ordered from cheapest to most expensive and short-circuit on failure.
    """
    text = col("description")
    return (
        is_code_allowed(topic, col("general_issue_code"))
        & may_have_keyword(upper_case(text), topic.keywords)
        & has_keyword(mask_phrases(text, topic.strip_patterns), topic.keywords)
    )


def match_nested_topics(activities: Column, topics: Sequence[Topic]) -> Column:
    """Return the topic keys of each activity in a document's array, without exploding it."""

    def match_activity(activity: Column) -> Column:
        return match_topic_keys(
            topics, activity["description"], activity["general_issue_code"]
        )

    return transform(activities, match_activity)


def one_per_label(rows: DataFrame, labels: Column | str, name: str) -> DataFrame:
    """Explode the ``labels`` array into the column ``name``, one row per element.

    With a plain ``explode``, Spark would infer a non-empty filter that repeats all the matching.
    """
    return rows.withColumn(name, explode_outer(labels)).where(isnotnull(name))


def explode_topics(tagged: DataFrame) -> DataFrame:
    """Explode ``topics`` into one row per ``topic_key``."""
    return one_per_label(tagged, "topics", "topic_key").drop("topics")


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter via a generator so Spark cannot duplicate or push down an expensive predicate."""
    return (
        rows.withColumn("_met", explode_outer(array(condition)))
        .where("_met")
        .drop("_met")
    )


def tag_topics(activities: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Return one row per activity and matching topic, regardless of how many keywords match."""
    return explode_topics(with_topics(activities, topics)).select(
        "activity_id", "topic_key"
    )


@lru_cache(maxsize=8)
def _topic_keys_expr(topics: tuple[Topic, ...]) -> Column:
    """Build the topic matching expression. Cached because building it takes many JVM calls."""
    return match_topic_keys(topics, col("description"), col("general_issue_code"))
