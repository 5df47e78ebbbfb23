"""Topic dictionary diagnostics: keyword matches, rule rejections and coverage gaps."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    explode_outer,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_replace,
    rlike,
    size,
    when,
    zip_with,
)

from anteroom import schemas
from anteroom.functions.text import (
    any_phrase_pattern,
    has_keyword,
    matching_labels,
    mask_phrases,
    may_have_keyword,
    whole_word_pattern,
    words,
)
from anteroom.operators.counting import count_as, with_counts
from anteroom.operators.ordering import top_n
from anteroom.operators.tagging import (
    UPPER_TEXT_COLUMN,
    one_per_label,
    filter_without_pushdown,
    with_upper_text,
)
from anteroom.sources.dictionary import Topic, topics_to_table
from anteroom.sources.scratch import materialize
from anteroom.sources.tables import create_literal_table

# Number of counters per frequent-items sketch. This is the maximum Spark allows.
SUMMARY_COUNTERS = 10_000

_TOPIC_SCHEMA = schemas.struct(
    topic_key=schemas.STRING, codes=schemas.STRING_ARRAY, masks=schemas.BOOLEAN
)
_KEYWORD_SCHEMA = schemas.struct(
    _TOPIC_SCHEMA, number=schemas.INT, keyword=schemas.STRING
)
_RULE_SCHEMA = schemas.struct(
    _TOPIC_SCHEMA, phrases=schemas.STRING, keywords=schemas.STRING
)


def count_tags(tags: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Count tags per topic, including unused topics, and add the total across all topics."""
    labels = topics_to_table(tags.sparkSession, topics).select("topic_key", "label")
    tag_counts = with_counts(
        labels, tags.groupBy("topic_key").agg(count_as("tags")), ["topic_key"]
    )
    return tag_counts.withColumn("total_tags", F.sum("tags").over(Window.partitionBy()))


def count_keyword_hits(activities: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Count the activities each keyword matches, tags, and tags as its topic's only match.

    Activities are pre-aggregated by issue code and matched keyword IDs. The remaining topic rules
    are then applied to this small set of combinations.
    """
    text = col("description")
    code = col("general_issue_code")
    keyword_id = col("number")
    keyword_rows = []
    raw_conditions = {}
    masked_conditions = {}
    for topic in topics:
        masked_text = mask_phrases(text, topic.strip_patterns)
        for lower_keyword, keyword in {
            keyword.lower(): keyword for keyword in topic.keywords
        }.items():
            prefilter = may_have_keyword(col(UPPER_TEXT_COLUMN), [keyword])
            raw_conditions[len(keyword_rows)] = when(
                prefilter, has_keyword(text, [keyword])
            )
            if topic.strip_patterns:
                masked_conditions[len(keyword_rows)] = when(
                    prefilter, has_keyword(masked_text, [keyword])
                )
            keyword_rows.append(
                (*_topic_to_row(topic), len(keyword_rows), lower_keyword)
            )
    keywords = create_literal_table(
        activities.sparkSession, _KEYWORD_SCHEMA, keyword_rows
    )

    hits_after_masking = when(col("masks"), col("in_masked_text")).otherwise(
        col("in_text")
    )
    topic_window = Window.partitionBy(code, "in_text", "in_masked_text", "topic_key")
    counts = (
        with_upper_text(activities)
        .withColumn("in_text", matching_labels(raw_conditions, "int"))
        .withColumn("in_masked_text", matching_labels(masked_conditions, "int"))
        .groupBy(code, "in_text", "in_masked_text")
        .count()
        .withColumn("number", explode(array_union("in_text", "in_masked_text")))
        .join(broadcast(keywords), "number")
        .withColumn(
            "tags", _is_code_allowed() & array_contains(hits_after_masking, keyword_id)
        )
        .withColumn("alone", col("tags") & (count_if("tags").over(topic_window) == 1))
        .groupBy("topic_key", "keyword")
        .agg(
            _sum_counts_if(array_contains("in_text", keyword_id)).alias("raw_hits"),
            _sum_counts_if(col("tags")).alias("tagged"),
            _sum_counts_if(col("alone")).alias("sole_hits"),
        )
    )
    return with_counts(
        keywords.select("topic_key", "keyword"), counts, ["topic_key", "keyword"]
    )


def find_rule_rejections(activities: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Find keyword hits rejected by a strip pattern (``masked``) or by issue code (``gated``)."""
    text = col("description")
    upper_text = col(UPPER_TEXT_COLUMN)
    restricted_topics = [
        topic for topic in topics if topic.codes or topic.strip_patterns
    ]
    hit_conditions = {
        topic.key: may_have_keyword(upper_text, topic.keywords)
        & has_keyword(text, topic.keywords)
        for topic in restricted_topics
    }
    rules = [
        (
            *_topic_to_row(t),
            any_phrase_pattern(t.strip_patterns),
            whole_word_pattern(t.keywords),
        )
        for t in restricted_topics
    ]
    matches_after_masking = rlike(regexp_replace(text, col("phrases"), " "), "keywords")
    return (
        one_per_label(
            with_upper_text(activities), matching_labels(hit_conditions), "topic_key"
        )
        .join(
            broadcast(
                create_literal_table(activities.sparkSession, _RULE_SCHEMA, rules)
            ),
            "topic_key",
        )
        .withColumns(
            {
                "masked": col("masks") & ~matches_after_masking,
                "gated": ~_is_code_allowed(),
            }
        )
        .where(col("masked") | col("gated"))
        .select("activity_id", "topic_key", "general_issue_code", "masked", "gated")
    )


def suggest_keywords(
    tagged: DataFrame, topics: Sequence[Topic], limit: int = 10, min_tagged: int = 5
) -> DataFrame:
    """Suggest new keywords per topic, ranked by the share of their activities with that topic."""
    # Count each word under each of the activity's topics, and under a null topic for its total.
    counts = (
        tagged.select(
            array_append("topics", None).alias("counted_under"),
            array_distinct(words("description")).alias("words"),
        )
        .transform(one_per_label, "words", "word")
        .withColumn("topic_key", explode_outer("counted_under"))
        .groupBy("topic_key", "word")
        .agg(count_as("tagged"))
        .where(col("tagged") >= min_tagged)
    )
    keyword_tokens = topics_to_table(tagged.sparkSession, topics).select(
        "topic_key", explode(words(array_join("keywords", " "))).alias("word")
    )
    candidates = (
        counts.withColumn(
            "activities", F.max("tagged").over(Window.partitionBy("word"))
        )
        .where(isnotnull("topic_key"))
        .join(broadcast(keyword_tokens), ["topic_key", "word"], "left_anti")
        .withColumn("share", col("tagged") / col("activities"))
    )
    ranked = top_n(
        candidates, limit, [desc("share"), desc("tagged"), "word"], ["topic_key"]
    )
    return ranked.select("topic_key", "rank", "word", "tagged", "activities", "share")


def find_untagged_phrases(
    tagged: DataFrame, min_share: float = 0.0045, min_length: int = 4
) -> DataFrame:
    """Find the bigrams that occur in at least ``min_share`` of untagged descriptions.

    A frequent-items sketch over all rows selects candidates, and only those are counted exactly.
    A sketch with k counters retains every item that makes up more than 1/k of its input. If the
    counts show that the texts are too long for this guarantee to cover ``min_share``, the phrases
    are hash-partitioned across more sketches and recounted.
    """

    def build_bigram(first: Column, second: Column) -> Column:
        meets_min_length = (length(first) >= min_length) & (
            length(second) >= min_length
        )
        return when(meets_min_length, concat_ws(" ", first, second))

    # Add an empty-string sentinel to every description; its count is the number of descriptions.
    bigrams = array_compact(
        zip_with(array_prepend("words", None), "words", build_bigram)
    )
    phrases = (
        filter_without_pushdown(
            tagged.where(isnotnull("description")), size("topics") == 0
        )
        .select(words("description").alias("words"))
        .select(explode(array_union(bigrams, array(lit("")))).alias("found"))
    )
    num_sketches = 1
    while True:
        counts = _count_frequent(phrases, num_sketches)
        description_count = F.sum(
            when(col("phrase") == "", col("activities")).otherwise(0)
        )
        totals = (
            counts.groupBy("summary")
            .agg(description_count, F.sum("activities"))
            .collect()
        )
        min_count = max(math.ceil(sum(row[1] for row in totals) * min_share), 1)
        # Reserve one counter for the nulls that replace phrases assigned to other sketches.
        load_factor = max((row[2] for row in totals), default=0) / (
            min_count * (SUMMARY_COUNTERS - 1)
        )
        if load_factor < 1:
            is_frequent = (col("phrase") != "") & (col("activities") >= min_count)
            return counts.where(is_frequent).drop("summary")
        num_sketches *= math.ceil(2 * load_factor)


def _count_frequent(phrases: DataFrame, num_sketches: int) -> DataFrame:
    """Count the empty sentinel and candidate phrases exactly, grouping all others under null."""
    sketch_id = pmod(F.hash("found"), num_sketches).alias("summary")
    bucketed = phrases.select(
        *(
            when(sketch_id == n, col("found")).alias(f"part{n}")
            for n in range(num_sketches)
        )
    )
    frequent_items = bucketed.freqItems(bucketed.columns, 1 / SUMMARY_COUNTERS)
    candidate_array = array_union(concat(*frequent_items.columns), array(lit("")))
    candidates = broadcast(
        materialize(frequent_items.select(explode(candidate_array).alias("phrase")))
    )
    joined = phrases.join(candidates, col("found") == col("phrase"), "left")
    return materialize(joined.groupBy(sketch_id, "phrase").agg(count_as("activities")))


def _topic_to_row(topic: Topic) -> tuple:
    """Convert a topic to a tuple matching ``_TOPIC_SCHEMA``."""
    return topic.key, topic.codes, bool(topic.strip_patterns)


def _is_code_allowed() -> Column:
    """Check whether the topic's ``codes`` allowlist is empty or contains the row's issue code."""
    in_allowlist = array_contains("codes", col("general_issue_code"))
    return (size("codes") == 0) | coalesce(in_allowlist, lit(False))


def _sum_counts_if(condition: Column) -> Column:
    return F.sum(when(condition, col("count")))
