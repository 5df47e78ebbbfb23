"""Build the three published datasets and their manifest from the store."""

import logging
from collections import ChainMap
from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, size

from anteroom.operators.coverage import Coverage
from anteroom.operators.datasets import (
    build_wide_activities,
    build_wide_filings,
    enrich_filings,
)
from anteroom.operators.joins import has_hot_keys
from anteroom.operators.parties import org_first_seen
from anteroom.operators.tagging import explode_topics, with_topics
from anteroom.sources.dictionary import Topic, topics_to_table
from anteroom.sources.publication import Publication
from anteroom.sources.scratch import materialize_bucketed, materialize, scratch_scope
from anteroom.sources.sizes import choose_bucket_count
from anteroom.sources.store import Store, Updates

log = logging.getLogger(__name__)


def publish(
    store: Store, topics: Sequence[Topic], destination: str, now: datetime | None = None
) -> Publication:
    """Rebuild topic tags and ``org_first_seen``, then replace the publication at ``destination``.

    Both are fully rebuilt because a dictionary edit or client rename affects historical rows.
    Activities are tagged once and materialized for both the tags and the published rows. The
    manifest is written last and takes its version from ``now``, which defaults to the current time.
    """
    first_seen_df = org_first_seen(store["filings"], store["lobby_clients"])
    activities_df = store.read("lobbying_activities").drop("foreign_entity_issues")
    coverage = Coverage.read(store["ingest_state"])
    publication = Publication(store.spark, destination)
    num_buckets = choose_bucket_count(activities_df, store["filings"])
    # Skip bucketing on skewed data: only a shuffle spreads a huge filing's activities across tasks.
    if num_buckets and has_hot_keys(activities_df, "filing_uuid"):
        num_buckets = None
    elif num_buckets:
        # Each bucket's task also sorts its activities' entities, so include them in the sizing.
        num_buckets = choose_bucket_count(
            activities_df, store["filings"], store["activity_government_entities"]
        )
    with scratch_scope():
        get_tagged_df = cache(
            lambda: _materialize_by_filing(
                with_topics(activities_df, topics), num_buckets
            )
        )
        store.commit(
            lambda: _build_tag_updates(get_tagged_df(), topics),
            {"org_first_seen": first_seen_df},
        )
        enriched_df = _materialize_by_filing(
            enrich_filings(store, store["org_first_seen"], num_buckets), num_buckets
        )
        tables = ChainMap({"lobbying_activities": get_tagged_df()}, store)
        datasets = {
            "filings": build_wide_filings(tables, enriched_df, num_buckets),
            "activities": build_wide_activities(
                get_tagged_df(), enriched_df, counted=activities_df
            ),
            "org_first_seen": store["org_first_seen"],
        }
        manifest = publication.replace(
            datasets,
            now,
            years_covered=coverage.done_years,
            first_time_reliable=coverage.first_time_reliable,
            topics={topic.key: topic.entry for topic in topics},
        )
    log.info(
        "Published version %d with rows %s", manifest["version"], manifest["row_counts"]
    )
    return publication


def rebuild_tags(store: Store, topics: Sequence[Topic]) -> Updates:
    """Recompute all topic tags and return updates for the tag and topic dictionary tables."""
    return _build_tag_updates(
        with_topics(store.read("lobbying_activities"), topics), topics
    )


def has_current_tags(store: Store) -> bool:
    """Check whether the stored tags are up to date. Newly merged filings have no tags."""
    tags_version = store.changed_in("topic_dictionary")
    return (
        store.changed_in("lobbying_activities")
        < tags_version
        == store.changed_in("activity_topics")
    )


def republish(
    store: Store, topics: Sequence[Topic], destination: str, now: datetime | None = None
) -> DataFrame:
    """Republish with an updated topic dictionary and return the activities whose topics changed."""
    before_df = materialize(
        _select_activity_topics(Publication(store.spark, destination), "topics_before")
    )
    after_df = _select_activity_topics(
        publish(store, topics, destination, now), "topics_after"
    )
    topic_cols = {
        name: coalesce(name, array()) for name in ("topics_before", "topics_after")
    }
    joined_df = before_df.join(after_df, "activity_id", "full").withColumns(topic_cols)
    return joined_df.where(col("topics_before") != col("topics_after"))


def _materialize_by_filing(df: DataFrame, num_buckets: int | None) -> DataFrame:
    """Materialize ``df`` for reuse, bucketed by the filing join key if ``num_buckets`` is set."""
    return (
        materialize_bucketed(df, ["filing_uuid"], num_buckets)
        if num_buckets
        else materialize(df)
    )


def _build_tag_updates(tagged_df: DataFrame, topics: Sequence[Topic]) -> Updates:
    dictionary_df = topics_to_table(tagged_df.sparkSession, topics)
    return {
        "activity_topics": explode_topics(tagged_df),
        "topic_dictionary": dictionary_df,
    }


def _select_activity_topics(publication: Publication, alias: str) -> DataFrame:
    tagged_df = publication.read("activities").where(size("topics") > 0)
    return tagged_df.select("activity_id", col("topics").alias(alias))
