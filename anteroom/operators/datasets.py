"""Build the two denormalized datasets that consumers query instead of joining the store tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, collect_set, sort_array

from anteroom import schemas
from anteroom.operators.joins import join_activities, join_filings
from anteroom.operators.parties import (
    filter_filings_by_party,
    with_first_time_flag,
    with_parties,
)
from anteroom.operators.tagging import filter_without_pushdown
from anteroom.sources.scratch import materialize_bucketed, materialize
from anteroom.sources.tables import Tables


def aggregate_filing_lists(
    activities: DataFrame, entities: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Collect sorted, distinct issue codes and government entities per filing with activities."""
    activity_keys = activities.select("activity_id", "filing_uuid")
    entity_names = join_activities(
        entities, activity_keys, "entity_name", buckets=buckets
    ).drop("activity_id")
    entity_names = materialize_bucketed(entity_names, ["filing_uuid"], buckets)
    issue_codes = _collect_set_per_filing(
        activities, "general_issue_code", "issue_codes"
    )
    filing_lists = issue_codes.join(
        _collect_set_per_filing(entity_names, "entity_name", "government_entities"),
        "filing_uuid",
        "left",
    )
    return filing_lists.withColumn(
        "government_entities", coalesce("government_entities", array())
    )


def with_filing_lists(
    filings: DataFrame,
    activities: DataFrame,
    entities: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``issue_codes`` (null if no activities) and ``government_entities`` (empty if none)."""
    joined = filings.join(
        aggregate_filing_lists(activities, entities, buckets), "filing_uuid", "left"
    )
    return joined.withColumn(
        "government_entities", coalesce("government_entities", array())
    )


def enrich_filings(
    tables: Tables, first_seen: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Add party names and the first-time flag, returning all published columns except the lists."""
    filings = _select_published_columns(tables["filings"])
    clients = tables["lobby_clients"].select(
        "client_id", "name", "name_norm", "state", "country"
    )
    flagged = with_first_time_flag(
        filings, tables["registrants"], clients, first_seen, buckets
    )
    return _select_published_columns(flagged)


def build_wide_filings(
    tables: Tables, enriched_filings: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Build exactly one row per filing from the output of ``enrich_filings``."""
    activities = tables["lobbying_activities"]
    entities = tables["activity_government_entities"]
    wide_filings = with_filing_lists(enriched_filings, activities, entities, buckets)
    return wide_filings.select(*schemas.DATASETS["filings"].names)


def build_wide_activities(
    tagged: DataFrame, enriched_filings: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Build one row per activity of ``enriched_filings``, with its topics, period and party names.

    Amounts are excluded because they are filing-level and would be counted once per activity.
    """
    return join_filings(tagged, enriched_filings, counted).select(
        *schemas.DATASETS["activities"].names
    )


def find_activities(
    tables: Tables, condition: Column, client: str | None = None
) -> DataFrame:
    """Return the activities matching ``condition``, joined to their filings and parties.

    ``client`` filters to one organization, under any spelling of its name, before text matching.
    Each filtered table is materialized. If it turns out to be small, it filters the large tables
    without counting or shuffling them.
    """
    filings, activities = tables["filings"], tables["lobbying_activities"]
    if client is None:
        matched_activities = materialize(activities.where(condition))
        uuids = matched_activities.select("filing_uuid").distinct()
        filings = materialize(filings.join(uuids, "filing_uuid", "left_semi"))
    else:
        filings = filter_filings_by_party(
            filings, tables["lobby_clients"], "client_id", client
        )
        client_activities = join_filings(activities, filings.select("filing_uuid"))
        matched_activities = materialize(
            filter_without_pushdown(client_activities, condition)
        )
    registrants, clients = (
        tables[name].join(filings.select(key).distinct(), key, "left_semi")
        for name, key in (
            ("registrants", "registrant_id"),
            ("lobby_clients", "client_id"),
        )
    )
    return join_filings(matched_activities, with_parties(filings, registrants, clients))


def _collect_set_per_filing(rows: DataFrame, column: str, name: str) -> DataFrame:
    return rows.groupBy("filing_uuid").agg(sort_array(collect_set(column)).alias(name))


def _select_published_columns(filings: DataFrame) -> DataFrame:
    return filings.select(
        *(c for c in schemas.DATASETS["filings"].names if c in filings.columns)
    )
