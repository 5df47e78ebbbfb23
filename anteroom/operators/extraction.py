"""Normalize valid, typed filing documents into rows of the seven store tables.

Nothing here shuffles or deduplicates: every version of a filing produces its own rows.
``passthrough_cols`` names document columns to retain, such as ``arrival`` or ``delivery_id``.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    flatten,
    inline,
    isnotnull,
    posexplode,
)
from pyspark.sql.types import StructType

from anteroom import schemas
from anteroom.functions.ids import activity_id, client_id, loose_id
from anteroom.functions.values import read_date, read_time


def with_party_ids(documents: DataFrame) -> DataFrame:
    """Add ``registrant_id``, ``house_registrant_id`` and ``client_id``.

    The client key is ``client.id``. The source field ``client.client_id`` is only a sequence number
    within one registrant, so using it would merge unrelated organizations.
    """
    return documents.withColumns(_party_id_columns())


def lobbyist_ids() -> Column:
    """Return the distinct ids of the lobbyists listed in a document."""
    mentions = flatten(array_compact("lobbying_activities.lobbyists"))
    return array_distinct(array_compact(mentions["lobbyist"]["id"]))


def extract_filings(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one header row per document, even if it has no registrant or client."""
    return with_party_ids(documents).select(*passthrough_cols, *schemas.FILINGS.names)


def extract_registrants(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per document whose registrant has an id."""
    with_registrant = with_party_ids(documents).where(isnotnull("registrant_id"))
    return with_registrant.select(
        *passthrough_cols,
        "registrant_id",
        "house_registrant_id",
        "registrant.name",
        *_get_field_paths("registrant", schemas.REGISTRANT_FIELDS),
        read_time("registrant.dt_updated").alias("dt_updated"),
    )


def extract_clients(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per document whose client has a valid id or a name."""
    with_client = with_party_ids(documents).where(isnotnull("client_id"))
    return with_client.select(
        *passthrough_cols,
        "client_id",
        "client.name",
        *_get_field_paths("client", schemas.CLIENT_FIELDS),
        read_date("client.effective_date").alias("effective_date"),
    )


def extract_lobbyists(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per lobbyist mention that has an id, with ``position`` and ``list_position``."""
    return _explode_lobbyist_mentions(documents, passthrough_cols).select(
        *passthrough_cols,
        "position",
        "list_position",
        "lobbyist_id",
        *_get_field_paths("mention.lobbyist", schemas.PERSON_FIELDS),
    )


def extract_activities(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per activity, with its ``position`` in the filing."""
    return _explode_activities(
        documents, passthrough_cols, "lobbying_activities"
    ).select(
        *passthrough_cols,
        "position",
        "activity_id",
        "filing_uuid",
        *_get_field_paths("part", schemas.ACTIVITY_FIELDS),
    )


def extract_activity_entities(
    documents: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per government entity of each activity, including nulls and duplicates."""
    entity_lists = _explode_activities(
        documents, passthrough_cols, "lobbying_activities.government_entities"
    )
    entity = inline("part").alias("entity_id", "entity_name")
    return entity_lists.select(*passthrough_cols, "activity_id", entity)


def extract_activity_lobbyists(
    documents: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per lobbyist with an id in each activity, including duplicates."""
    return _explode_lobbyist_mentions(documents, passthrough_cols).select(
        *passthrough_cols,
        "activity_id",
        "lobbyist_id",
        "mention.covered_position",
        col("mention.new").alias("is_new"),
    )


@cache
def _party_id_columns() -> dict[str, Column]:
    return {
        "registrant_id": col("registrant.id"),
        "house_registrant_id": loose_id("registrant.house_registrant_id"),
        "client_id": client_id("client.id", "client.name"),
    }


def _explode_activities(
    documents: DataFrame, passthrough_cols: tuple[str, ...], path: str
) -> DataFrame:
    """Explode only ``path`` into one ``part`` per activity, so other nested fields are pruned."""
    exploded = documents.select(
        *passthrough_cols, "filing_uuid", posexplode(path).alias("position", "part")
    )
    return exploded.withColumn(
        "activity_id", activity_id("filing_uuid", col("position"))
    )


def _explode_lobbyist_mentions(
    documents: DataFrame, passthrough_cols: tuple[str, ...]
) -> DataFrame:
    return (
        _explode_activities(
            documents, passthrough_cols, "lobbying_activities.lobbyists"
        )
        .select("*", posexplode("part").alias("list_position", "mention"))
        .withColumn("lobbyist_id", col("mention.lobbyist.id"))
        .where(isnotnull("lobbyist_id"))
    )


def _get_field_paths(parent: str, schema: StructType) -> list[str]:
    return [f"{parent}.{name}" for name in schema.names]
