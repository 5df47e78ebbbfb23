"""Inventory an archive of fetched pages without loading its documents into the store."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    flatten,
    from_json,
    isnotnull,
    isnull,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
)

from anteroom import schemas
from anteroom.operators.change import Change
from anteroom.operators.pages import check_pages
from anteroom.sources.scratch import materialize
from anteroom.sources.store import Store

# Fields used in the summary. Array elements are parsed as strings so that any type is counted.
_SUMMARY_INPUT_SCHEMA = schemas.struct(
    filing_uuid=schemas.STRING,
    filing_year=schemas.INT,
    dt_posted=schemas.STRING,
    registrant=schemas.struct(id=schemas.LONG),
    client=schemas.struct(id=schemas.STRING, name=schemas.STRING),
    lobbying_activities=schemas.STRING_ARRAY,
)
_ACTIVITY_LISTS_SCHEMA = schemas.struct(
    government_entities=schemas.STRING_ARRAY, lobbyists=schemas.STRING_ARRAY
)

log = logging.getLogger(__name__)


def list_documents(store: Store, fetches_df: DataFrame) -> DataFrame:
    """Return one row of raw values per document, valid or not, from every parseable page.

    Pages without a parseable document list are quarantined in the store and logged.
    """
    malformed_page = when(
        isnull("results"), struct("filing_year", "page_no", "body", "status")
    )
    parsed_docs = transform(
        transform("texts", lambda text: from_json(text, _SUMMARY_INPUT_SCHEMA)), _opened
    )
    summaries = coalesce(
        transform(parsed_docs, _summarize_document),
        transform("results", _summarize_document),
    )
    summaries_df = materialize(
        check_pages(fetches_df)
        .select(
            "fetch_id", malformed_page.alias("unreadable"), summaries.alias("summaries")
        )
        .select("*", posexplode_outer("summaries").alias("position", "summary"))
        .select("fetch_id", "unreadable", "position", "summary.*")
    )
    malformed_df = summaries_df.where(isnotnull("unreadable")).select(
        "fetch_id", "unreadable.*"
    )
    if count := malformed_df.count():
        log.warning(
            "%d pages cannot be read; see quarantined_fetches in %s",
            count,
            store.location,
        )
        quarantine_df = malformed_df.withColumnRenamed("status", "reason")
        store.commit({"quarantined_fetches": Change.upsert(quarantine_df, "fetch_id")})
    return summaries_df.where(isnotnull("position")).drop("unreadable")


def _opened(outline: Column) -> Column:
    activities = transform(
        outline["lobbying_activities"],
        lambda text: from_json(text, _ACTIVITY_LISTS_SCHEMA),
    )
    return outline.withField("lobbying_activities", activities)


def _summarize_document(document: Column) -> Column:
    activities = document["lobbying_activities"]
    return struct(
        *(
            document[name].alias(name)
            for name in ("filing_uuid", "filing_year", "dt_posted")
        ),
        document["registrant"]["id"].alias("registrant_id"),
        document["client"]["id"].alias("client_ref"),
        document["client"]["name"].alias("client_name"),
        _length(activities).alias("activities"),
        _total_length(activities["government_entities"]).alias("entity_mentions"),
        _total_length(activities["lobbyists"]).alias("lobbyist_mentions"),
    )


def _length(array_col: Column) -> Column:
    return zeroifnull(array_size(array_col)).cast("long")


def _total_length(nested_arrays: Column) -> Column:
    return _length(flatten(array_compact(nested_arrays)))
