"""Compute the changes that merge a batch of filing documents into each store table.

Merges are last-write-wins by arrival, and nulls overwrite older values. Registrants, clients and
lobbyists are extracted from every version of a filing; its header and activities from the latest.

Cost scales with batch size. A small batch's keys are pushed down to the scans, where Bloom filters
skip non-matching row groups. Each lookup reports the partitions with deletes as a metric of its own
write, and only those partitions are read in full.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    bitwise_not,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    equal_null,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from anteroom import schemas
from anteroom.operators import extraction
from anteroom.operators.batch import Batch
from anteroom.operators.change import MAX_COLLECTED_KEYS, Change, Changes
from anteroom.operators.joins import filter_by_keys
from anteroom.schemas import PARTITION_COLUMN
from anteroom.sources.scratch import materialize, materialize_with_metrics
from anteroom.sources.sizes import fits_broadcast, coalesce_if_tiny
from anteroom.sources.store import Store, Updates
from anteroom.sources.tables import with_name_key

UpdateTasks = list[Callable[[], Updates]]

# The child tables of activities, and the columns that distinguish rows within one activity.
_LINK_TABLE_COLUMNS = {
    "activity_government_entities": ["entity_id", "entity_name"],
    "activity_lobbyists": ["lobbyist_id"],
    "activity_topics": [],
}


@dataclass(frozen=True)
class DeduplicatedFilings:
    """The latest version of each filing to store from a batch: its ``arrival`` and its document."""

    arrivals: DataFrame
    documents: DataFrame
    uuids: Change
    batch: Batch


def plan_batch_merge(stored: Store, batch: Batch) -> UpdateTasks:
    """Return tasks that compute the changes to all seven tables and the tags.

    The tasks can run concurrently. Applying a batch is idempotent.
    """
    return [
        lambda: build_filing_changes(stored, deduplicate_filings(stored, batch)),
        *plan_party_upserts(stored, batch),
    ]


def plan_party_upserts(stored: Store, batch: Batch) -> UpdateTasks:
    """Return the upsert tasks for registrants, clients and lobbyists."""
    builders = (registrant_changes, client_changes, lobbyist_changes)
    return [partial(builder, stored, batch) for builder in builders]


def deduplicate_filings(stored: Store, batch: Batch) -> DeduplicatedFilings:
    """Keep each filing's latest version unless already superseded, without shuffling documents."""
    key = "filing_uuid"
    incoming = batch.admitted(batch.documents.select(key, "arrival"), key)
    candidates = incoming.withColumn("is_stored", lit(False))
    if batch.any_order:
        streamed = stored.read("filings", batch.within).where(isnotnull("arrival"))
        existing = batch.seeking(incoming, key).removed(streamed)
        candidates = candidates.union(existing.select(key, "arrival", lit(True)))
    latest = F.max(struct("arrival", "is_stored")).alias("last")
    latest_incoming = (
        coalesce_if_tiny(candidates)
        .groupBy(key)
        .agg(latest)
        .where("NOT last.is_stored")
    )
    arrivals, metrics = materialize_with_metrics(
        latest_incoming.select(key, "last.arrival"),
        keys=_collect_keys_if_small(batch, key),
    )
    documents = (
        _filter_by_arrivals(batch.documents, arrivals)
        if metrics.rows < batch.size
        else batch.documents
    )
    return DeduplicatedFilings(
        arrivals, documents, Change(arrivals.select(key), listed=metrics.keys), batch
    )


def build_filing_changes(stored: Store, deduplicated: DeduplicatedFilings) -> Changes:
    """Replace each filing's header, activities and their child rows with the latest version.

    Activity ids derive from list positions, so a reordered filing reuses them for different text.
    Its tags are therefore deleted too, and are rebuilt by the next publish.
    """
    documents = deduplicated.documents
    inserts = {
        "filings": _extract_headers(deduplicated),
        "lobbying_activities": extraction.extract_activities(documents, "dt_posted"),
        "activity_government_entities": extraction.extract_activity_entities(
            documents, "dt_posted"
        ),
        "activity_lobbyists": extraction.extract_activity_lobbyists(
            documents, "dt_posted"
        ),
    }
    purges = build_purge_changes(stored, deduplicated.uuids, deduplicated.batch.within)
    if not deduplicated.batch.size:
        return purges
    return {
        name: replace(purge, rows=inserts.get(name)) for name, purge in purges.items()
    }


def build_header_changes(deduplicated: DeduplicatedFilings) -> Changes:
    """Replace only the stored headers with their latest versions, including year and parties."""
    return {"filings": replace(deduplicated.uuids, rows=_extract_headers(deduplicated))}


def select_child_table_changes(changes: Changes) -> Changes:
    """Return only the changes to activities and their entity, lobbyist and tag rows."""
    return {name: changes[name] for name in schemas.PARENT_TABLES}


def build_purge_changes(
    stored: Store, uuids: Change, partitions: Collection[int] | None = None
) -> Changes:
    """Delete the given filings, cascading to their activities and entity, lobbyist and tag rows.

    A single scan of filings and activities locates them. Child rows are in their activity's
    partition, or in partition 0 if they were stored before the activity.
    """
    uuids = replace(uuids, spread_by=["activity_id"])
    headers, activities = (
        stored.read(name, partitions) for name in ("filings", "lobbying_activities")
    )
    is_partitioned = PARTITION_COLUMN in activities.columns
    is_header = isnull("activity_id")
    stale_rows, metrics = materialize_with_metrics(
        uuids.removed(
            _select_keys_and_partition(headers).union(
                _select_keys_and_partition(activities)
            )
        ).drop("filing_uuid"),
        activities=count("activity_id"),
        of_headers=collect_set(when(is_header, col(PARTITION_COLUMN))),
        of_activities=collect_set(when(~is_header, col(PARTITION_COLUMN))),
    )
    activity_ids = Change(stale_rows.where(~is_header).select("activity_id"))
    if metrics.activities <= MAX_COLLECTED_KEYS:
        rows = activity_ids.keys.collect() if metrics.activities else []
        activity_ids = replace(activity_ids, listed=[row.activity_id for row in rows])

    affected_partitions = metrics.of_activities if is_partitioned else None
    if (
        affected_partitions
        and 0 not in affected_partitions
        and _has_orphan_rows(stored, activity_ids)
    ):
        affected_partitions = [0, *affected_partitions]
    return {
        "filings": replace(uuids, spread_by=(), losing=metrics.of_headers),
        "lobbying_activities": replace(uuids, losing=metrics.of_activities),
        **{
            name: replace(activity_ids, spread_by=salt_cols, losing=affected_partitions)
            for name, salt_cols in _LINK_TABLE_COLUMNS.items()
        },
    }


def registrant_changes(stored: Store, batch: Batch) -> Updates:
    """Upsert registrants from their latest mention, with ``house_registrant_id`` insert-only.

    A new registrant takes that id from its last mention on the first page where it appears, which
    matches the result of loading the pages one at a time.
    """
    page = F.slice("arrival", 1, array_size("arrival") - 1)
    first_arrival_key = array_append(page, bitwise_not(element_at("arrival", -1)))
    incoming = extraction.extract_registrants(batch.documents, "arrival")
    incoming = incoming.withColumn("first_arrival", first_arrival_key)
    return _build_party_upserts(
        stored, batch, "registrants", incoming, "house_registrant_id"
    )


def client_changes(stored: Store, batch: Batch) -> Updates:
    """Upsert clients from their latest mention, keyed by source or surrogate id."""
    incoming = extraction.extract_clients(batch.documents, "arrival")
    return _build_party_upserts(stored, batch, "lobby_clients", incoming)


def lobbyist_changes(stored: Store, batch: Batch) -> Updates:
    """Upsert lobbyists from their latest mention, which within a document is the last listed."""
    incoming = extraction.extract_lobbyists(batch.documents, "arrival")
    arrival = concat("arrival", array("position", "list_position"))
    incoming = incoming.withColumn("arrival", arrival).drop("position", "list_position")
    return _build_party_upserts(stored, batch, "lobbyists", incoming)


def _filter_by_arrivals(documents: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep documents matching ``arrivals``. If too large to broadcast, anti join the superseded."""
    keys = arrivals.columns
    if fits_broadcast(arrivals):
        return documents.join(arrivals, keys, "left_semi")
    superseded = materialize(documents.select(*keys).join(arrivals, keys, "left_anti"))
    return filter_by_keys(documents, superseded, "left_anti")


def _build_party_upserts(
    stored: Store,
    batch: Batch,
    table: str,
    incoming: DataFrame,
    insert_only_col: str | None = None,
) -> Updates:
    """Upsert only new or changed parties. Most incoming rows match what is already stored."""
    key = schemas.TABLE_KEYS[table]
    shard = stored.layout.partition(table)
    incoming = batch.admitted(incoming, key)
    ids = batch.listed.get(key)
    existing = stored.read(table, None if ids is None else stored.layout.shards_of(ids))
    if PARTITION_COLUMN not in existing.columns:
        merged = _merge_parties(existing, incoming, batch, key, insert_only_col)
        return {table: with_name_key(table, merged).withColumn(PARTITION_COLUMN, shard)}

    existing = batch.seeking(incoming, key).removed(existing)
    merged = _merge_parties(existing, incoming, batch, key, insert_only_col)
    changed = merged.where(~equal_null("before", struct(*incoming.columns)))
    upserts = changed.withColumn("leaves", when(isnotnull("before"), shard)).drop(
        "before"
    )
    rows, metrics = materialize_with_metrics(
        with_name_key(table, upserts),
        losing=collect_set("leaves"),
        keys=_collect_keys_if_small(batch, key),
    )
    change = Change.upsert(rows, key, listed=metrics.keys, losing=metrics.losing)
    return {table: change if metrics.rows else replace(change, rows=None)}


def _merge_parties(
    existing: DataFrame,
    incoming: DataFrame,
    batch: Batch,
    key: str,
    insert_only_col: str | None,
) -> DataFrame:
    """Return one merged row per party, with its previous values in ``before``.

    The stored row is ranked with the incoming rows. If it has no arrival, it sorts as the oldest.
    """
    preserved_cols = ["first_arrival", insert_only_col] if insert_only_col else []
    update_cols = [
        name for name in incoming.columns if name not in (key, *preserved_cols)
    ]
    agg_exprs = {"last": max_by(struct(*update_cols), struct("arrival"))}
    if preserved_cols:
        agg_exprs["first"] = F.min(struct(*preserved_cols))
    stored_rows = _clear_batch_local_arrivals(
        existing.select(*incoming.columns).withColumn("before", struct("*")), batch
    )
    candidates = coalesce_if_tiny(
        stored_rows.unionByName(incoming, allowMissingColumns=True)
    )
    merged = candidates.groupBy(key).agg(
        first("before", ignorenulls=True).alias("before"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    return _clear_batch_local_arrivals(
        merged.select(key, "before", *(f"{name}.*" for name in agg_exprs)), batch
    )


def _select_keys_and_partition(df: DataFrame) -> DataFrame:
    """Select the key and partition columns of filings or activities, null-filling missing ones."""
    column_types = {
        "filing_uuid": "string",
        "activity_id": "long",
        PARTITION_COLUMN: "int",
    }
    missing_cols = {
        name: lit(None).cast(column_types[name])
        for name in column_types.keys() - set(df.columns)
    }
    return df.withColumns(missing_cols).select(*column_types)


def _has_orphan_rows(stored: Store, activity_ids: Change) -> bool:
    link_rows = reduce(
        DataFrame.union,
        (
            stored.read(name, {0}).select(activity_ids.key)
            for name in _LINK_TABLE_COLUMNS
        ),
    )
    return not coalesce_if_tiny(activity_ids.removed(link_rows)).isEmpty()


def _collect_keys_if_small(batch: Batch, key: str) -> Column:
    """Collect the keys, a subset of the batch's, if ``batch.listed`` has them; otherwise null."""
    return collect_list(key) if key in batch.listed else lit(None)


def _extract_headers(deduplicated: DeduplicatedFilings) -> DataFrame:
    return _clear_batch_local_arrivals(
        extraction.extract_filings(deduplicated.documents, "arrival"),
        deduplicated.batch,
    )


def _clear_batch_local_arrivals(df: DataFrame, batch: Batch) -> DataFrame:
    """Null out the arrivals of an in-order batch, since they are not comparable across batches."""
    if batch.any_order:
        return df
    arrival_cols = [name for name in ("arrival", "first_arrival") if name in df.columns]
    return df.withColumns(dict.fromkeys(arrival_cols, lit(None).cast(schemas.ARRIVAL)))
