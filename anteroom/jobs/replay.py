"""Correct and reprocess quarantined deliveries as if they had been valid on arrival."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, isnull, lit, size, when

from anteroom.operators import ledger, merge
from anteroom.operators.batch import Batch
from anteroom.operators.change import Change, Changes
from anteroom.operators.quarantine import Corrections, corrected
from anteroom.operators.validation import with_typed_header
from anteroom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from anteroom.sources.store import Store

HELD = "held"

_QUARANTINE_TABLE = "quarantined_deliveries"

log = logging.getLogger(__name__)


def replay(store: Store, corrections: Corrections) -> DataFrame:
    """Apply corrections to quarantined deliveries and merge those that pass validation.

    ``corrections`` maps invalid strings to their replacements. Each delivery keeps its original
    feed position, so it never overwrites a filing, registrant, client or lobbyist that the ledger
    attributes to a later delivery. Backfilled pages count as earlier. A single commit updates the
    tables and sets the ``resolution`` of the replayed deliveries; the others are left unchanged.

    Returns the ``outcome`` and remaining ``faults`` of every delivery ever quarantined.
    """
    with scratch_scope():
        unresolved_df = store[_QUARANTINE_TABLE].where(isnull("resolution"))
        valid_df, metrics = materialize_with_metrics(
            corrected(unresolved_df, corrections).where(size("faults") == 0)
        )
        log.info("The corrections make %d quarantined deliveries sound", metrics.rows)
        if metrics.rows:
            documents_df = with_typed_header(valid_df).withColumn(
                "arrival", ledger.place_in_feed()
            )
            exclude_superseded = partial(ledger.not_overtaken, store[ledger.LEDGER])
            batch = Batch.of_written(
                documents_df, metrics.rows, admit=exclude_superseded
            )
            build_changes = partial(_build_replay_changes, store, batch, valid_df)
            store.commit(build_changes, *merge.plan_party_upserts(store, batch))
    return corrected(store[_QUARANTINE_TABLE], corrections).select(
        "delivery_id",
        "filing_uuid",
        coalesce("resolution", lit(HELD)).alias("outcome"),
        when(isnull("resolution"), col("faults")).otherwise(array()).alias("faults"),
    )


def _build_replay_changes(store: Store, batch: Batch, mended: DataFrame) -> Changes:
    deduped_filings = merge.deduplicate_filings(store, batch)
    changes = merge.build_filing_changes(store, deduped_filings)
    drafts_df = ledger.draft_entries(mended)
    entries_df = materialize(
        ledger.with_outcomes(store, drafts_df, deduped_filings, changes["filings"])
    )
    outcomes_df = entries_df.select("delivery_id", col("outcome").alias("resolution"))
    resolved_df = (
        store[_QUARANTINE_TABLE].drop("resolution").join(outcomes_df, "delivery_id")
    )
    quarantine_changes = {
        _QUARANTINE_TABLE: Change(outcomes_df.select("delivery_id"), resolved_df)
    }
    return changes | quarantine_changes | ledger.additions(entries_df, replayed=True)
