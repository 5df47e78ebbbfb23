"""Backfill full reporting years from fetched listing pages. Interrupted runs are safe to retry."""

import logging
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from anteroom.jobs.load import marker_changes
from anteroom.operators import backfill, pages
from anteroom.operators.backfill import YearProgress
from anteroom.operators.batch import Batch
from anteroom.operators.coverage import Coverage
from anteroom.operators.merge import plan_batch_merge
from anteroom.operators.quarantine import set_aside
from anteroom.schemas import PARTITION_COLUMN
from anteroom.sources.scratch import materialize, own_scratch_folder, scratch_scope
from anteroom.sources.store import Store

PAGES_PER_COMMIT = 10_000

log = logging.getLogger(__name__)


def run_backfill(
    store: Store,
    fetches_df: DataFrame,
    *,
    year: int | None = None,
    start_year: int = backfill.FIRST_YEAR,
    end_year: int = backfill.LAST_YEAR,
    max_pages: int | None = None,
    pages_per_save: int = PAGES_PER_COMMIT,
    on_save: Callable[[list[YearProgress]], None] | None = None,
) -> None:
    """Backfill ``year`` if given, or else the inclusive range, resuming from the progress markers.

    Completed years and pages up to a year's cursor are skipped. The rest are processed in order, in
    steps of ``pages_per_save`` pages. Each step commits its data, then its markers, and then calls
    ``on_save``, so a failure loses at most one step. ``max_pages`` limits a trial run to that many
    pages per year and never marks a year complete.
    """
    years = backfill.resolve_year_range(year, start_year, end_year)
    if not years:
        raise ValueError(f"The range {start_year} to {end_year} holds no year")
    total_filings = 0
    for step_progress in store_pages(
        store, fetches_df, years, max_pages, pages_per_save
    ):
        markers = {
            key: value
            for progress in step_progress
            for key, value in progress.markers.items()
        }
        store.commit(marker_changes(store, markers))
        for progress in step_progress:
            total_filings += progress.filings
            log.info(
                "Saved %d to page %d; %d filings so far",
                progress.year,
                progress.page,
                total_filings,
            )
        if on_save:
            on_save(step_progress)


def store_pages(
    store: Store,
    fetches_df: DataFrame,
    years: range,
    max_pages: int | None = None,
    pages_per_save: int = PAGES_PER_COMMIT,
) -> Iterator[list[YearProgress]]:
    """Merge loadable pages and quarantine invalid ones, yielding progress after each step commits.

    Pending page bodies are read and parsed once into a table partitioned by step, and the store is
    scanned once for the filings of all steps. Until a step's markers are saved, a rerun reloads
    its pages, which is idempotent.
    """
    pending_df = backfill.get_pending_fetches(
        fetches_df, Coverage.read(store["ingest_state"]), years
    )
    cutoffs = (
        {}
        if max_pages is None
        else backfill.get_page_limit_cutoffs(pending_df, max_pages)
    )
    step_boundaries = backfill.get_step_boundaries(pending_df, pages_per_save)
    with own_scratch_folder(store.spark) as scratch_dir:
        staged_df = materialize(
            backfill.split_by_step(pending_df, step_boundaries),
            scratch_dir,
            partition_by="step",
        )
        stop_pages = backfill.find_stop_pages(staged_df, cutoffs)
        loadable_df = backfill.with_action(staged_df, stop_pages).where(
            col("action") == backfill.ACTION_LOAD
        )
        documents_df = pages.get_page_documents(loadable_df)
        partitions_by_step = (
            _partitions_to_search(store, documents_df) if step_boundaries else {0: None}
        )
        progress_by_step = backfill.compute_step_progress(
            loadable_df, stop_pages if max_pages is None else years
        )
        for step in range(len(step_boundaries) + 1):
            in_step, step_progress = col("step") == step, progress_by_step.get(step, [])
            num_filings = sum(progress.filings for progress in step_progress)
            invalid_df = pages.get_invalid_fetches(staged_df.where(in_step))
            with scratch_scope():
                batch = Batch.of_written(
                    documents_df.where(in_step),
                    num_filings,
                    within=partitions_by_step.get(step, ()),
                )
                quarantine = partial(
                    set_aside, store, "quarantined_fetches", invalid_df
                )
                store.commit(*plan_batch_merge(store, batch), quarantine)
            yield step_progress


def _partitions_to_search(
    store: Store, documents_df: DataFrame
) -> dict[int, list[int]]:
    """Map each step to the partitions that contain its filings, now or after an earlier step."""
    locations_df = documents_df.select(
        "filing_uuid", "step", store.layout.partition("filings")
    )
    for table_name in ("filings", "lobbying_activities"):
        locations_df = locations_df.union(
            store.partitioned(table_name).select(
                "filing_uuid", lit(-1), PARTITION_COLUMN
            )
        )
    return backfill.get_earlier_copy_partitions(
        locations_df.toDF("filing_uuid", "step", PARTITION_COLUMN)
    )
