"""Load pages and deliveries into a store. All results are read back from the written data."""

from collections import Counter
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from anteroom import schemas
from anteroom.jobs.backfill import PAGES_PER_COMMIT, run_backfill, store_pages
from anteroom.jobs.load import load_feed
from anteroom.jobs.publish import rebuild_tags
from anteroom.jobs.replay import replay
from anteroom.operators import merge
from anteroom.operators.backfill import (
    ACTION_LOAD,
    YearProgress,
    resolve_year_range,
    get_pending_fetches,
    plan_fetches,
)
from anteroom.operators.batch import Batch
from anteroom.operators.change import Change
from anteroom.operators.coverage import Coverage
from anteroom.operators.quarantine import Corrections
from anteroom.plans.inputs import Inputs
from anteroom.reports import deliveries, health
from anteroom.sources.scratch import materialize
from anteroom.sources.store import Store, Updates

# Known malformed values in the feed, mapped to their replacements.
KNOWN_CORRECTIONS = {
    "12,500.00": "12500.00",
    "$40000": "40000",
    "31.12.2023": "2023-12-31",
    **dict.fromkeys(["", "n/a", "unknown", "never", "ongoing"]),
}


def backfill_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all incomplete years and list the stored filings."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    run_backfill(store, inputs["backfill_pages"])
    return health.build_filing_inventory(store)


def backfill_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_after_year: int = 2021,
) -> DataFrame:
    """Simulate a crash between writing data and progress markers, rerun, and return the markers."""
    inputs = Inputs(spark, data_dir, output)
    fetches = inputs["backfill_pages"]
    next(
        store_pages(
            inputs.open_store(), fetches, resolve_year_range(end_year=stop_after_year)
        )
    )
    reopened_store = inputs.open_store()
    run_backfill(reopened_store, fetches)
    return reopened_store["ingest_state"]


def backfill_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    failing_year: int = 2021,
) -> DataFrame:
    """Simulate a failure halfway through a year, resume, and return per-year status for each run."""
    inputs = Inputs(spark, data_dir, output)
    years = resolve_year_range()
    fetches = inputs["backfill_pages"]

    def run(run_no: int, fail_after_pages: int | None = None) -> DataFrame:
        pages_loaded: Counter[int] = Counter()

        def on_save(progress_updates: list[YearProgress]) -> None:
            pages_loaded.update(
                {progress.year: progress.pages for progress in progress_updates}
            )
            if fail_after_pages:
                raise _SimulatedFailure

        commit_interval = fail_after_pages or PAGES_PER_COMMIT
        with suppress(_SimulatedFailure):
            run_backfill(
                inputs.open_store(),
                fetches,
                pages_per_save=commit_interval,
                on_save=on_save,
            )
        status = health.get_backfill_status(inputs.open_store(), years, pages_loaded)
        return status.select(lit(run_no).alias("run_no"), "*")

    coverage = Coverage.read(inputs.open_store()["ingest_state"])
    earlier_fetches = get_pending_fetches(
        fetches, coverage, range(years.start, failing_year)
    )
    failing_year_fetches = plan_fetches(
        fetches, coverage, resolve_year_range(failing_year)
    ).where(col("action") == ACTION_LOAD)
    midpoint = _count_pages(failing_year_fetches) // 2
    return run(
        1, _count_pages(earlier_fetches) + midpoint if midpoint else None
    ).unionByName(run(2))


def backfill_single_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int | None = 2022,
    start_year: int = 2012,
    end_year: int = 2021,
) -> DataFrame:
    """Backfill ``year``, which overrides the year range, and return the resulting coverage."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    fetches = inputs["backfill_pages"]
    run_backfill(store, fetches, year=year, start_year=start_year, end_year=end_year)
    year_coverage = health.summarize_year_coverage(
        store["filings"], Coverage.read(store["ingest_state"])
    )
    return year_coverage.drop("first_posted", "last_posted")


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2025-01-01T00:00:00-05:00",
) -> DataFrame:
    """Merge the filings posted at or after ``since`` and list the stored filings."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    load_feed(store, inputs.feed, datetime.fromisoformat(since))
    return health.build_filing_inventory(store)


def apply_feed_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the whole feed and return each table's row count before and after."""
    inputs = Inputs(spark, data_dir, output)
    store_before = inputs.open_store()
    store_after = inputs.open_store()
    load_feed(store_after, inputs["filing_feed"])
    return health.compare_row_counts(store_before, store_after)


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    corrections: Corrections = KNOWN_CORRECTIONS,
) -> DataFrame:
    """Merge the feed, correct and replay quarantined records, and return each record's outcome."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    load_feed(store, inputs.feed)
    return deliveries.with_stored_filing(replay(store, corrections), store)


def upsert_registrants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert only the delivered registrants and return the updated table."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    return _apply_changes_and_read(
        store, merge.registrant_changes(store, Batch.of(inputs.documents))
    )


def upsert_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert only the delivered clients and return the updated table."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    return _apply_changes_and_read(
        store, merge.client_changes(store, Batch.of(inputs.documents))
    )


def upsert_lobbyists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert only the delivered lobbyists and return the updated table."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    return _apply_changes_and_read(
        store, merge.lobbyist_changes(store, Batch.of(inputs.documents))
    )


def upsert_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert only the delivered filing headers and return the updated table."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    deduplicated = merge.deduplicate_filings(store, Batch.of(inputs.documents))
    return _apply_changes_and_read(store, merge.build_header_changes(deduplicated))


def replace_activity_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the activities of every delivered filing and list the stored activities."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    deduplicated = merge.deduplicate_filings(store, Batch.of(inputs.documents))
    store.commit(
        merge.select_child_table_changes(
            merge.build_filing_changes(store, deduplicated)
        )
    )
    return health.with_link_counts(store["lobbying_activities"], store)


def purge_stale_activities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild tags, delete the activities of every delivered filing, and list the deleted ones."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    store.commit(rebuild_tags(store, inputs.topics))
    store_before = inputs.open_store()
    delivered_uuids = materialize(inputs.documents.select("filing_uuid").distinct())
    purge_changes = merge.select_child_table_changes(
        merge.build_purge_changes(store, Change(delivered_uuids))
    )
    store.commit(purge_changes)
    deleted_activities = purge_changes["lobbying_activities"].removed(
        store_before["lobbying_activities"]
    )
    deleted_ids = deleted_activities.select("activity_id", "filing_uuid")
    return health.with_link_counts(
        deleted_ids, store_before, tag_rows="activity_topics"
    )


class _SimulatedFailure(Exception):
    pass


def _count_pages(fetches: DataFrame) -> int:
    return fetches.select("filing_year", "page_no").distinct().count()


def _apply_changes_and_read(store: Store, changes: Updates) -> DataFrame:
    (table,) = changes
    store.commit(changes)
    return store[table].select(*schemas.FILING_TABLES[table].names)
