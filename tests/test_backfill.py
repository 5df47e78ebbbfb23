"""Tests for backfills, their checkpoints, and the coverage derived from those checkpoints."""

import pytest

from anteroom.jobs.backfill import run_backfill
from anteroom.operators.backfill import YearProgress
from anteroom.operators.coverage import Coverage
from anteroom.plans.loading import backfill_progress
from anteroom.sources.store import Store
from tests.builders import (
    make_activity,
    body,
    collect_filing_tables,
    document,
    make_fetch_rows,
    markers,
    table,
    write_tables,
)
from tests.compare import collect_sorted_rows


def page(uuid, last=False):
    """Build a page body with one document that renames the registrant shared by all pages."""
    registrant = {"id": 1, "name": uuid, "house_registrant_id": ord(uuid)}
    activity = make_activity("TRD", entities=["Board"], people=[(1, uuid)])
    return body(document(uuid, activity, registrant=registrant), last=last)


# The truncated and missing bodies are synthetic test data.
FETCHES = make_fetch_rows(
    (2020, 1, page("a")[:-3]),
    (2020, 1, page("a")),
    (2020, 7, page("b", last=True)),
    (2021, 1, page("c")),
    (2021, 2, None),
    (2021, 3, page("d", last=True)),
)


class SimulatedCrash(Exception):
    pass


class CrashingStore(Store):
    """A store that raises ``SimulatedCrash`` instead of committing version ``fatal_version``."""

    fatal_version = 0

    def commit(self, *parts, **notes):
        if self.version + 1 == self.fatal_version:
            raise SimulatedCrash
        super().commit(*parts, **notes)


@pytest.fixture(scope="module")
def fetches(spark):
    return table(spark, "backfill_pages", FETCHES)


@pytest.fixture(scope="module")
def unbroken(spark, fetches, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    run_backfill(store, fetches)
    return store


def get_stored_uuids(store):
    return "".join(
        uuid for (uuid,) in collect_sorted_rows(store["filings"], "filing_uuid")
    )


def test_year_stops_at_first_invalid_page(unbroken):
    assert get_stored_uuids(unbroken) == "abc"
    assert dict(collect_sorted_rows(unbroken["ingest_state"])) == {
        "backfill_done_2020": "1",
        "backfill_page_2020": "7",
        "backfill_page_2021": "1",
    }
    quarantined = collect_sorted_rows(
        unbroken["quarantined_fetches"], "fetch_id", "reason"
    )
    assert quarantined == [(1, "bad_json"), (5, "bad_json")]


def test_backfill_is_idempotent(spark, fetches, unbroken):
    rerun_store = Store(spark, unbroken.location)
    run_backfill(rerun_store, fetches)
    assert collect_filing_tables(rerun_store) == collect_filing_tables(unbroken)
    for name in ("ingest_state", "quarantined_fetches"):
        assert collect_sorted_rows(rerun_store[name]) == collect_sorted_rows(
            unbroken[name]
        )


@pytest.mark.parametrize("fatal_version", [2, 3, 4])
def test_resumed_run_matches_uninterrupted_run(
    spark, fetches, unbroken, tmp_path, fatal_version
):
    crashing_store = CrashingStore(spark, str(tmp_path))
    crashing_store.fatal_version = fatal_version
    with pytest.raises(SimulatedCrash):
        run_backfill(
            crashing_store, fetches, start_year=2020, end_year=2021, pages_per_save=1
        )
    resumed_store = Store(spark, str(tmp_path))
    run_backfill(resumed_store, fetches, start_year=2020, end_year=2021)
    assert collect_filing_tables(resumed_store) == collect_filing_tables(unbroken)
    assert collect_sorted_rows(resumed_store["ingest_state"]) == collect_sorted_rows(
        unbroken["ingest_state"]
    )


def test_each_save_reports_progress_and_invalid_page_blocks_later_batches(
    store, fetches, unbroken
):
    progress_reports = []
    run_backfill(
        store, fetches, year=2020, pages_per_save=1, on_save=progress_reports.append
    )
    run_backfill(store, fetches, pages_per_save=2, on_save=progress_reports.append)
    assert progress_reports == [
        [YearProgress(2020, 1, pages=1, filings=1, done=False)],
        [YearProgress(2020, 7, pages=1, filings=1, done=True)],
        [YearProgress(2021, 1, pages=1, filings=1, done=False)],
        [],
    ]
    assert collect_filing_tables(store) == collect_filing_tables(unbroken)
    for name in ("ingest_state", "quarantined_fetches"):
        assert collect_sorted_rows(store[name]) == collect_sorted_rows(unbroken[name])


def test_mid_year_failure_preserves_committed_pages(spark, tmp_path):
    pages = make_fetch_rows(
        (2020, 1, page("a", last=True)),
        *[
            (2021, page_no, page(uuid, uuid == "g"))
            for page_no, uuid in enumerate("bcdefg", 4)
        ],
        (2022, 1, page("h")),
    )
    state = markers(backfill_page_2021="4")
    data_dir = write_tables(tmp_path, backfill_pages=pages, ingest_state=state)
    progress = collect_sorted_rows(backfill_progress(spark, data_dir))
    assert len(progress) == 2 * 28
    assert [row for row in progress if any(row[2:])] == [
        (1, 2020, 1, 1, True, 0, 0),
        (1, 2021, 2, 6, False, 0, 0),
        (1, 2024, 0, 0, False, 3, 3),
        (2, 2020, 0, 1, True, 0, 0),
        (2, 2021, 3, 9, True, 0, 0),
        (2, 2022, 1, 1, False, 0, 0),
        (2, 2024, 0, 0, False, 7, 7),
    ]


def test_year_resumes_from_cursor_after_page_is_refetched(spark, store):
    store.commit(
        {"ingest_state": table(spark, "ingest_state", markers(backfill_page_2021="1"))}
    )
    refetched_page = {
        "fetch_id": 9,
        "filing_year": 2021,
        "page_no": 2,
        "body": page("e"),
    }
    fetches_df = table(spark, "backfill_pages", [*FETCHES, refetched_page])
    run_backfill(store, fetches_df, year=2021, start_year=2020, end_year=2020)
    assert get_stored_uuids(store) == "de"
    assert Coverage.read(store["ingest_state"]) == Coverage((2021,), {2021: 3})


@pytest.mark.parametrize(
    ("max_pages", "uuids", "cursor"), [(1, "ac", 1), (5, "abc", 7)]
)
def test_run_with_max_pages_marks_no_year_done(
    store, fetches, max_pages, uuids, cursor
):
    run_backfill(store, fetches, max_pages=max_pages)
    assert get_stored_uuids(store) == uuids
    assert Coverage.read(store["ingest_state"]) == Coverage((), {2020: cursor, 2021: 1})


def test_empty_year_range_is_rejected(store, fetches):
    with pytest.raises(ValueError, match="no year"):
        run_backfill(store, fetches, start_year=2021, end_year=2020)


@pytest.mark.parametrize(
    ("done_years", "reliable"),
    [
        ((), False),
        ((2013,), True),
        ((2012, 2013, 2014), True),
        ((2013, 2015), False),
        ((2014, 2015), False),
    ],
)
def test_first_time_flag_reliability_depends_on_completed_years(done_years, reliable):
    assert Coverage(done_years).first_time_reliable is reliable
