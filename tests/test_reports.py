"""Tests for reports on a small synthetic dataset, with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from anteroom.plans import curation, health, identity, parties, search, topics
from anteroom.schemas import QUARTERS
from tests.builders import make_activity, deliveries, document, markers, write_tables
from tests.compare import collect_sorted_rows

Q1, Q2, Q3, Q4 = QUARTERS
APRIL, MAY, JUNE = (datetime(2014, month, 1) for month in (4, 5, 6))

# "a2" and "a3" amend "a1" and share a timestamp. 2015 has a filing but its backfill is
# incomplete, and 2016 has no filings.
FILINGS = [
    ("a1", "Q4", 2013, Q4, None, 1, 10, 100.0),
    ("a2", "Q4A", 2013, Q4, APRIL, 1, 10, 200.0),
    ("a3", "Q4A", 2013, Q4, APRIL, 1, 10, None),
    ("b", "Q1", 2014, Q1, MAY, 1, 10, 30.0),
    ("c", "Q3", 2014, Q3, JUNE, 1, 10, 5.0),
    ("d", "Q1", 2014, Q1, MAY, 2, 20, 7.0),
    ("e", "RG", 2013, "mid_year", APRIL, 2, 30, 1000.0),
    ("f", "Q1", 2014, None, JUNE, None, None, 11.0),
    ("g", "Q2", 2015, Q2, None, 3, 11, 13.0),
    ("h", "Q2", None, Q2, JUNE, 2, 20, 17.0),
]
ACTIVITIES = [
    (1, "a1", "ore"),
    (2, "a2", "ore"),
    (3, "a3", "ore"),
    (4, "b", "ore for the grid"),
    (5, "b", "Ore"),
    (6, "b", "schools"),
    (7, "d", "ore"),
    (8, "d", "grid"),
    (9, "e", "ore"),
    (10, "f", "grid"),
    (11, "g", "ore"),
    (12, "h", "ore"),
    (13, "c", None),
    (14, "not stored", "ore and grid"),
]
MENTIONS = [
    (1, 1, "Undated post"),
    (4, 1, "Clerk"),
    (4, 1, "Clerk"),
    (7, 1, "Aide"),
    (11, 1, " N/A "),
    (7, 2, "none"),
    (8, 2, ""),
    (9, 2, None),
    (5, 2, None),
    (10, 3, None),
    (14, 3, "Envoy"),
]


def make_records(column_names, rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def dictionary(*topic_keys):
    return [{"topic_key": key, "keywords": [key]} for key in topic_keys]


def make_small_tables():
    column_names = "filing_uuid filing_type filing_year filing_period dt_posted registrant_id client_id"
    filings = make_records(f"{column_names} income", FILINGS)
    filings[3]["termination_date"] = date(2014, 3, 31)
    clients = [(10, "Fenvor Co"), (11, "FENVOR"), (20, "Oskel"), (30, "Tavesk")]
    return {
        "filings": filings,
        "lobby_clients": make_records("client_id name", clients),
        "registrants": make_records("registrant_id name", [(1, "Brelkorva")]),
        "lobbyists": make_records(
            "lobbyist_id last_name", enumerate(["Ro", "Vel", "An", "Su"], 1)
        ),
        "lobbying_activities": make_records(
            "activity_id filing_uuid description", ACTIVITIES
        ),
        "activity_lobbyists": make_records(
            "activity_id lobbyist_id covered_position", MENTIONS
        ),
        "topic_dictionary": dictionary("grid", "ore", "unused"),
        "ingest_state": markers(
            **{f"backfill_done_{year}": "1" for year in (2013, 2014, 2016)}
        ),
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), **make_small_tables())


def test_yearly_trend_has_null_counts_for_incomplete_years(spark, folder):
    trend_df = topics.topic_trend_yearly(spark, folder)
    assert collect_sorted_rows(
        trend_df.where("topic_key = 'ore'").drop("topic_key")
    ) == [
        (2013, True, 4, 4, 2),
        (2014, True, 3, 2, 2),
        (2015, False, None, None, None),
        (2016, True, 0, 0, 0),
    ]
    assert trend_df.count() == 3 * 4


def test_quarterly_trend_includes_share_of_all_activities(spark, folder):
    trend = {
        row[:3]: row[3:]
        for row in topics.topic_trend_quarterly(spark, folder).collect()
    }
    assert len(trend) == 3 * 4 * 5
    assert trend["ore", 2014, Q1] == (3, 2, 2, 3 / 5)
    assert trend["ore", 2013, "other"] == (1, 1, 1, 1.0)
    assert trend["grid", 2014, "other"] == (1, 1, 0, 1.0)
    assert trend["ore", 2014, Q3] == (0, 0, 0, 0.0)
    assert trend["ore", 2014, Q2] == (0, 0, 0, None)
    assert trend["ore", 2015, Q2] == (None, None, None, None)


def test_topic_overlap_counts_shared_filings_and_activities(spark, folder):
    assert collect_sorted_rows(topics.topic_overlap(spark, folder)) == [
        ("grid", "ore", 2, 1, 2 / 9)
    ]


def test_turnover_requires_two_consecutive_complete_years(spark, folder):
    assert collect_sorted_rows(topics.topic_client_turnover(spark, folder)) == [
        ("grid", 2014, 2, 0, 0),
        ("ore", 2014, 1, 1, 1),
        ("unused", 2014, 0, 0, 0),
    ]


def test_covered_position_in_any_mention_identifies_former_official(spark, folder):
    assert collect_sorted_rows(topics.topic_former_officials(spark, folder)) == [
        ("grid", 3, 2, 2),
        ("ore", 2, 1, 4),
        ("unused", 0, 0, 0),
    ]


def test_effective_report_is_latest_version_even_with_null_amount(spark, folder):
    reports_df = parties.effective_reports(spark, folder)
    assert collect_sorted_rows(
        reports_df, "filing_uuid", "versions", "income", "original_income"
    ) == [
        ("a3", 3, None, 100.0),
        ("b", 1, 30.0, 30.0),
        ("c", 1, 5.0, 5.0),
        ("d", 1, 7.0, 7.0),
        ("g", 1, 13.0, 13.0),
    ]


def test_reports_with_null_client_or_year_are_counted_individually(spark, folder):
    assert collect_sorted_rows(
        topics.topic_standing_amounts(spark, folder).drop("expenses")
    ) == [
        ("grid", 2014, 3, 3, 30.0 + 7 + 11),
        ("ore", None, 1, 1, 17.0),
        ("ore", 2013, 1, 0, None),
        ("ore", 2014, 2, 2, 30.0 + 7),
        ("ore", 2015, 1, 1, 13.0),
    ]


def test_engagement_spells_span_year_boundaries_and_end_at_gaps(spark, folder):
    assert collect_sorted_rows(parties.engagement_spells(spark, folder)) == [
        (1, 10, 2013, 4, 2, 4, True),
        (1, 10, 2014, 3, 1, 1, False),
        (2, 20, 2014, 1, 1, 1, False),
        (3, 11, 2015, 2, 1, 1, False),
    ]


def test_lobbyist_profiles_use_latest_valid_covered_position(spark, folder):
    assert collect_sorted_rows(
        parties.lobbyist_profiles(spark, folder).drop("first_name")
    ) == [
        (1, "Ro", 4, 4, 3, 3, "Aide"),
        (2, "Vel", 4, 3, 3, 2, None),
        (3, "An", 1, 1, 0, 0, None),
        (4, "Su", 0, 0, 0, 0, None),
    ]


def test_lobbyist_moves_rank_firms_by_filing_count_then_lowest_id(spark, folder):
    moves_df = parties.lobbyist_moves(spark, folder)
    assert collect_sorted_rows(moves_df) == [
        (1, 2015, 2014, 1, 3),
        (2, 2014, 2013, 2, 1),
    ]


def test_drilldown_matches_name_variants_and_sorts_null_dates_last(spark, folder):
    criteria = {"all_of": ["ore"], "none_of": ["grid"]}
    drilldown_df = search.search_drilldown(spark, folder, criteria, "fenvor")
    assert collect_sorted_rows(
        drilldown_df, "position", "activity_id", "client_name", "registrant_name"
    ) == [
        (1, 5, "Fenvor Co", "Brelkorva"),
        (2, 2, "Fenvor Co", "Brelkorva"),
        (3, 3, "Fenvor Co", "Brelkorva"),
        (4, 1, "Fenvor Co", "Brelkorva"),
        (5, 11, "FENVOR", None),
    ]


def test_keyword_suggestions_exclude_rare_words_and_existing_keywords(spark, tmp_path):
    descriptions = (
        ["ore pits, PITS and slag"] * 5 + ["ore slag rare"] * 4 + ["ore kiln"] * 5
    )
    descriptions += ["and"] * 15 + [None]
    rows = [
        {"activity_id": i, "description": text} for i, text in enumerate(descriptions)
    ]
    data_dir = write_tables(
        tmp_path, lobbying_activities=rows, topic_dictionary=dictionary("ore")
    )
    assert collect_sorted_rows(
        curation.keyword_suggestions(spark, data_dir).drop("topic_key")
    ) == [
        (1, "slag", 9, 9, 1.0),
        (2, "kiln", 5, 5, 1.0),
        (3, "pits", 5, 5, 1.0),
        (4, "and", 5, 20, 0.25),
    ]


def test_lateness_is_measured_against_earlier_pages_only(spark, tmp_path):
    def make_filing(uuid, day):
        return document(uuid, dt_posted=day and f"2024-01-{day:02d}T00:00:00")

    pages = [
        [
            make_filing("far ahead", 30),
            make_filing("one day late", 9),
            make_filing("stored", 1),
        ],
        [
            make_filing("three days late", 27),
            make_filing("ten days late", None),
            make_filing("far ahead", 1),
        ],
        [make_filing("ten days late", 20), make_filing(None, 1)],
    ]
    stored_filings = [{"filing_uuid": "stored", "dt_posted": datetime(2024, 1, 10)}]
    data_dir = write_tables(
        tmp_path, filings=stored_filings, filing_feed=deliveries(*pages)
    )
    missed_by_overlap = {0: 3, 1: 2, 3: 1, 7: 1, 14: 0, 30: 0, 90: 0}
    assert collect_sorted_rows(health.overlap_sizing(spark, data_dir)) == [
        (days, 4, n) for days, n in missed_by_overlap.items()
    ]


def test_redelivery_changes_compare_first_and_last_valid_delivery(spark, tmp_path):
    documents = [
        *[
            document("a", income="1"),
            document("a", income="2"),
            document("a", income="1.0"),
        ],
        *[
            document("b", make_activity("MIN"), income="1"),
            document("b", make_activity("PWR")),
        ],
        *[document("once"), document("once", income="unreadable")],
    ]
    data_dir = write_tables(tmp_path, filing_feed=deliveries(documents))
    changes_df = health.redelivery_changes(spark, data_dir)
    assert collect_sorted_rows(changes_df.where("changed > 0")) == [
        ("activities", 2, 1),
        ("income", 2, 1),
    ]


def test_detects_first_appearance_caused_by_client_rename(spark, tmp_path):
    tables = make_small_tables()
    renames = [
        document("x", client={"id": client_id, "name": "Fenvor"})
        for client_id in ("20", "30")
    ]
    data_dir = write_tables(tmp_path, filing_feed=deliveries(renames), **tables)
    assert collect_sorted_rows(identity.renamed_debuts(spark, data_dir)) == [
        ("oskel", MAY.date(), "fenvor", APRIL.date())
    ]
