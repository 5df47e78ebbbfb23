"""Tests for queries that read only from a publication. All test data is synthetic."""

import json

import pytest

from anteroom.cli import main
from anteroom.plans import published, publishing, search, topics
from tests.builders import feed, write_tables
from tests.compare import collect_sorted_rows
from tests.test_reports import make_small_tables

TOPIC_QUERIES = [
    topics.topic_volume,
    topics.topic_trend_yearly,
    topics.topic_trend_quarterly,
    topics.topic_top_clients,
    topics.client_drilldown,
]
SEARCH_QUERIES = [
    search.search_trend,
    search.search_top_clients,
    search.search_drilldown,
]


@pytest.fixture(scope="module")
def output(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    publishing.publish_all(spark, odd_dir, str(output_dir))
    return output_dir


@pytest.fixture
def site(output):
    """Yield the publication's base path and assert that the test did not modify its files."""

    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in (output / "published").rglob("*")
        }

    mtimes_before = get_mtimes()
    yield str(output / "published")
    assert get_mtimes() == mtimes_before


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", TOPIC_QUERIES + SEARCH_QUERIES, ids=lambda query: query.__name__
)
def test_publication_and_source_tables_return_same_rows(spark, odd_dir, site, query):
    result_df = query(spark, site)
    assert query in SEARCH_QUERIES or "RLIKE" not in get_executed_plan(result_df)
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(query(spark, odd_dir))
        != []
    )


def test_cli_runs_search_and_browse_queries(spark, site, tmp_path):
    def run_query(name, **settings):
        options = [
            f"--set={key}={json.dumps(value)}" for key, value in settings.items()
        ]
        main(["query", name, f"--data={site}", f"--save={tmp_path / name}", *options])
        return spark.read.parquet(str(tmp_path / name))

    criteria = {
        "all_of": ["norvalia"],
        "none_of": ["bill"],
        "codes": ["xcm"],
        "any_of": [],
    }
    matches_df = run_query("published.search_publication", searches={"mine": criteria})
    drilldown_df = run_query("search.search_drilldown", wanted=criteria, client=None)
    ids_df = matches_df.selectExpr("explode(activity_ids)")
    assert (
        collect_sorted_rows(ids_df)
        == collect_sorted_rows(drilldown_df, "activity_id")
        != []
    )
    assert (
        run_query("search.search_trend", wanted="norvalia")
        .where("activities > 0")
        .count()
        > 0
    )
    page_df = run_query(
        "published.browse_filings", wanted={"years": [2014, 2014]}, offset=0, limit=2
    )
    assert collect_sorted_rows(page_df, "position", "filing_year") == [
        (1, 2014),
        (2, 2014),
    ]


def test_explorer_ranks_organizations_and_includes_latest_description(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", **make_small_tables())
    publishing.publish_all(spark, data_dir, str(tmp_path))
    result_df = published.explore_publication(spark, str(tmp_path / "published"))
    assert collect_sorted_rows(result_df.drop("expenses", "first_time")) == [
        ("grid", 2014, "", None, 1, 1, 11.0, True, "grid"),
        ("grid", 2014, "fenvor", 1, 1, 1, 30.0, True, "ore for the grid"),
        ("grid", 2014, "oskel", 2, 1, 1, 7.0, True, "grid"),
        ("ore", None, "oskel", 1, 1, 1, 17.0, False, "ore"),
        ("ore", 2013, "fenvor", 1, 3, 3, 300.0, True, "ore"),
        ("ore", 2013, "tavesk", 2, 1, 1, 1000.0, True, "ore"),
        ("ore", 2014, "fenvor", 1, 2, 1, 30.0, True, "ore for the grid"),
        ("ore", 2014, "oskel", 2, 1, 1, 7.0, True, "ore"),
        ("ore", 2015, "fenvor", 1, 1, 1, 13.0, False, "ore"),
    ]
