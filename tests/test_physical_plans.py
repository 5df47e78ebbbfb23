"""Physical plan tests that catch performance problems small datasets would not expose."""

import re

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import lit, size, spark_partition_id

from anteroom.operators import datasets
from anteroom.operators.joins import Salting
from anteroom.operators.tagging import tag_topics, filter_without_pushdown
from anteroom.plans import ingest, search, topics
from anteroom.plans.inputs import Inputs
from anteroom.session import using_defaults
from anteroom.sources import tables
from anteroom.sources.scratch import materialize
from anteroom.sources.sizes import fits_broadcast


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_required_patterns(topic_definitions):
    """Return the expected regex count: one for all keyword topics, plus one if any mask text."""
    return 1 + any(topic.strip_patterns for topic in topic_definitions)


def test_tagging_scans_once_matches_once_and_does_not_shuffle(
    spark, sample_dir, plan_of
):
    inputs = Inputs(spark, sample_dir)
    plan = plan_of(tag_topics(inputs["lobbying_activities"], inputs.topics))
    assert plan.count("ReadSchema") == 1
    assert plan.count("RLIKE") == count_required_patterns(inputs.topics) == 2
    assert plan.count("upper(") == plan.count("split(lower(description") == 1
    assert "Exchange" not in plan


def test_multiple_searches_share_one_text_scan(spark, sample_dir, plan_of):
    scans = re.findall(
        "ReadSchema: .*", plan_of(search.search_boolean(spark, sample_dir))
    )
    assert sum("description" in scan for scan in scans) == 1


def test_timestamp_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(ingest.scan_since(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(dt_posted,2025-01-01\)", plan
    )


def test_extraction_prunes_unused_nested_fields(spark, sample_dir, plan_of):
    plan = plan_of(ingest.extract_activity_entities(spark, sample_dir))
    (scan,) = re.findall("ReadSchema: .*", plan)
    assert "government_entities" in scan
    assert "description" not in scan and "lobbyists" not in scan


@pytest.mark.usefixtures("as_if_large")
def test_rankings_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(topics.topic_top_clients(spark, sample_dir))
    assert "row_number(), 10, Partial" in plan


def test_text_in_single_row_group_is_repartitioned_across_cores(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(tables, "_BYTES_PER_TASK", 1)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    activities_df = Inputs(spark, sample_dir)["lobbying_activities"]
    assert activities_df.select(spark_partition_id()).distinct().count() == 6


def test_topic_filter_does_not_repeat_regex_matching(spark, sample_dir, plan_of):
    inputs = Inputs(spark, sample_dir)
    plan = plan_of(filter_without_pushdown(inputs.tagged, size("topics") > 0))
    assert plan.count("RLIKE") == count_required_patterns(inputs.topics)


@pytest.mark.parametrize("query", [topics.client_drilldown, search.search_drilldown])
def test_drilldown_does_not_count_or_shuffle_activities(
    spark, sample_dir, plan_of, monkeypatch, query
):
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    def measure_stub(df, key):
        assert "description" not in df.columns
        return Salting(key, lit(0), {})

    monkeypatch.setattr(datasets, "materialize", materialize_spy)
    monkeypatch.setattr(Salting, "measure", measure_stub)
    with using_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert not fits_broadcast(Inputs(spark, sample_dir)["filings"])
        assert not query(spark, sample_dir).isEmpty()
    (plan,) = (plan for plan in plans if "lobbying_activities" in plan)
    assert "hashpartitioning" not in plan
    assert plan.index("RLIKE") > plan.index(") BroadcastHashJoin")
