"""Tests that compare sketches with exact results and evaluate models on held-out rows."""

from collections import Counter, defaultdict
from random import Random
from statistics import mean

import pytest

from anteroom.models.features import get_activities_with_text
from anteroom.models.issue_codes import predict_issue_codes
from anteroom.models.missed_mentions import score_mentions
from anteroom.models.themes import with_themes
from anteroom.plans import curation, plain_sql
from anteroom.plans.topics import approx_topic_reach
from anteroom.reports.engagements import QUANTILES, estimate_amount_quantiles
from anteroom.reports.topics import reach
from anteroom.sources.dictionary import Topic
from anteroom.sources.scratch import materialize_with_metrics
from anteroom.sources.tables import TableFolder
from tests.builders import make_df
from tests.compare import connect_duckdb, collect_sorted_rows


def make_activities(spark, *rows):
    """Build an activities DataFrame from (year, issue code, description) tuples."""
    ddl = "activity_id long, filing_uuid string, filing_year int, general_issue_code string"
    rows_with_ids = [(index, f"f-{index}", *row) for index, row in enumerate(rows)]
    return make_df(spark, f"{ddl}, description string", rows_with_ids)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_reach_approximates_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as connection:
        mentions = connection.sql(plain_sql.build_statement("topic_org_filings"))
        rows = mentions.select("topic_key, filing_year, name_norm, matches").fetchall()
    rows = [row for row in rows if row[1] is not None]

    def approx_org_count(topic, years):
        exact_count = len(
            {key for t, year, key, _ in rows if t == topic and year in years}
        )
        return pytest.approx(exact_count, rel=0.05, abs=2)

    activity_counts = Counter()
    for topic, year, _, matches in rows:
        activity_counts[topic, year] += matches
    assert collect_sorted_rows(approx_topic_reach(spark, data_dir)) == [
        (
            topic,
            year,
            count,
            approx_org_count(topic, [year]),
            approx_org_count(topic, range(year + 1)),
        )
        for (topic, year), count in sorted(activity_counts.items())
    ]


def test_reach_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "string(id) AS filing_uuid",
        "array('ore') AS topics",
        "int(2013 + id DIV 100000) AS filing_year",
        "string(id % 150000) AS name_norm",
    )
    result_df = reach(df.select("filing_uuid", "topics"), df.drop("topics"))
    assert collect_sorted_rows(
        result_df, "filing_year", "organizations", "organizations_to_date"
    ) == [
        (
            year,
            pytest.approx(100_000, rel=0.05),
            pytest.approx(cumulative_count, rel=0.05),
        )
        for year, cumulative_count in [
            (2013, 100_000),
            (2014, 150_000),
            (2015, 150_000),
        ]
    ]


def test_quantile_rank_error_is_within_tolerance(spark):
    rng = Random(4)
    incomes = {
        2013: [
            rng.choice([0.0, round(rng.lognormvariate(10, 2), 2)])
            for _ in range(60_000)
        ],
        None: [5.0],
    }
    rows = [
        (year, amount, None) for year, amounts in incomes.items() for amount in amounts
    ]
    filings_df = make_df(spark, "filing_year int, income double, expenses double", rows)
    estimates = estimate_amount_quantiles(filings_df).collect()
    assert {row[:3] for row in estimates} == {
        (2013, "income", 60_000),
        (None, "income", 1),
    }
    for row in estimates:
        sorted_amounts = sorted(incomes[row.filing_year])
        for name, quantile in QUANTILES.items():
            ranks = [
                rank
                for rank, amount in enumerate(sorted_amounts, 1)
                if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * row.amounts) for rank in ranks)
                <= 0.005 * row.amounts + 1
            )


def test_predicted_codes_beat_majority_class_baseline_on_held_out_rows(
    spark, sample_dir
):
    rows = curation.predict_issue_codes(spark, sample_dir).collect()
    labeled = [row for row in rows if row.filed_code]
    baseline_accuracy = max(Counter(row.filed_code for row in labeled).values()) / len(
        labeled
    )
    assert (
        mean(row.predicted_code == row.filed_code for row in labeled)
        > baseline_accuracy + 0.6
    )
    assert len(labeled) < len(rows)
    assert all(row.predicted_code and 0 <= row.confidence <= 1 for row in rows)


def test_held_out_rows_do_not_influence_predictions(spark):
    train_rows = [
        (2019, "min", "ore pits"),
        (2013, "PWR", "grid load"),
        (2013, "PWR", ""),
    ]
    test_rows = [
        (2020, "PWR", "Ore!"),
        (None, None, "Ore!"),
        (2013, None, "grid"),
        (2020, "MIN", ""),
    ]
    baseline = collect_sorted_rows(
        predict_issue_codes(make_activities(spark, *train_rows, *test_rows), 2019)
    )
    assert [row[:3] for row in baseline] == [
        (3, "PWR", "MIN"),
        (4, None, "MIN"),
        (5, None, "PWR"),
        (6, "MIN", "PWR"),
    ]
    assert baseline[0][3] == baseline[1][3]
    noisy_df = make_activities(
        spark, *train_rows, *test_rows, *[(2021, "NEW", "ore")] * 50
    )
    assert collect_sorted_rows(predict_issue_codes(noisy_df, 2019))[:4] == baseline


def test_models_work_in_session_with_observed_metrics(spark):
    df = make_activities(
        spark, (2019, None, "ore pits"), (2019, None, "grid"), (2020, None, "pits")
    )
    df, _ = materialize_with_metrics(df)
    assert score_mentions(df, Topic("ore", keywords=("ore",)), 2019).first().score > 0.5
    assert len(with_themes(df, 2).collect()) == 3


def test_models_handle_insufficient_training_data(spark):
    df = make_activities(spark, (2019, "MIN", "ore"), (2020, None, "ore"))
    assert collect_sorted_rows(predict_issue_codes(df, 2019)) == [(1, None, "MIN", 1.0)]
    assert predict_issue_codes(df, 2018).isEmpty()
    assert score_mentions(df, Topic("ore", keywords=("ore",)), 2019).isEmpty()
    assert score_mentions(df, Topic("wordless"), 2019).isEmpty()
    assert collect_sorted_rows(with_themes(df), "activity_id", "theme_id") == [
        (0, 0),
        (1, 0),
    ]


def test_tagged_held_out_activities_score_higher(spark, sample_dir):
    scores = defaultdict(list)
    for row in curation.score_missed_mentions(spark, sample_dir).collect():
        assert 0 <= row.score <= 1
        scores[row.tagged].append(row.score)
    assert (
        mean((a > b) + (a == b) / 2 for a in scores[True] for b in scores[False]) > 0.9
    )


def test_scores_depend_on_context_not_keywords(spark):
    train_rows = [
        (2015, None, "levy on steel"),
        (2015, None, "loans for students"),
    ] * 10
    test_texts = ["steel", "LEVY steel", "levy students", ""]
    df = make_activities(
        spark, *train_rows, *((None, None, text) for text in test_texts)
    )
    scored_rows = collect_sorted_rows(
        score_mentions(df, Topic("levies", keywords=("levy",)), 2019)
    )
    _, tagged, scores = zip(*scored_rows, strict=True)
    assert tagged == (False, True, True, False)
    assert scores[0] == scores[1] > scores[3] > scores[2]


def test_unsupervised_themes_align_with_issue_codes(spark, sample_dir):
    tables = TableFolder(spark, sample_dir)
    activities_df = get_activities_with_text(
        tables["lobbying_activities"], tables["filings"]
    )
    themed_df = with_themes(activities_df).join(activities_df, "activity_id")
    code_counts_by_theme = defaultdict(Counter)
    for theme, code in collect_sorted_rows(themed_df, "theme_id", "general_issue_code"):
        code_counts_by_theme[theme][code] += 1
    total = activities_df.count()
    assert sum(counts.total() for counts in code_counts_by_theme.values()) == total
    assert (
        sum(max(counts.values()) for counts in code_counts_by_theme.values())
        > 0.5 * total
    )


def test_default_settings_recover_ten_large_synthetic_themes(spark):
    rng = Random(6)
    vocabularies = [
        [f"{letter}{letter}{i}" for i in range(6)] for letter in "abcdefghij"
    ]
    texts = [
        " ".join(["on", *rng.sample(vocabularies[i % 10], 5), str(i)])
        for i in range(1000)
    ]
    df = make_activities(
        spark, *((2020, None, text) for text in [*texts, "on", "unheard", "?", ""])
    )
    themed_rows = with_themes(df).orderBy("activity_id").collect()
    assert [row.theme_id is None for row in themed_rows] == [False] * 1002 + [True] * 2
    for i, row in enumerate(themed_rows[:1000]):
        assert len(set(row.leading_words) & set(vocabularies[i % 10])) >= 5
    theme_label_pairs = {
        (row.theme_id, i % 10) for i, row in enumerate(themed_rows[:1000])
    }
    assert len(theme_label_pairs) == len(dict(theme_label_pairs))


def test_classifier_supports_many_codes_and_training_row_limit(spark):
    train_rows = [(2019, f"C{i}", f"a{i} b{i} c{i}") for i in range(1001)]
    df = make_activities(spark, *train_rows, (2020, None, "a1000 b1000 c1000"))
    assert collect_sorted_rows(predict_issue_codes(df, 2019), "predicted_code") == [
        ("C1000",)
    ]
    assert predict_issue_codes(df, 2019, training_rows=50).count() == 1


def test_classifier_distinguishes_words_with_high_cardinality_codes(spark):
    train_rows = [(2019, "MIN", "ore"), (2019, "PWR", "grid"), (2019, "PWR", "grid")]
    rare_code_rows = [(2019, f"C{i}", f"a{i}") for i in range(50_000)]
    test_rows = [(2020, None, text) for text in ("ore", "a49999", "unheard")]
    predictions_df = predict_issue_codes(
        make_activities(spark, *train_rows, *rare_code_rows, *test_rows), 2019
    )
    assert [row[2] for row in collect_sorted_rows(predictions_df)] == [
        "MIN",
        "C49999",
        "PWR",
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_theme_volumes_include_every_activity_with_text(spark, request, tables):
    source_tables = TableFolder(spark, request.getfixturevalue(tables))
    total = get_activities_with_text(
        source_tables["lobbying_activities"], source_tables["filings"]
    ).count()
    volumes = curation.discover_themes(spark, source_tables.folder).collect()
    assert sum(row.activities for row in volumes) == total
