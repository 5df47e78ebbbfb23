"""Tests for the topic dictionary and its activity tagging rules."""

import json
from random import Random

import pytest

from anteroom.functions.text import has_keyword, matching_labels, mask_phrases
from anteroom.operators.tagging import tag_topics, with_topics
from anteroom.reports import dictionary
from anteroom.reports.dictionary import count_keyword_hits, find_rule_rejections
from anteroom.sources.dictionary import (
    Topic,
    read_topics,
    topics_to_table,
    topics_from_table,
)
from anteroom.sources.scratch import materialize
from tests.builders import table
from tests.compare import collect_sorted_rows

TOPICS = [
    Topic("levies", keywords=("levy", "levy relief"), codes=("CUS",)),
    Topic(
        "norvalia",
        keywords=("norvalia", "norvalian"),
        strip_patterns=("norvalia[- ]accord",),
    ),
    Topic("accords", keywords=("norvalia accord",)),
    Topic("compute", keywords=("server hall",), strip_patterns=("[0-9]+ ml",)),
]
CASES = [
    ("CUS", "Levy relief, and a LEVY on Norvalian ore", ["levies", "norvalia"]),
    ("cus", "A levy", []),
    (None, "A levy on Norvalia", ["norvalia"]),
    ("CUS", "The NORVALIA ACCORD", ["accords"]),
    ("CUS", "The Norvalia-Accord and Norvalian dairy", ["norvalia"]),
    ("CUS", "server5 mlhall", ["compute"]),
    ("CUS", None, []),
]


@pytest.fixture
def activities(spark):
    rows = [
        {"activity_id": i, "general_issue_code": code, "description": text}
        for i, (code, text, _) in enumerate(CASES)
    ]
    return table(spark, "lobbying_activities", rows)


def test_tagging_applies_keywords_issue_code_filters_and_masks(activities):
    tagged_rows = collect_sorted_rows(
        with_topics(activities, TOPICS), "activity_id", "description", "topics"
    )
    assert tagged_rows == [(i, text, keys) for i, (_, text, keys) in enumerate(CASES)]


def test_rejections_report_which_rule_applied(activities):
    rejected_df = find_rule_rejections(activities, TOPICS)
    assert collect_sorted_rows(
        rejected_df, "activity_id", "topic_key", "masked", "gated"
    ) == [
        (1, "levies", False, True),
        (2, "levies", False, True),
        (3, "norvalia", True, False),
    ]


def test_counts_hits_per_keyword(activities):
    assert collect_sorted_rows(
        count_keyword_hits(activities, TOPICS).drop("topic_key")
    ) == [
        ("levy", 3, 1, 0),
        ("levy relief", 1, 1, 0),
        ("norvalia", 3, 1, 1),
        ("norvalia accord", 1, 1, 1),
        ("norvalian", 2, 2, 2),
        ("server hall", 0, 1, 1),
    ]


def test_supports_large_dictionaries(activities):
    large_topic = Topic("wordy", keywords=(*(f"w{i}x" for i in range(3000)), "dairy"))
    assert collect_sorted_rows(tag_topics(activities, [large_topic])) == [(4, "wordy")]
    generated_topics = [
        Topic(str(i), None, ("dairy",), ("MIN",), ("x+",)) for i in range(300)
    ]
    assert (
        find_rule_rejections(activities, generated_topics)
        .where("gated AND NOT masked")
        .count()
        == 300
    )


def test_read_topics_normalizes_dictionary_entries(spark, tmp_path):
    path = tmp_path / "topics.json"
    entries = {
        "timber": {"keywords": [" sawn boards ", "", None, "crèche", "crèche"]},
        "cars": {"label": "Cars", "keywords": ["ev"], "general_issue_codes": ["VEH"]},
    }
    path.write_text(json.dumps(entries, ensure_ascii=False), encoding="utf-8")
    assert read_topics(spark, str(path)) == [
        Topic("cars", "Cars", ("ev",), ("VEH",)),
        Topic("timber", None, ("sawn boards", "crèche")),
    ]


def test_rejects_string_in_place_of_keyword_list():
    with pytest.raises(ValueError, match="must be lists"):
        Topic.from_entry("ore", {"keywords": "ore"})


def test_topics_round_trip_through_table(spark):
    assert set(topics_from_table(topics_to_table(spark, TOPICS))) == set(TOPICS)


def test_dictionary_supports_thousands_of_topics(spark, activities):
    generated_topics = [Topic(f"t{i}", keywords=(f"w{i}x",)) for i in range(2000)]
    topics = topics_from_table(
        topics_to_table(spark, [*generated_topics, Topic("last", keywords=("dairy",))])
    )
    assert collect_sorted_rows(tag_topics(activities, topics)) == [(4, "last")]


def test_keyword_matches_same_rows_regardless_of_keyword_count(spark):
    descriptions = [
        "To İzmir",
        "IZMIR",
        "ızmır",
        "\N{KELVIN SIGN}ilns",
        "ſilos",
        "ÅNGSTRÖM",
        "izm",
    ]
    rows = [
        {"activity_id": i, "description": text} for i, text in enumerate(descriptions)
    ]
    keywords = ("izmir", "kilns", "silos", "ångström")
    filler_keywords = [f"w{i}x" for i in range(200)]
    topics = [
        Topic("few", keywords=keywords),
        Topic("many", keywords=(*keywords, *filler_keywords)),
    ]
    tagged_df = with_topics(table(spark, "lobbying_activities", rows), topics)
    assert [row.topics for row in tagged_df.orderBy("activity_id").collect()] == [
        *[["few", "many"]] * 6,
        [],
    ]


def test_word_lookup_matches_regex_results(spark):
    tokens = ["is", "IS", "ski", *"k4_éÉßİıſ\N{KELVIN SIGN}日"]
    rng = Random(3)
    separators = [" ", " ", " ", "-", "+", "'", "\n"]

    def generate_text(max_tokens):
        alphabet = tokens[: rng.choice([5, 9, 14])] + separators
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_tokens)))

    topics = [
        Topic(f"t{i:02d}", keywords=(generate_text(4), generate_text(3)))
        for i in range(60)
    ]
    rows = [{"activity_id": i, "description": generate_text(25)} for i in range(3000)]
    tagged_df = with_topics(table(spark, "lobbying_activities", rows), topics)
    expected_col = matching_labels(
        {
            topic.key: has_keyword(tagged_df.description, topic.keywords)
            for topic in topics
        }
    )
    pairs = tagged_df.select("topics", expected_col).collect()
    assert all(actual == expected for actual, expected in pairs)
    assert sum(len(actual) for actual, _ in pairs) > len(rows)


def test_fragment_lookup_matches_masked_regex_results(spark):
    # Generate text from letters without one-to-one case mappings and from regex metacharacters.
    alphabets = [
        "aabk1",
        "sSſßẞiIİı\N{KELVIN SIGN}k",
        "σςΣωΩ\N{OHM SIGN}θϴϑ",
        "日本𐐀𐐨ǅǆɤ",
        "]^\\&[$",
    ]
    rng = Random(4)
    mask_patterns = ["b", "[0-9]+", "a k", "x*", "σ.", "[日-]", "s$"]

    def generate_text(max_length):
        return "".join(
            rng.choices(f"{rng.choice(alphabets)}  -", k=rng.randint(2, max_length))
        )

    topics = [
        Topic(
            f"t{i:02d}",
            None,
            (generate_text(5), generate_text(3)),
            (),
            rng.sample(mask_patterns, i % 3),
        )
        for i in range(75)
    ]
    rows = [{"activity_id": i, "description": generate_text(25)} for i in range(3000)]
    # Materialize the input, or Spark would evaluate literal rows before rewriting the expression.
    tagged_df = with_topics(
        materialize(table(spark, "lobbying_activities", rows)), topics
    )
    masked_cols = {
        topic: mask_phrases(tagged_df.description, topic.strip_patterns)
        for topic in topics
    }
    expected_col = matching_labels(
        {topic.key: has_keyword(masked_cols[topic], topic.keywords) for topic in topics}
    )
    pairs = tagged_df.select("topics", expected_col).collect()
    assert [pair for pair in pairs if pair[0] != pair[1]] == []
    assert sum(len(actual) for actual, _ in pairs) > len(rows)


def test_thousands_of_masked_topics_share_one_regexp_replace(activities):
    generated_topics = [
        Topic(f"t{i}", None, (f"w{i}x", chr(0x4E00 + i)), (), (f"p{i}",))
        for i in range(2000)
    ]
    tags_df = tag_topics(activities, [*generated_topics, *TOPICS])
    assert collect_sorted_rows(tags_df) == [
        (i, key) for i, (_, _, keys) in enumerate(CASES) for key in keys
    ]
    assert (
        tags_df._jdf.queryExecution().analyzed().toString().count("regexp_replace(")
        == 1
    )


@pytest.mark.parametrize("keywords", [(), (" ",), ("\U00010d50",)])
def test_topic_without_usable_fragment_does_not_affect_other_topics(
    activities, keywords
):
    edge_case_topic = Topic("odd", keywords=keywords, strip_patterns=("x",))
    assert collect_sorted_rows(tag_topics(activities, [edge_case_topic])) == []
    assert collect_sorted_rows(
        tag_topics(activities, [edge_case_topic, TOPICS[3]])
    ) == [(5, "compute")]


def test_frequent_phrase_counts_are_exact_when_summary_capacity_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(dictionary, "SUMMARY_COUNTERS", 50)
    descriptions = [
        " ".join(f"word{row_index}x{word_index}" for word_index in range(30))
        + f" tidal power{row_index % 4}" * (row_index < 70)
        for row_index in range(180)
    ]
    rows = [
        {"activity_id": i, "description": text} for i, text in enumerate(descriptions)
    ]
    tagged_df = with_topics(table(spark, "lobbying_activities", rows), TOPICS)
    expected = [("tidal power0", 18), ("tidal power1", 18)]
    assert (
        collect_sorted_rows(dictionary.find_untagged_phrases(tagged_df, min_share=0.1))
        == expected
    )
