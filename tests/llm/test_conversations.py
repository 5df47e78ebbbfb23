"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, shiftright

from anteroom.llm.arrays import Texts
from anteroom.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from anteroom.llm.repair_grammar import END, EditCosts, Fault, Grammar, State, re_pair
from tests.builders import make_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant", "tool"]
NOTHING = sha256().hexdigest()


def generate_malformed_turns(seed, n_turns):
    """Generate (turn, role, text) rows with numbering gaps, ties, nulls and every fault type."""
    rng = random.Random(seed)
    roles = [*ROLES, *["user", "assistant"] * 4, "agent", "User", "", None]
    edge_case_texts = [None, "", " \t\x0b", "\xa0", "Again.", "again", "Done! \r\n"]
    return [
        (
            rng.choice([None, i - 1, 2 * i, *[i] * 9]),
            rng.choice(roles),
            rng.choice(
                [
                    *edge_case_texts,
                    f"Cut {i}",
                    *[f"Said {i}{punct}" for punct in ".!?..."],
                ]
            ),
        )
        for i in range(n_turns)
    ]


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    random.Random(0).shuffle(rows)
    return make_df(spark, TURNS_SCHEMA, rows).repartition(3)


def make_byte_sequences(sequences):
    return Texts.of(pa.array(map(bytes, sequences), pa.binary()))


def test_re_pair_round_trips_sequences_and_shares_rules():
    sequences = [[4, 8] * 500, [0, *[4, 8] * 300, 5], [4] * 7, [9], [4, 8] * 500]
    levels, roots = re_pair(make_byte_sequences(sequences))
    rules = np.concatenate(levels).tolist()

    def expand(symbol):
        return (
            [symbol] if symbol <= END else sum(map(expand, rules[symbol - END - 1]), [])
        )

    assert list(map(expand, roots)) == sequences
    assert rules[0] == [4, 8] and roots[0] == roots[-1] and len(rules) < 30


def test_all_short_sequences_get_first_min_cost_repair():
    templates = {Fault.NONE: "Turn {}.", Fault.TRUNCATED: "Turn {}", Fault.BLANK: ""}
    turn_types = list(product(range(len(ROLES)), templates))
    cases = [case for length in range(4) for case in product(turn_types, repeat=length)]
    symbols = [
        [*(role * len(Fault) + fault for role, fault in case), END] for case in cases
    ]
    grammar = Grammar(make_byte_sequences(symbols), EditCosts())
    boundary_states = [
        np.full(len(cases), state) for state in (State.EMPTY, State.ANSWERED)
    ]
    audits = grammar.audits(*boundary_states).column().cast(pa.string()).to_pylist()
    for case, cost, audit in zip(
        cases, grammar.costs[grammar.roots, *boundary_states], audits, strict=True
    ):
        turns = [
            (ROLES[role], templates[fault].format(i))
            for i, (role, fault) in enumerate(case)
        ]
        assert (cost, audit) == brute_force.find_min_cost_repair(turns)[:2]


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief"),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Good day."),
        (5, "user", "Thanks!"),
        (6, "assistant", " "),
    ]
    repairs_df = repair_conversations(make_turns_df(spark, {7: rows}))
    assert build_repair_report(repairs_df).first()[:8] == (
        7,
        2,
        1,
        1,
        1,
        3,
        17,
        "KKDIKRD",
    )
    assert [
        row[3:] for row in collect_sorted_rows(explode_repaired_turns(repairs_df))
    ] == [
        (0, "system", "Be brief"),
        (1, "user", "Hello?"),
        (None, "assistant", ""),
        (2, "user", "Good day."),
        (5, "assistant", "Thanks!"),
    ]
    higher_cost_df = repair_conversations(
        make_turns_df(spark, {7: rows}), EditCosts(rerole=9, delete=9)
    )
    assert collect_sorted_rows(
        build_repair_report(higher_cost_df), "cost", "audit"
    ) == [(30, "KKDIKIKDI")]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("segment_turns", [1, 7, 10_000])
def test_malformed_conversations_match_brute_force_for_any_segment_size(
    spark, segment_turns
):
    conversations = {
        seed: generate_malformed_turns(seed, 1 + seed % 12) for seed in range(150)
    }
    conversations |= {
        None: generate_malformed_turns(-1, 20),
        75: generate_malformed_turns(-2, 500),
    }
    repairs_df = repair_conversations(
        make_turns_df(spark, conversations), segment_turns=segment_turns
    )
    assert collect_sorted_rows(build_repair_report(repairs_df)) == sort_rows(
        (conv_id, *brute_force.repair_report(rows))
        for conv_id, rows in conversations.items()
    )
    longest_conversation = collect_sorted_rows(
        explode_repaired_turns(repairs_df).where("conv_id = 75")
    )
    *_, expected = brute_force.find_min_cost_repair(
        brute_force.sort_turns(conversations[75])
    )
    assert [row[-2:] for row in longest_conversation] == expected


@pytest.mark.usefixtures("as_if_large")
def test_skewed_conversation_of_duplicate_rows_is_split_across_tasks(spark):
    columns = ["'a' conv_id", "0 turn", "'user' role", "'?' text"]
    duplicates_df = spark.range(0, 30_000, 1, 8).selectExpr(*columns)
    repairs_df = repair_conversations(duplicates_df)
    assert repairs_df.select(shiftright("segment", 33)).distinct().count() > 4
    assert collect_sorted_rows(
        build_repair_report(repairs_df), "conv_id", "duplicate", "illegal", "audit"
    ) == [("a", 29_999, 29_999, "K" + "D" * 29_999 + "I")]


def test_handles_long_texts_extreme_turn_numbers_and_column_name_collisions(spark):
    suffixes = {-(2**63): "a.", 0: "b.", 2**63 - 1: "a."}
    rows = [
        (turn, "user", "x" * 10_000_000 + suffix) for turn, suffix in suffixes.items()
    ]
    colliding_columns = {
        name: lit(1) for name in ("segment", "symbols", "start", "audit", "is_whole")
    }
    report_df = build_repair_report(
        repair_conversations(
            make_turns_df(spark, {1: rows}).withColumns(colliding_columns)
        )
    )
    assert collect_sorted_rows(report_df) == [
        (1, 2**63 - 1, *brute_force.repair_report(rows)[1:])
    ]


def test_handles_empty_conversations_and_empty_input(spark):
    blank_df, empty_df = (
        make_df(spark, TURNS_SCHEMA, rows) for rows in ([(1, None, None, None)], [])
    )
    expected_ids_df = make_df(spark, "conv_id long", [(1,), (2,), (2,), (None,)])
    assert collect_sorted_rows(
        build_repair_report(repair_conversations(blank_df), expected_ids_df)
    ) == [
        (None, 0, 0, 0, 0, 0, 0, "", NOTHING),
        (1, 0, 1, 0, 0, 0, 4, "D", NOTHING),
        (2, 0, 0, 0, 0, 0, 0, "", NOTHING),
    ]
    repairs_df = repair_conversations(empty_df)
    assert (
        build_repair_report(repairs_df).collect()
        == explode_repaired_turns(repairs_df).collect()
        == []
    )
