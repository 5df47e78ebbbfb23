"""Tests that compare join, ordering, graph and similarity operators with brute-force results."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from anteroom.operators import similarity
from anteroom.operators.graph import connected_components
from anteroom.operators.joins import lookup
from anteroom.operators.ordering import page, with_preceding_max
from anteroom.operators.similarity import find_similar_pairs
from anteroom.plans import plain_sql
from anteroom.plans.identity import similar_org_names
from anteroom.plans.parties import lobbying_network_rank
from tests.builders import make_df, write_tables
from tests.compare import connect_duckdb, sort_rows, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (one third hot key, one third null) and its dimension table."""
    fact_rows = [(i, [1, None, i % 500][i % 3]) for i in range(3000)]
    dim_rows = [(key, f"party {key}") for key in range(400)]
    return make_df(spark, "id long, key long", fact_rows), make_df(
        spark, "key long, name string", dim_rows
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, how):
    fact_df, dim_df = skewed
    salted_df = lookup(fact_df, dim_df, "key", spread_by="id", how=how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_distributes_hot_and_null_keys(skewed):
    joined_df = lookup(*skewed, "key", spread_by="id").select(
        "name", spark_partition_id()
    )
    rows_per_partition = Counter(
        partition_id for _, partition_id in joined_df.collect()
    )
    assert max(rows_per_partition.values()) < 3000 / 4


@pytest.mark.usefixtures("as_if_large")
def test_positions_and_running_max_span_partitions(spark):
    rng = Random(5)
    values = [rng.choice([None, rng.randrange(key + 1)]) for key in range(500)]
    df = make_df(
        spark, "key long, value long", rng.sample(list(enumerate(values)), 500)
    )

    positions = collect_sorted_rows(
        page(df, [desc("key")], offset=2), "position", "key"
    )
    assert positions == [(500 - key, key) for key in range(497, -1, -1)]

    def null_safe_max(a, b):
        return max((value for value in (a, b) if value is not None), default=None)

    expected = list(enumerate(accumulate(values[:-1], null_safe_max, initial=-1)))
    running_max_df = with_preceding_max(df, ["key"], "value", "mark").fillna(
        -1, ["mark"]
    )
    assert collect_sorted_rows(running_max_df, "key", "mark") == expected


def compute_expected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(
        (node, component) for node, component in labels.items() if node != component
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(7)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1100, leaf) for leaf in range(1000, 1200)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)),
        *[(5000, 5000), (5001, 5002), (5002, 5001)],
    ]
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_sorted_rows(components_df) == compute_expected_components(edges)


def assert_ranks_match_brute_force(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        org_filings = connection.sql(plain_sql.build_statement("org_filings"))
        pairs = org_filings.select("registrant_id, name_norm").fetchall()
    weights = defaultdict(Counter)
    for registrant_id, org_key in pairs:
        if registrant_id is not None:
            weights["registrant", str(registrant_id)]["organization", org_key] += 1
            weights["organization", org_key]["registrant", str(registrant_id)] += 1
    scores = {node: 1 / len(weights) for node in weights}
    for _ in range(20):
        contributions = {
            node: scores[node] / edges.total() for node, edges in weights.items()
        }
        scores = {
            node: 0.15 / len(weights)
            + 0.85 * sum(contributions[neighbor] * w for neighbor, w in edges.items())
            for node, edges in weights.items()
        }
    assert collect_sorted_rows(lobbying_network_rank(spark, data_dir)) == [
        (*node, len(weights[node]), pytest.approx(scores[node], rel=1e-9))
        for node in sorted(weights)
    ]


def test_network_rank(spark, sample_dir, empty_dir):
    assert_ranks_match_brute_force(spark, sample_dir)
    assert_ranks_match_brute_force(spark, empty_dir)


@pytest.mark.usefixtures("as_if_large")
def test_network_rank_with_salted_hubs(spark, odd_dir):
    assert_ranks_match_brute_force(spark, odd_dir)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("crowded", [1000, 32, 3])
def test_find_similar_pairs_matches_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(similarity, "CROWDED", crowded)
    rng, texts = Random(11), {"", "a", "ab"}
    for _ in range(30):
        text = "".join(rng.choices("abé𝒜 ", k=rng.randrange(7, 16)))
        for _ in range(7):
            texts.add(text)
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", "a", "𝒜"]) + text[pos + rng.randrange(2) :]
            )
    scored_pairs = (
        (a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2)
    )
    expected = sort_rows(pair for pair in scored_pairs if pair[2] <= 2)
    assert (
        collect_sorted_rows(
            find_similar_pairs(make_df(spark, "text string", [(t,) for t in texts]))
        )
        == expected
    )


def test_find_similar_pairs_handles_many_long_near_duplicate_names(spark):
    rng = Random(3)
    prefix, suffix = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(2))
    numbers = sorted({str(rng.randrange(100_000)) for _ in range(300)})
    scored_pairs = ((a, b, edit_distance(a, b)) for a, b in combinations(numbers, 2))
    names_df = make_df(
        spark, "text string", [(prefix + number + suffix,) for number in numbers]
    )
    pairs = find_similar_pairs(names_df).collect()
    actual = [
        (*sorted([a[400:-400], b[400:-400]]), distance) for a, b, distance in pairs
    ]
    assert sort_rows(actual) == sort_rows(pair for pair in scored_pairs if pair[2] <= 2)


def test_similar_org_names_counts_clients_and_handles_very_long_names(
    spark, tmp_path, empty_dir
):
    long_name = "".join(Random(2).choices("abcdefgh", k=20_000))
    names = ["Fenvor Mills", "FENVOR MILLS LLC", "Fenvor Mils", "Oskel", "Oskal", None]
    names += [long_name, long_name + "z"]
    clients = [
        {"client_id": client_id, "name": name} for client_id, name in enumerate(names)
    ]
    pairs_df = similar_org_names(spark, write_tables(tmp_path, lobby_clients=clients))
    assert set(collect_sorted_rows(pairs_df)) == {
        ("fenvor mills", "fenvor mils", 1, 2, 1),
        (long_name, long_name + "z", 1, 1, 1),
    }
    assert similar_org_names(spark, empty_dir).isEmpty()
