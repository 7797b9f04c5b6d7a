"""Test the generic operators against brute-force results, with thresholds low enough to exercise every fallback."""

import random
from collections import Counter
from itertools import accumulate, combinations, permutations

import pytest
from pyspark.sql import functions as F

from shelfmill.operators import chains, graphs, sequences
from shelfmill.operators.communities import find_communities
from shelfmill.operators.frames import replicate_rows, matching
from shelfmill.operators.overlaps import find_top_overlaps
from shelfmill.operators.ranking import with_position
from shelfmill.operators.similarity import find_most_similar_sets
from shelfmill.scratch import materialize_measuring
from shelfmill.session import overriding
from tests.brute_force.catalog import bfs_distances
from tests.guarantees import check_communities, check_nearest_sets
from tests.odd_tables import at
from tests.support import assert_same_rows, make_df


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture(params=[1, 4])
def tiny_blocks(request, spark, monkeypatch):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", request.param)
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("order_type", ["int", "bigint"])
def test_running_sums_and_lag_across_block_boundaries(
    spark, chance, tiny_blocks, order_type
):
    rows = [
        (key, n, chance.choice([None, 1, 5]))
        for key in "ab"
        for n in chance.sample(range(-40, 40), 30)
    ]
    df = make_df(spark, rows, f"key string, n {order_type}, amount int")

    def get_preceding_rows(key, n):
        return sorted(row[1:] for row in rows if row[0] == key and row[1] < n)

    assert_same_rows(
        sequences.with_running_sums(df, ["key"], ["n"], so_far=F.col("amount")),
        [
            (key, n, amount, sum(row[1] or 0 for row in get_preceding_rows(key, n + 1)))
            for key, n, amount in rows
        ],
    )
    assert_same_rows(
        sequences.with_previous(df, ["key"], ["n"], ["n", "amount"]).select(
            "key", "n", "previous.*"
        ),
        [
            (key, n, *[(None, None), *get_preceding_rows(key, n)][-1])
            for key, n, _ in rows
        ],
    )


def test_validity_periods_across_block_boundaries(spark, tiny_blocks):
    runs = [(None, 2), (1, 11), (2, 1), (1, 1), (2, 1), (None, 6), (1, 3)]
    values = [value for value, length in runs for _ in range(length)]
    starts = [*accumulate((length for _, length in runs[:-1]), initial=0)]
    ends = [*map(at, starts[1:]), None]
    rows = [
        (key, at(minute), value) for key in "ab" for minute, value in enumerate(values)
    ]
    df = make_df(spark, rows, "key string, time timestamp_ntz, value int")
    assert_same_rows(
        sequences.build_validity_periods(df, "key", "time", "value"),
        [
            (key, at(start), end, *run)
            for key in "ab"
            for start, end, run in zip(starts, ends, runs)
        ],
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_handles_block_boundaries_and_duplicate_timestamps(
    spark, tiny_blocks, forward
):
    history_minutes = {"a": [2, 5, 6], "b": [], "c": [0]}
    probes = [(key, minute) for key in "ab" for minute in [*range(9), *[5] * 10]]
    rows = [(key, at(minute), number) for number, (key, minute) in enumerate(probes)]
    history = [
        (key, at(minute)) for key in history_minutes for minute in history_minutes[key]
    ]

    def find_expected_match(key, time):
        timestamps = [seen_at for history_key, seen_at in history if history_key == key]
        if forward:
            return min(
                (seen_at for seen_at in timestamps if seen_at >= time), default=None
            )
        return max((seen_at for seen_at in timestamps if seen_at <= time), default=None)

    joined_df = sequences.as_of_join(
        make_df(spark, rows, "key string, time timestamp_ntz, number int"),
        make_df(spark, history, "key string, seen_at timestamp_ntz"),
        "key",
        "time",
        "seen_at",
        forward,
    )
    assert_same_rows(joined_df, [(*row, find_expected_match(*row[:2])) for row in rows])


def test_positions_are_consecutive_across_partitions(spark):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            with_position(spark.range(500), F.desc("id")),
            [(n, 499 - n) for n in range(500)],
        )


@pytest.mark.parametrize("key_type", ["int", "string"])
def test_semi_join_matches_keys_of_different_types(spark, key_type):
    keys_df = spark.range(2).select(F.col("id").cast(key_type))
    assert_same_rows(matching(spark.range(5), keys_df, ["id"]), [(0,), (1,)])


def test_replicate_rows_numbers_copies_across_chunks(spark):
    replicated_df = replicate_rows(spark.range(9), F.col("id"), "number", chunk=4)
    assert_same_rows(
        replicated_df,
        [(count, number) for count in range(9) for number in range(count)],
    )


def test_follow_chains_detects_ends_and_cycles_at_any_length(spark):
    edges, expected = [], []
    chain_specs = [(1, "*"), (2, "end"), (8, "*"), (9, "n8"), (16, "end"), (21, "n5")]
    for chain, (length, last_target) in enumerate(chain_specs):
        nodes = ["*", *(f"n{step}" for step in range(1, length)), last_target]
        edges += [
            (chain, nodes[step], nodes[step + 1], -step) for step in range(length)
        ]
        edges.append((chain, "unreached", nodes[length // 2], 0))
        cycle_step = None if last_target == "end" else length - 1
        expected += [
            (chain, step, nodes[step], -step, step == cycle_step)
            for step in range(length)
        ]
    unreachable_edges = [(9, "a", "b", 0), (9, "b", "c", 0), (9, "c", "*", 0)]
    edges_df = make_df(
        spark,
        edges + unreachable_edges,
        "chain int, node string, next string, label int",
    )
    assert_same_rows(chains.follow_chains(edges_df, "*"), expected)


def test_completed_chains_are_excluded_from_later_iterations(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df, aggregate):
        materialized_df, value = materialize_measuring(df, aggregate)
        row_counts.append(materialized_df.count())
        return materialized_df, value

    monkeypatch.setattr(chains, "materialize_measuring", materialize_spy)
    edges = [(0, str(n), str(n + 1), n) for n in range(5)] + [
        (chain, "0", "1", 0) for chain in range(1, 101)
    ]
    edges_df = make_df(spark, edges, "chain int, node string, next string, label int")
    assert chains.follow_chains(edges_df, "0").count() == 105 and row_counts == [
        105,
        5,
        5,
    ]


def test_shortest_hops_match_bfs_on_hub_and_chain(spark):
    adjacency = {
        0: range(1, 12),
        **dict.fromkeys(range(1, 11), (0,)),
        **{n: (n + 1, n) for n in range(11, 30)},
    }
    adjacency[15] = (16, 20)
    edges_df = make_df(
        spark,
        [(a, b) for a in adjacency for b in adjacency[a]],
        "source int, target int",
    )
    expected = [
        (a, b, hops)
        for a in adjacency
        for b, hops in bfs_distances(adjacency, a).items()
        if hops
    ]
    assert_same_rows(graphs.shortest_hops(edges_df), expected)


def test_page_rank_is_unaffected_by_salting(spark, monkeypatch):
    edges = [(0, n, n) for n in range(1, 9)] + [(1, 0, 1), (2, 1, 3)]
    graph = spark.range(10).toDF("node"), make_df(
        spark, edges, "source long, target long, weight long"
    )
    unsalted = graphs.page_rank(*graph, iterations=3).collect()
    monkeypatch.setattr(graphs, "_EDGES_PER_SALT", 2)
    assert_same_rows(graphs.page_rank(*graph, iterations=3), unsalted)
    assert sum(row.score for row in unsalted) == pytest.approx(1)


def test_connected_components_on_long_paths(spark, chance):
    paths = [list(range(40)), chance.sample(range(100, 160), 60)]
    edges = [(path[i], path[i + 1]) for path in paths for i in range(len(path) - 1)]
    components_df = graphs.connected_components(
        make_df(spark, [*edges, (500, 500)], "source int, target int")
    )
    assert_same_rows(
        components_df,
        [(node, min(path)) for path in paths for node in path if node != min(path)],
    )


@pytest.mark.parametrize(
    ("n_members", "tile_items", "min_shared"), [(30, 8, 2), (260, 2, 2), (30, 4, 3)]
)
def test_top_overlaps_are_exact_with_skewed_memberships(
    spark, chance, n_members, tile_items, min_shared
):
    baskets = [
        range(60),
        range(50),
        *(chance.sample(range(45), chance.randint(1, 12)) for _ in range(n_members)),
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in range(60):
        ranked = sorted(
            (-n, other)
            for (left, other), n in pair_counts.items()
            if left == item and n >= min_shared
        )
        expected += [
            (item, other, -n, rank) for rank, (n, other) in enumerate(ranked[:3], 1)
        ]
    memberships = [
        (member, item) for member, basket in enumerate(baskets) for item in basket
    ]
    overlaps_df = find_top_overlaps(
        make_df(spark, memberships, "member long, item long"), 3, min_shared, tile_items
    )
    assert_same_rows(overlaps_df, expected)


@pytest.mark.parametrize(
    ("n_sets", "tokens", "sizes"),
    [(250, "aaaabbbccdefghijk", (1, 7)), (40, "abcdefghijklmnopqrstuvwx", (12, 20))],
)
@pytest.mark.parametrize(("block_size", "recall"), [(1024, 1), (24, 0.95)])
def test_similar_sets_are_found_within_and_across_blocks(
    spark, chance, n_sets, tokens, sizes, block_size, recall
):
    sets = {
        item: set(chance.choices(tokens, k=chance.randint(*sizes)))
        for item in range(n_sets)
    }
    sets |= {item: {"a", "z"} for item in range(300, 320)}
    sets_df = make_df(
        spark,
        [(item, sorted(sets[item])) for item in sets],
        "item long, tokens array<string>",
    )
    check_nearest_sets(
        find_most_similar_sets(sets_df, 3, 0.4, block_size=block_size).collect(),
        sets,
        3,
        0.4,
        recall,
    )


@pytest.mark.parametrize("tolerance", [0.001, 0.2])
def test_community_detection_separates_weakly_linked_cliques(spark, tolerance):
    cliques = [range(start, start + 15) for start in (0, 15, 30)]
    edges = {
        (a, b): 20 - a % 15 for clique in cliques for a, b in combinations(clique, 2)
    }
    edges |= {(0, 15): 1, (15, 30): 1}
    edges_df = make_df(
        spark,
        [(*pair, edges[pair]) for pair in edges],
        "source int, target int, weight long",
    )
    rows = find_communities(edges_df, tolerance).collect()
    check_communities(rows, edges, tolerance)
    assert all(row.community == row.node // 15 * 15 for row in rows)


def test_community_detection_assigns_all_nodes_of_large_graph_deterministically(
    spark, chance
):
    cliques = [range(start, start + 10) for start in range(0, 4200, 10)]
    edges = {tuple(sorted(chance.sample(range(4200), 2))): 1 for _ in range(100)}
    edges |= {
        pair: chance.randint(20, 30)
        for clique in cliques
        for pair in combinations(clique, 2)
    }
    edges_df = make_df(
        spark,
        [(*pair, edges[pair]) for pair in edges],
        "source int, target int, weight long",
    )
    rows = find_communities(edges_df).collect()
    check_communities(rows, edges, 0.001)
    assert sum(row.community == row.node // 10 * 10 for row in rows) >= 0.99 * 4200
    assert sorted(find_communities(edges_df.repartition(3)).collect()) == sorted(rows)
