"""Test SimHash fingerprints and connected components against a brute-force comparison of all pairs."""

import random

import pytest
from xxhash import xxh64_intdigest

from shelfmill.llm import simhash
from shelfmill.scratch import materialize
from tests.llm.corpus import (
    as_multiset,
    find_components,
    documents,
    extra_columns_preserved,
    min_non_null_id,
    words,
)
from tests.support import make_df, physical_plan


def fingerprint(text):
    tokens = words(text, lower=True)
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= distance


def expected_duplicate_labels(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_components(fingerprints, within_hamming_distance(3))
    component_ids = [
        min_non_null_id(rows[i][0] for i in component) for component in components
    ]
    return [
        (row[0], value, component_id)
        for row, value, component_id in zip(rows, fingerprints, component_ids)
    ], components


def test_fingerprints_and_components_match_brute_force(spark, rows):
    actual = simhash.find_near_duplicates(documents(spark, rows)).collect()
    expected, _ = expected_duplicate_labels(rows)
    assert as_multiset(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual]
    ) == as_multiset(expected)


def test_keeps_exactly_one_row_per_component(spark, rows):
    deduped_rows = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    labels, components = expected_duplicate_labels(rows)
    assert as_multiset([row[:1] for row in deduped_rows]) == as_multiset(
        [labels[i][2:] for i in set(map(min, components))]
    )
    assert extra_columns_preserved(deduped_rows)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 1024), (3, 8), (1, 1024), (4, 60)]
)
def test_splitting_oversized_buckets_preserves_components(spark, distance, bucket_size):
    rng = random.Random(5)

    def flip_random_bits(centre, bits):
        return centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))

    centres = [rng.getrandbits(64) for _ in range(30)] + [
        rng.getrandbits(32) << 32 for _ in range(30)
    ]
    fingerprints = {
        flip_random_bits(centre, range(64)) for centre in centres for _ in range(4)
    } | set(centres)
    fingerprints |= {flip_random_bits(centres[0], range(3, 64, 6)) for _ in range(80)}
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]

    nodes = make_df(spark, [(value,) for value in fingerprints], "node long")
    edges = {
        frozenset(row)
        for row in simhash.build_similarity_edges(
            nodes, distance, bucket_size
        ).collect()
    }
    assert find_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == find_components(fingerprints, within_hamming_distance(distance))


def make_plan_recorder(plans):
    def record_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return materialize(df)

    return record_plan_and_materialize


def test_edge_building_avoids_broadcast_even_for_small_input(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(simhash, "materialize", make_plan_recorder(plans))
    nodes = materialize(make_df(spark, [(0,), (1,), (-1,)], "node long"))
    assert as_multiset(simhash.build_similarity_edges(nodes).distinct()) == as_multiset(
        [(1, 0)]
    )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_rows_edges_and_components_are_not_broadcast(spark, monkeypatch):
    plans = []
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for module in ("llm.simhash", "llm.groups", "scratch"):
        monkeypatch.setattr(
            f"shelfmill.{module}.materialize", make_plan_recorder(plans)
        )
    result_df = simhash.find_near_duplicates(
        documents(spark, [(1, "a b c"), (2, "A B C"), (3, "d e f")])
    )
    plans.append(physical_plan(result_df))
    assert as_multiset(result_df.select("doc_id", "component_id")) == as_multiset(
        [(1, 1), (2, 1), (3, 3)]
    )
    assert not any("BroadcastExchange" in plan for plan in plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold
