"""Test collision-counting near-duplicate search against a brute-force comparison of all vector pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmill.llm.embedding_dedup import CollisionSearch, find_near_duplicate_vectors
from tests.llm.corpus import as_multiset, find_components, min_non_null_id
from tests.support import make_df

EDGE_CASE_VECTORS = [
    (1, None, 0),
    (2, [], 0),
    (3, [0.0, -0.0], 0),
    (4, [0.0, 0.0], 0),
    (5, [1.0, None], 0),
    (6, [1.0, math.nan], 0),
    (7, [math.inf, 0.0], 0),
    (8, [1.0, 0.0], None),
    (9, [1.0, 0.0], None),
    (10, [1.0, 0.0], 0),
    (10, [1.0, 0.0], 0),
    (10, [-1.0, 0.0], 0),
    (11, [1.0, -0.0], 0),
    (12, [1e300, 3e299], 0),
    (13, [1e-300, 7e-301], 0),
    (14, [1.0, 0.0], 1),
    (15, [1.0, 0.0, 0.0], 0),
    (None, [2.0, 0.1, 0.0], 0),
    (None, [0.0, 1.0], 0),
]


def vectors_at_cosine_similarity(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def random_unit_vectors(rng, *shape):
    values = rng.standard_normal(shape)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def check(spark, rows, search):
    def normalize(vector):
        is_valid = (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    def is_near_duplicate(left, right):
        return (
            left[1] is not None
            and left[1:] == right[1:]
            and left[0] @ right[0] >= search.threshold
        )

    items = [
        (normalize(vector), label, len(normalize(vector))) for _, vector, label in rows
    ]
    expected = []
    for row, item, component in zip(
        rows, items, find_components(items, is_near_duplicate)
    ):
        min_id = min_non_null_id(rows[i][0] for i in component)
        n_links = sum(
            is_near_duplicate(item, items[i]) for i in component if items[i] is not item
        )
        expected.append((row[0], n_links, min_id, row[0] == min_id))
    df = make_df(
        spark, rows, "vec_id long, embedding array<double>, kind int"
    ).repartition(2)
    df = df.withColumns(
        dict.fromkeys(["node", "vector", "label", "copies", "n_links"], F.lit("extra"))
    )
    assert as_multiset(
        find_near_duplicate_vectors(df, label_col="kind", search=search)
    ) == as_multiset(expected)


@pytest.mark.parametrize("vectors", [EDGE_CASE_VECTORS, []], ids=["odd", "empty"])
def test_edge_case_vectors_match_brute_force(spark, vectors):
    check(spark, vectors, CollisionSearch())


@pytest.mark.parametrize(("block_size", "is_cut"), [(100, False), (12, True)])
def test_edges_are_counted_once_across_tiles_and_partitions(spark, block_size, is_cut):
    rng = np.random.default_rng(1)
    unit_vectors = random_unit_vectors(rng, 100, 16)
    dense_cluster = vectors_at_cosine_similarity(
        np.repeat(unit_vectors[:1], 30, axis=0), 0.99, rng
    )
    vectors = np.vstack(
        [
            unit_vectors,
            dense_cluster,
            *(
                vectors_at_cosine_similarity(unit_vectors, cosine, rng)
                for cosine in (0.929, 0.931, 0.97)
            ),
        ]
    )
    search = CollisionSearch(block_size=block_size)
    assert (
        bool(spark.range(1).select(search.depth(F.lit(len(vectors)))).first()[0])
        == is_cut
    )
    check(spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], search)


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_meets_target_recall_at_threshold_with_few_false_positives(recall):
    rng = np.random.default_rng(2)
    search = CollisionSearch(recall=recall)
    unit_vectors = random_unit_vectors(rng, 1000, 64)
    similar_vectors = vectors_at_cosine_similarity(unit_vectors, search.threshold, rng)
    candidates = search.candidates(unit_vectors, similar_vectors)
    in_same_cell = (
        search.cells(unit_vectors, 12) == search.cells(similar_vectors, 12)
    ).any(axis=1)
    assert (candidates.diagonal() & in_same_cell).mean() >= recall - 0.002
    assert candidates.mean() < 0.002
