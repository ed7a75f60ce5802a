import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tillbook.llm.cover_tree import DualTreeSearch, build_cover_tree
from tillbook.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(n_points: int, n_dims: int, cluster_std: int) -> np.ndarray:
    rng = np.random.default_rng(n_dims)
    centres = rng.normal(0, 60, (25, n_dims))[rng.integers(0, 25, n_points)]
    return np.floor(rng.normal(centres, cluster_std))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_vectors(2000, 8, 9)
    nodes = [build_cover_tree(points, leaf_size=8)]
    for node in nodes:
        assert (
            np.linalg.norm(points[node.rows] - points[node.centre], axis=1).max()
            <= node.radius
        )
        if node.children:
            assert node.children[0].centre == node.centre
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(
                node.rows
            )
            centres = points[[child.centre for child in node.children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert distances[distances > 0].min() >= max(
                child.radius for child in node.children
            )
            nodes += node.children


@pytest.mark.parametrize(
    ("width", "spread", "factor", "most_scored"),
    [
        (2, 3, 1, 0.2),
        (32, 2, 1, 0.2),
        (32, 0, 1, 1),
        (64, 300, 1, 1),
        (4, 5, 3_000_001, 0.3),
    ],
)
def test_pruning_does_not_change_results(width, spread, factor, most_scored):
    vectors = make_clustered_vectors(3000, width, spread) * factor
    ids = np.random.default_rng(0).permutation(3000)
    search = DualTreeSearch(ids[:400], vectors[:400], ids, vectors, k=5, leaf_size=8)
    scores = vectors[:400].astype(np.int64) @ vectors.astype(np.int64).T
    for query_idx, query_scores in enumerate(scores):
        top_k = [
            idx for idx in np.lexsort((ids, -query_scores))[:6] if idx != query_idx
        ][:5]
        assert search.ids[query_idx].tolist() == ids[top_k].tolist()
        assert search.scores[query_idx].tolist() == query_scores[top_k].tolist()
    assert search.n_scored <= most_scored * scores.size


def test_blockwise_search_matches_brute_force_on_edge_case_rows(spark):
    valid_vectors = dict(
        enumerate(
            [
                *(make_clustered_vectors(300, 3, 1) / 9000).tolist(),
                [],
                [-0.5],
                [0.0] * 9000,
            ]
        )
    )
    invalid_rows = [
        (400, None),
        (401, [None]),
        (402, [math.nan]),
        (403, [math.inf]),
        (None, [9.0]),
    ]
    rows = [*valid_vectors.items(), *valid_vectors.items(), *invalid_rows]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, vector in valid_vectors.items()
    }
    expected = []
    for query_id in range(280, len(valid_vectors)):
        candidates = [
            (-sum(map(int.__mul__, quantized[query_id], quantized[n])), n)
            for n in quantized
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(candidates)[:5], 1)
        ]
    actual_df = top_inner_products(
        vectors_df.filter("vec_id >= 280"), vectors_df, k=5, block_rows=40
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    vectors_df = spark.createDataFrame([(1, [1.0]), (2, [-1.0])], SCHEMA)
    actual = sorted(
        map(tuple, top_inner_products(vectors_df, vectors_df, k=5).collect())
    )
    assert actual == [(1, 1, 2, -65536), (2, 1, 1, -65536)]
    assert top_inner_products(vectors_df, vectors_df.limit(0), k=5).count() == 0
    assert top_inner_products(vectors_df.limit(0), vectors_df, k=5).count() == 0
