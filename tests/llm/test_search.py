import math

import numpy as np
import pytest

from quartercast.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from quartercast.llm.search import _Shard, build_index, quantise
from tests.support import assert_matches_sql, assert_same_rows, table

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: dict, query_ids, k: int):
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(math.prod, zip(vectors[query_id], vectors[vec_id])))
            for vec_id in vectors
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize(
    "shard_postings", [1 << 19, 400], ids=["one_shard", "many_shards"]
)
def test_top_k_matches_brute_force_with_ties_and_edge_case_rows(spark, shard_postings):
    rng = np.random.default_rng(0)
    vector_list = [
        *rng.integers(-900, 900, (300, 8)).tolist(),
        *rng.integers(-1, 2, (100, 8)).tolist(),
    ]
    vector_list += [[999] * 8] * 200 + [[0] * 8, [], [5000], [-3] * 11]
    vectors = dict(enumerate(vector_list, -7))
    edge_case_rows = [(None, [1] * 8), (1000, None), (1001, [1, None]), (0, vectors[0])]
    df = table(spark, [*vectors.items(), *edge_case_rows], SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score", "3 AS block"
    )
    result_df = build_index(df, shard_postings).top_k(
        df.filter("vec_id % 9 = 0 OR vec_id > 590"), 10, 500
    )
    assert_same_rows(
        result_df,
        brute_force_top_k(vectors, [n for n in vectors if n % 9 == 0 or n > 590], 10),
    )


def test_score_bounds_prune_most_candidates():
    vectors = np.random.default_rng(1).normal(0, 128, (4000, 32)).astype(np.int64)
    candidates = _Shard.of(np.arange(4000), vectors).possible_members(
        vectors[0], np.arange(1, 4000), 10
    )
    assert set(np.argsort(-vectors[1:] @ vectors[0])[:10] + 1) <= set(candidates)
    assert len(candidates) <= 4000 // 32


@pytest.mark.parametrize(
    "vectors", [{}, {1: [0], 2: [0], 3: []}], ids=["empty", "fewer_than_k"]
)
def test_top_k_returns_all_neighbours_when_fewer_than_k(spark, vectors):
    df = table(spark, list(vectors.items()), SCHEMA)
    assert_same_rows(
        build_index(df).top_k(df, 10), brute_force_top_k(vectors, vectors, 10)
    )


def test_raises_when_scores_could_overflow(spark):
    df = table(spark, [(1, [1 << 40]), (2, [1 << 40])], SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        build_index(df).top_k(df, 1)


def test_only_finite_embeddings_are_quantised(spark):
    embeddings = [
        [0.5, -0.0001],
        None,
        [None],
        [math.nan],
        [math.inf],
        [1.0, -math.inf],
    ]
    df = table(
        spark, list(enumerate(embeddings)), "vec_id bigint, embedding array<float>"
    )
    assert_same_rows(
        df.select("vec_id", quantise("embedding", 1024)),
        enumerate([[512, -1]] + [None] * 5),
    )


def test_sample_embeddings_match_reference_sql(spark, data_root):
    assert_matches_sql(
        nearest_vectors(spark, data_root / "sf0.1"),
        NEAREST_VECTORS_SQL,
        data_root / "sf0.1",
    )
