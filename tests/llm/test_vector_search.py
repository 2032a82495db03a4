import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from touchline.llm.jobs import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from touchline.llm.kd_tree import HIGHEST_ID, LOWEST_SCORE, KDTree
from touchline.llm.vector_search import top_inner_products


def search(spark, rows, **options):
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    return sorted(
        map(tuple, top_inner_products(df, col("vec_id") % 5 == 0, **options).collect())
    )


def brute_force_top_k(rows, k=10):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    results = []
    for query_id in (vec_id for vec_id in sorted(vectors) if vec_id % 5 == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[i])), i)
            for i in vectors
            if i != query_id
        ]
        results += [
            (query_id, rank, match_id, -score)
            for rank, (score, match_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_sample_embeddings_match_reference_sql(spark, small_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{small_dir}/embeddings.parquet").create_view("embeddings")
    expected = conn.execute(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert sorted(map(tuple, nearest_embeddings(spark, small_dir).collect())) == sorted(
        expected
    )


def test_sharded_search_with_duplicate_vectors_matches_brute_force(spark, as_if_large):
    vectors = np.random.default_rng(0).integers(-4, 5, (450, 3)) / 7
    vectors[::3] = 0.6
    rows = list(enumerate(vectors.tolist()))
    assert search(spark, rows, shard_values=120, leaf_size=4) == brute_force_top_k(rows)


def test_bounding_boxes_and_score_lower_bound_prune_most_points():
    points = np.random.default_rng(1).integers(-1000, 1000, (4096, 3))
    tree = KDTree(np.arange(4096), points, 16)
    queries = (np.arange(-8, 0), points[:8])
    _, ids, scores = tree.search(
        *queries, 5, np.full(8, LOWEST_SCORE), np.full(8, HIGHEST_ID)
    )
    assert (
        scores.reshape(8, 5).tolist()
        == np.sort(points[:8] @ points.T)[:, :-6:-1].tolist()
    )
    baseline_scored, tree.scored = tree.scored, 0
    assert (
        tree.search(*queries, 5, scores[1::5], ids[1::5])[1].tolist()
        == ids[::5].tolist()
    )
    assert tree.scored < baseline_scored < 0.15 * 8 * 4096


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(vec_id, [2.0**20, vec_id / 1024]) for vec_id in range(12)]
    assert search(spark, rows, k=3, leaf_size=2) == brute_force_top_k(rows, 3)


def test_large_magnitude_vectors_raise_only_if_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [3e6, 0.0]),
        (2, [2.0, 1e300]),
        (3, [-1e30, 0.0]),
        (4, [0.5, 0.0]),
    ]
    assert (
        search(spark, rows, k=3, leaf_size=1) == brute_force_top_k(rows, 3)
        and brute_force_top_k(rows, 3)[0][2] == 1
    )
    with pytest.raises(Exception, match="0 and 3 does not fit 64 bits"):
        search(spark, rows, k=4)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (2, []),
        (5, [0.0, 0.0, 0.0]),
        (6, [0.5, 0.0]),
    ]
    invalid_rows = [
        (10, None),
        (15, [None, 1.0]),
        (20, [math.nan, 1.0]),
        (21, [-math.inf]),
        (None, [1.0]),
    ]
    assert search(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (1, [0.9])]
    ) == brute_force_top_k(valid_rows)
    assert search(spark, valid_rows[:1]) == search(spark, []) == []
