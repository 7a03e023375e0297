"""Tests for top-k search against a brute-force inner product reference."""

import random

import pytest

from tarry.llm import jobs, jobs_sql
from tarry.llm.search import top_k_search
from tests.compare import assert_matches_sql, rows
from tests.llm.corpora import frame, with_conflicting_columns

INTEGER_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<long>"
FLOAT_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def reference_top_k_search(queries, candidates, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_job_matches_reference_sql(spark, sample_dir):
    assert (
        assert_matches_sql(
            jobs.nearest_embeddings(spark, sample_dir),
            jobs_sql.NEAREST_EMBEDDINGS_SQL,
            sample_dir,
        )
        > 0
    )


@pytest.mark.parametrize("size, tile_values, fan_in", [(1, 100, 2), (2**29, 400, 64)])
def test_multi_tile_search_is_exact_with_ties_or_large_values(
    spark, size, tile_values, fan_in
):
    rng = random.Random(size)
    vectors = [
        (i, [rng.randint(-size, size) for _ in range(rng.choice([0, 3, 4, 4]))])
        for i in range(-100, 100)
    ]
    queries_df = frame(spark, vectors[::4], INTEGER_EMBEDDINGS_SCHEMA)
    candidates_df = with_conflicting_columns(
        frame(spark, vectors + vectors[:9], INTEGER_EMBEDDINGS_SCHEMA)
    )
    result_df = top_k_search(
        queries_df, candidates_df, 7, tile_values=tile_values, fan_in=fan_in
    )
    assert rows(result_df) == list(reference_top_k_search(vectors[::4], vectors, 7))


def test_scores_saturate_on_long_overflow(spark):
    vectors_df = frame(
        spark,
        [(1, [2**62, 1]), (2, [4, 0]), (3, [-4, 0]), (4, [1, 1])],
        INTEGER_EMBEDDINGS_SCHEMA,
    )
    expected = [(2, 2**63 - 1), (3, -(2**63)), (4, 2**62 + 1)]
    assert (
        rows(
            top_k_search(vectors_df.where("vec_id = 1"), vectors_df), "vec_id", "score"
        )
        == expected
    )


def test_excludes_invalid_vectors(spark, tmp_path):
    invalid_rows = [
        (100, None),
        (200, [None, 1.0]),
        (300, [float("nan"), 1.0]),
        (400, [float("-inf"), 1.0]),
    ]
    vectors_df = frame(
        spark,
        [(0, [0.5, -0.25]), (1, [2.0, 1.0]), (None, [1.0, 1.0]), *invalid_rows],
        FLOAT_EMBEDDINGS_SCHEMA,
    )
    assert rows(top_k_search(vectors_df, vectors_df, 1, skip_self=False)) == [
        (0, 1, 1, 0.75),
        (1, 1, 1, 5.0),
    ]
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert rows(jobs.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 512 * 2048 - 256 * 1024)
    ]


def test_query_without_candidates_returns_no_rows(spark):
    single_df = frame(spark, [(1, [])], INTEGER_EMBEDDINGS_SCHEMA)
    empty_df = frame(spark, [], INTEGER_EMBEDDINGS_SCHEMA)
    assert (
        rows(top_k_search(single_df, single_df))
        == rows(top_k_search(single_df, empty_df))
        == rows(top_k_search(empty_df, empty_df))
        == []
    )
