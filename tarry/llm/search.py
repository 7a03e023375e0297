"""Exact top-k inner product search using tiled matrix multiplication, partial sorting and tree aggregation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    floor,
    isnan,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tarry.llm.arrays import flatten, to_list_array, expand_group_indices
from tarry.llm.frames import materialize_to_storage

# Maximum number of scores per matrix multiplication.
_SCORES_PER_BATCH = 1 << 21
_INT64_INFO = np.iinfo(np.int64)


def _prepare_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    typed_vectors = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast(f"array<{element_type}>"),
    )
    has_invalid_element = exists(
        "vector",
        lambda x: x.isNull() | isnan(x) | (F.abs(x.cast("double")) == float("inf")),
    )
    valid_vectors = (
        typed_vectors.toDF("id", "vector").dropna().where(~has_invalid_element)
    )
    return materialize_to_storage(
        valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _to_padded_matrices(*tables: pa.Table) -> Iterator[np.ndarray]:
    """Yield one matrix per table, with its vectors as rows, zero-padded to a common width."""
    columns = [flatten(table["vector"]) for table in tables]
    width = max(sizes.max() for _, sizes in columns)
    for values, sizes in columns:
        matrix = np.zeros((len(sizes), width), values.dtype)
        matrix[np.arange(width) < sizes[:, None]] = values
        yield matrix


def _choose_exact_dtype(queries: np.ndarray, shard: np.ndarray) -> type:
    """Choose the fastest dtype that computes integer inner products without rounding or overflow."""
    if queries.dtype.kind == "f":
        return np.float64
    upper_bound = np.abs(queries, dtype=float).sum(axis=1).max() * np.abs(
        shard, dtype=float
    ).max(initial=0)
    return (
        np.float64
        if upper_bound < 2.0**52
        else np.int64 if upper_bound < 2.0**62 else object
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, by descending score, then ascending column."""
    kth = max(scores.shape[1] - k, 0)
    rows, columns = np.nonzero(
        scores >= np.partition(scores, kth, axis=1)[:, kth, None]
    )
    order = np.lexsort((-columns, scores[rows, columns], -rows))[::-1]
    top_indices = order[expand_group_indices(np.bincount(rows))[1] < k]
    return rows[top_indices], columns[top_indices]


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, skip_self: bool
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    query_matrix, candidate_matrix = _to_padded_matrices(queries, shard)
    score_dtype = query_matrix.dtype
    compute_dtype = _choose_exact_dtype(query_matrix, candidate_matrix)
    query_matrix = query_matrix.astype(compute_dtype)
    candidate_matrix = candidate_matrix.astype(compute_dtype)
    batch_size = max(_SCORES_PER_BATCH // len(candidate_ids), 1)
    for start in range(0, len(query_matrix), batch_size):
        batch_query_ids = query_ids[start : start + batch_size]
        scores = query_matrix[start : start + batch_size] @ candidate_matrix.T
        if compute_dtype is object:
            scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        rows, columns = _top_k_indices(scores, k + skip_self)
        if skip_self:
            rows, columns = np.stack((rows, columns))[
                :, batch_query_ids[rows] != candidate_ids[columns]
            ]
        hits = pa.StructArray.from_arrays(
            [scores[rows, columns].astype(score_dtype), ~candidate_ids[columns]],
            ["score", "not_id"],
        )
        top_hits = to_list_array(
            hits, np.bincount(rows, minlength=len(batch_query_ids))
        )
        yield pa.record_batch(
            {
                "query_id": batch_query_ids,
                "shard": pa.repeat(shard["shard"][0], len(batch_query_ids)),
                "top": top_hits,
            }
        )


def _merge_top_k(partial_results: DataFrame, k: int, fan_in: int) -> DataFrame:
    """Merge each query's top-k lists in groups of ``fan_in`` shards.

    Ids are bitwise complemented, so a single descending sort orders by descending score, then ascending id.
    """
    top_hits = F.slice(sort_array(F.flatten(collect_list("top")), asc=False), 1, k)
    return partial_results.groupBy(
        "query_id", floor(col("shard") / fan_in).alias("shard")
    ).agg(top_hits.alias("top"))


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_self: bool = True,
    tile_values: int = 1 << 20,
    fan_in: int = 64,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs are hash-partitioned into blocks of about ``tile_values`` elements, and each task multiplies one block
    of queries by one shard of candidates. Neither input is broadcast, and each merge combines at most ``fan_in`` lists.

    Ties go to the smaller id, and ``skip_self`` excludes the candidate with the query's id. Integer vectors produce
    exact scores, clipped to the range of a long; other vectors produce doubles. Shorter vectors are zero-padded.
    Rows with a null id or vector, or a null or non-finite element, are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be positive, and fan_in at least 2")
    input_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(input_type, IntegralType) for input_type in input_types
    )
    element_type, score_type = (
        ("long", pa.int64()) if is_integral else ("double", pa.float64())
    )
    queries, candidates = (
        _prepare_vectors(df, id_column, vector_column, element_type)
        for df in (queries, candidates)
    )
    total_values = coalesce(F.sum(array_size("vector") + 1), lit(0))
    num_blocks, num_shards = (
        df.agg(total_values).first()[0] // tile_values + 1
        for df in (queries, candidates)
    )

    hit_type = pa.struct({"score": score_type, "not_id": pa.int64()})
    schema = pa.schema(
        {"query_id": pa.int64(), "shard": pa.int64(), "top": pa.list_(hit_type)}
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        batches = (
            _search_tile(block, shard, k, skip_self)
            if len(block) and len(shard)
            else []
        )
        return pa.Table.from_batches(batches, schema)

    tiled_queries = queries.select(
        "*",
        _hash_block_id(num_blocks).alias("block"),
        _explode_block_ids(num_shards).alias("shard"),
    )
    tiled_candidates = candidates.select(
        "*",
        _explode_block_ids(num_blocks).alias("block"),
        _hash_block_id(num_shards).alias("shard"),
    )
    tiles = tiled_queries.groupBy("block", "shard").cogroup(
        tiled_candidates.groupBy("block", "shard")
    )
    partial_results = tiles.applyInArrow(
        search,
        f"query_id long, shard long, top array<struct<score: {element_type}, not_id: long>>",
    )
    while num_shards > fan_in:
        partial_results = _merge_top_k(partial_results, k, fan_in)
        num_shards = -(-num_shards // fan_in)
    hits = _merge_top_k(partial_results, k, fan_in).select(
        "query_id", posexplode("top").alias("place", "hit")
    )
    rank = col("place") + 1
    vec_id = bitwise_not("hit.not_id")
    return hits.select(
        "query_id", rank.alias("rank"), vec_id.alias("vec_id"), "hit.score"
    )
