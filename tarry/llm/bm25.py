"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    log1p,
    struct,
    transform,
)

from tarry.llm.arrays import lookup_sorted, find_runs, expand_group_indices

K1, B = 1.2, 0.75
# Upper bounds and scores are summed in different orders. This tolerance prevents rounding error from pruning a
# score equal to the threshold.
_SCORE_EPSILON = 1e-7


def build_bm25_postings(
    items: DataFrame, item_count: int, mean_length: float
) -> DataFrame:
    """Return the distinct ``terms`` and their BM25 ``weights`` for each ``item``, given its array of ``terms``.

    Each item's weights are normalized to sum to 1, the score of a query containing all of its terms, so the same
    threshold applies to long and short items.
    """
    occurrences = items.select(
        "item", array_size("terms").alias("length"), explode("terms").alias("term")
    )
    postings = occurrences.groupBy("item", "length", "term").agg(
        count("*").alias("frequency")
    )
    doc_freq = col("holders")
    term_freq = col("frequency")
    idf = log1p((item_count - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * col("length") / mean_length))
    )
    weighted = postings.join(
        postings.groupBy("term").agg(count("*").alias("holders")), "term"
    )
    per_item = weighted.groupBy("item").agg(
        collect_list(struct("term", weight.alias("weight"))).alias("postings"),
        F.sum(weight).alias("total"),
    )
    weights = transform("postings.weight", lambda value: value / col("total"))
    return per_item.select(
        "item", col("postings.term").alias("terms"), weights.alias("weights")
    )


@dataclass(frozen=True)
class InvertedIndex:
    """Postings sorted by term and item, keyed by ``term * stride + item``.

    Each posting list ends with a zero-weight sentinel for item ``stride - 1``, which marks its cursor as exhausted.
    """

    terms: np.ndarray
    sieve: np.ndarray
    stride: int
    keys: np.ndarray
    weights: np.ndarray
    list_start: np.ndarray
    list_max: np.ndarray
    block_last: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
        block_size: int = 16,
    ) -> "InvertedIndex":
        """Build an index from flattened terms and weights, where item ``i`` (zero-based) has ``sizes[i]`` entries."""
        vocabulary, term = np.unique(terms, return_inverse=True)
        stride = len(sizes) + 1
        keys = np.concatenate(
            (
                term * stride + expand_group_indices(sizes)[0],
                (np.arange(len(vocabulary)) + 1) * stride - 1,
            )
        )
        order = np.argsort(keys)
        keys, weights = (
            keys[order],
            np.concatenate((weights, np.zeros(len(vocabulary))))[order],
        )

        list_start, list_size = find_runs(keys // stride)
        term, position = expand_group_indices(list_size)
        block_start, block_length = find_runs(
            term, position // block_size, keys % stride == stride - 1
        )
        list_max, block_max = (
            np.maximum.reduceat(weights, start) for start in (list_start, block_start)
        )
        bloom_filter = np.zeros(1 << (8 * len(vocabulary)).bit_length(), dtype=bool)
        bloom_filter[vocabulary & (len(bloom_filter) - 1)] = True
        block_last = keys[block_start + block_length - 1]
        return cls(
            vocabulary,
            bloom_filter,
            stride,
            keys,
            weights,
            list_start,
            list_max,
            block_last,
            block_max,
        )

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the hashes that are in the vocabulary."""
        candidates = np.flatnonzero(self.sieve[hashes & (len(self.sieve) - 1)])
        matched_idx, term = lookup_sorted(self.terms, hashes[candidates])
        return candidates[matched_idx], term

    def search(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(query, item, score)`` batches for all scores at or above ``threshold``. Duplicate terms count once.

        Each query has one cursor per term's posting list. Each iteration advances all queries by one WAND step.
        """
        pairs = np.sort(query * len(self.terms) + term)
        query, term = np.divmod(pairs[find_runs(pairs)[0]], max(len(self.terms), 1))
        item, sentinel = self.keys[self.list_start[term]] % self.stride, self.stride - 1
        while len(query):
            order = np.argsort(query * self.stride + item, kind="stable")
            query, term, item = query[order], term[order], item[order]

            # The pivot is the first item at which the cumulative score upper bound reaches the threshold.
            starts, cursor_counts = find_runs(query)
            prefix_sum = np.cumsum(self.list_max[term])
            upper_bound = prefix_sum - np.repeat(
                prefix_sum[starts] - self.list_max[term[starts]], cursor_counts
            )
            pivot = np.minimum.reduceat(
                np.where(upper_bound >= threshold - _SCORE_EPSILON, item, sentinel),
                starts,
            )
            has_pivot = pivot < sentinel
            query, term, item = (
                column[np.repeat(has_pivot, cursor_counts)]
                for column in (query, term, item)
            )
            starts, cursor_counts = find_runs(query)
            pivot = pivot[has_pivot]
            group = expand_group_indices(cursor_counts)[0]

            # Score the pivot only if its block-max upper bound reaches the threshold.
            leading = np.flatnonzero(item <= pivot[group])
            pivot_keys = term[leading] * self.stride + pivot[group[leading]]
            block = np.searchsorted(self.block_last, pivot_keys)
            is_candidate = (
                np.bincount(group[leading], self.block_max[block], len(pivot))
                >= threshold - _SCORE_EPSILON
            )
            should_score = is_candidate[group[leading]]
            posting = np.searchsorted(self.keys, pivot_keys[should_score])
            term_scores = self.weights[posting] * (
                self.keys[posting] == pivot_keys[should_score]
            )
            score = np.bincount(group[leading[should_score]], term_scores, len(pivot))
            if (
                is_hit := is_candidate & (score >= threshold - _SCORE_EPSILON / 2)
            ).any():
                yield query[starts[is_hit]], pivot[is_hit], score[is_hit]

            # Advance the cursors. If the pivot was pruned, no item can qualify until one of the current blocks ends
            # or the next list's cursor is reached.
            limit = item.copy()
            limit[leading] = np.minimum(
                self.block_last[block] % self.stride + 1, sentinel
            )
            target = np.where(
                is_candidate, pivot + 1, np.minimum.reduceat(limit, starts)
            )
            next_posting = np.searchsorted(
                self.keys, term[leading] * self.stride + target[group[leading]]
            )
            item[leading] = self.keys[next_posting] % self.stride
            query, term, item = (
                column[item < sentinel] for column in (query, term, item)
            )
