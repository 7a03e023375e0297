"""Benchmark decontamination: retrieve candidate items per passage with BM25, then verify question and answer overlap.

Terms are word bigrams, with punctuation removed and ASCII letters lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    left,
    length,
    lit,
    md5,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tarry.llm.arrays import (
    flatten,
    to_list_array,
    mix64,
    find_runs,
    expand_group_indices,
)
from tarry.llm.bm25 import InvertedIndex, build_bm25_postings
from tarry.llm.frames import WHITESPACE_CHARS, row_key, materialize_to_storage
from tarry.llm.texts import Texts, Words, rebatch_by_bytes, ngram_hashes, text_or_empty
from tarry.sources.folders import materialize

_SCAN_BYTES = 4 << 20
_METRIC_TYPES = {
    "question_overlap": "double",
    "answer_overlap": "double",
    "copied_words": "long",
    "score": "double",
}
_HIT_SCHEMA = "item_id long, " + ", ".join(map(" ".join, _METRIC_TYPES.items()))
# Shorter runs of consecutive words match by chance too often to count as copied.
_MIN_RUN_WORDS = 6


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds and index settings for detecting benchmark items in a passage.

    Attributes:
        min_score: Minimum BM25 score for retrieval, as a fraction of the item's score against itself.
        min_overlap: A passage leaks a retrieved item if both its question and answer term overlap reach this fraction.
        min_copied_words: A passage also leaks an item if it copies this many words, which catches partial copies.
        min_item_words: Shorter items are skipped because their matches are indistinguishable from chance.
        stride_words: Number of words between passage starts. Passages overlap by half a stride, so a copy of up to
            that length always fits in one. The stride is doubled per item, independently, until a longer item fits.
        index_terms: Approximate number of terms per index shard.
    """

    min_score: float = 0.2
    min_overlap: float = 0.6
    min_copied_words: int = 13
    min_item_words: int = 6
    stride_words: int = 128
    index_terms: int = 1_000_000

    def strides(self, lengths: np.ndarray) -> np.ndarray:
        """Return the passage stride for each item, given its length in terms."""
        doublings = np.ceil(np.log2(np.maximum(2 * lengths / self.stride_words, 1)))
        return self.stride_words << doublings.astype(np.int64)


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``, keeping its ``item_id``.

    The question ends at the last question mark. If there is none, the item is treated as a completion task and the
    first half of its words becomes the question.
    """
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    half = ceil(array_size(words) / 2).cast("int")
    has_question_mark = text.contains("?")
    suffix = substring_index(text, "?", -1)
    question = when(has_question_mark, left(text, length(text) - length(suffix)))
    question = question.otherwise(array_join(F.slice(words, 1, half), " "))
    answer = when(has_question_mark, suffix).otherwise(
        array_join(F.slice(words, half + 1, half), " ")
    )
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _hash_bigrams(column: pa.Array) -> pa.Array:
    """Return the bigram hashes of each text, falling back to the unigram hash for single-word texts."""
    words = Texts.of(column).terms()
    hashes = words.hashes()
    sizes = words.counts - (words.counts > 1)
    text_idx, offset = expand_group_indices(sizes)
    start = words.offsets[text_idx] + offset
    bigrams = np.append(ngram_hashes(hashes, 2), np.uint64(0))
    return to_list_array(
        np.where(words.counts[text_idx] > 1, bigrams[start], hashes[start]).view(
            np.int64
        ),
        sizes,
    )


def _hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        terms = {
            "terms": _hash_bigrams(batch["text"]),
            **{part: _hash_bigrams(batch[part]) for part in ("question", "answer")},
        }
        yield pa.record_batch(
            {"item": batch["item"], "item_id": batch["item_id"], **terms}
        )


def _prepare_distinct_items(items: DataFrame, config: ContaminationConfig) -> DataFrame:
    group_cols = [text_or_empty(part).alias(part) for part in ("question", "answer")]
    deduped = items.groupBy(*group_cols).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    keyed = deduped.withColumns(
        {
            "item": concat(md5("question"), md5("answer")),
            "text": concat_ws(" ", "question", "answer"),
        }
    )
    schema = "item string, item_id long, terms array<long>, question array<long>, answer array<long>"
    hashed = keyed.mapInArrow(_hash_items, schema).withColumn(
        "length", array_size("terms")
    )
    return materialize_to_storage(
        hashed.where(col("length") >= max(config.min_item_words - 1, 1))
    )


def _compute_term_overlap(
    item_terms: pa.Array, passage_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hit's term overlap and the number of words in sufficiently long runs of matching terms.

    Overlap is the fraction of the hit's ``item_terms`` found in ``passage_terms``, or 1 if it has none.
    ``passage_terms`` must be salted with the hit index.
    """
    terms, sizes = flatten(item_terms)
    hit_idx = expand_group_indices(sizes)[0]
    is_match = np.isin(
        terms.view(np.uint64) + mix64(hit_idx.view(np.uint64)), passage_terms
    )
    overlap = np.where(
        sizes > 0,
        np.bincount(hit_idx, is_match, len(sizes)) / np.maximum(sizes, 1),
        1.0,
    )
    run_starts, run_lengths = find_runs(hit_idx, is_match)
    copied_words = (run_lengths + 1) * (
        is_match[run_starts] & (run_lengths + 1 >= _MIN_RUN_WORDS)
    )
    return overlap, np.bincount(hit_idx[run_starts], copied_words, len(sizes)).astype(
        np.int64
    )


def _scan(
    doc_keys: pa.Array,
    words: Words,
    hashes: np.ndarray,
    index: InvertedIndex,
    items: pa.Table,
    min_score: float,
) -> Iterator[pa.RecordBatch]:
    """Search the index with every passage of the documents and yield the hits. All ``items`` must share a stride."""
    bigrams = ngram_hashes(hashes, 2)
    stride = items["stride"][0].as_py()
    overlap = stride // 2
    doc_idx, passage_num = expand_group_indices(
        np.maximum(-((overlap - words.counts) // stride), words.counts > 0)
    )
    start = words.offsets[doc_idx] + passage_num * stride
    end = np.minimum(start + stride + overlap, words.offsets[doc_idx + 1])

    positions, terms = index.known(bigrams.view(np.int64))
    first_term = np.searchsorted(positions, start)
    passage_idx, offset = expand_group_indices(
        np.searchsorted(positions, end - 1) - first_term
    )
    for hit_passages, item_idx, score in index.search(
        passage_idx, terms[first_term[passage_idx] + offset], min_score
    ):
        hit_idx, offset = expand_group_indices(end[hit_passages] - start[hit_passages])
        word_idx = start[hit_passages][hit_idx] + offset
        salt = mix64(hit_idx.view(np.uint64))
        has_next = word_idx + 1 < end[hit_passages][hit_idx]
        passage_terms = np.concatenate(
            (hashes[word_idx] + salt, bigrams[word_idx[has_next]] + salt[has_next])
        )
        candidates = items.take(item_idx).combine_chunks()
        term_overlaps = {
            f"{part}_overlap": _compute_term_overlap(candidates[part], passage_terms)[0]
            for part in ("question", "answer")
        }
        ids = {
            "doc": doc_keys.take(doc_idx[hit_passages]),
            "item_id": candidates["item_id"].chunk(0),
        }
        _, copied_words = _compute_term_overlap(candidates["whole"], passage_terms)
        yield pa.record_batch(
            {**ids, **term_overlaps, "copied_words": copied_words, "score": score}
        )


def _build_indexes(
    shard: pa.Table, config: ContaminationConfig
) -> Iterator[tuple[dict, pa.Table]]:
    """Yield an index and its items for each distinct stride. Indexes are plain arrays so they can be broadcast."""
    strides = config.strides(shard["length"].to_numpy())
    for stride in np.unique(strides):
        items = shard.append_column("stride", pa.array(strides)).filter(
            strides == stride
        )
        terms, sizes = flatten(items["terms"])
        index = InvertedIndex.build(terms, flatten(items["weights"])[0], sizes)
        yield vars(index), items.drop_columns(["terms", "weights"])


def _search_shard(
    texts: DataFrame, shard: pa.Table, config: ContaminationConfig
) -> DataFrame:
    broadcast_indexes = texts.sparkSession.sparkContext.broadcast(
        list(_build_indexes(shard, config))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _SCAN_BYTES):
            words = Texts.of(batch["text"]).terms()
            hashes = words.hashes()
            for arrays, items in broadcast_indexes.value:
                yield from _scan(
                    batch["doc"],
                    words,
                    hashes,
                    InvertedIndex(**arrays),
                    items,
                    config.min_score,
                )

    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, {_HIT_SCHEMA}"
    has_question, has_answer = (
        col(f"{part}_overlap") >= config.min_overlap for part in ("question", "answer")
    )
    is_leak = (has_question & has_answer) | (
        col("copied_words") >= config.min_copied_words
    )
    passages = texts.mapInArrow(scan_partition, schema).where(has_question | is_leak)
    best_hit = F.max(struct(is_leak.alias("is_leak"), *_METRIC_TYPES)).alias("best")
    matches = materialize(
        passages.groupBy("doc", "item_id")
        .agg(best_hit)
        .select("doc", "item_id", "best.*")
    )
    broadcast_indexes.destroy()
    return matches


def _find_leaks_by_key(
    docs: DataFrame, key: Column, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Like :func:`find_leaks`, but identify documents by ``key``, which is returned as ``doc``."""
    items = _prepare_distinct_items(items, config)
    num_items, total_terms = items.agg(
        count("*"), coalesce(F.sum("length"), lit(0))
    ).first()
    postings = build_bm25_postings(
        items, num_items, max(total_terms, 1) / max(num_items, 1)
    )
    indexed_items = materialize_to_storage(
        items.withColumnRenamed("terms", "whole").join(postings, "item")
    )

    texts = docs.select(key.alias("doc"), text_or_empty())
    num_shards = total_terms // config.index_terms + 1
    shard_id = pmod(xxhash64("item"), lit(num_shards))
    shards = (
        indexed_items.where(shard_id == i).drop("item").toArrow()
        for i in range(num_shards)
    )
    return reduce(
        DataFrame.union, (_search_shard(texts, shard, config) for shard in shards)
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document leaks the item or contains its ``question``.

    ``question_overlap``, ``answer_overlap``, ``copied_words`` and ``score`` come from the best-matching passage, and
    ``is_leak`` applies the ``config`` thresholds to them. Document text is never shuffled. Spark computes the BM25
    weights over all items, which are then hash-partitioned into enough shards to keep each index within about
    ``config.index_terms``. Shards are broadcast one at a time.

    Null texts, questions and answers are treated as empty, and an empty question or answer requires no overlap.
    Duplicate items are reported under their smallest id. Rows with the same ``doc_id``, including null, are treated
    as one document.
    """
    return _find_leaks_by_key(
        docs, col("doc_id").cast("long"), items, config
    ).withColumnRenamed("doc", "doc_id")


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the leaked ``item_ids`` and their highest ``score`` for each row."""
    leaks = (
        find_leaks(docs, items, config)
        .where("is_leak")
        .groupBy(col("doc_id").alias("leaky_id"))
    )
    item_ids = sort_array(collect_set("item_id"))
    leaks = materialize(
        leaks.agg(item_ids.alias("item_ids"), F.max("score").alias("score"))
    )
    joined = docs.select(col("doc_id").cast("long")).join(
        leaks, col("doc_id").eqNullSafe(col("leaky_id")), "left"
    )
    return joined.select(
        "doc_id",
        col("score").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("score", lit(0.0)).alias("score"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows whose text leaks an item, preserving all columns. Rows that share an id are checked independently."""
    contaminated_keys = materialize(
        _find_leaks_by_key(docs, row_key(), items, config)
        .where("is_leak")
        .select("doc")
        .distinct()
    )
    keyed_docs = docs.select(row_key().alias("doc"), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "doc", "left_anti").select("row.*")
