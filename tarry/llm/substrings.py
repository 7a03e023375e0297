"""Substring deduplication by super-k-mer partitioning, as used in k-mer counters (Li et al., 2013; KMC 2, 2015).

Identical windows share a minimiser (their smallest word n-gram hash), so they are shuffled to the same bucket.
Adjacent windows usually share it too and are merged into one string, a *super-k-mer*, which cuts the shuffle size
from about 20x the text to 3x. Hashes are only used for partitioning and sorting; equality is checked on the words.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    octet_length,
    struct,
)

from tarry.llm.arrays import (
    flatten,
    to_list_array,
    lookup_sorted,
    mix64,
    sizes_to_offsets,
    find_runs,
    expand_group_indices,
)
from tarry.llm.frames import materialize_to_storage
from tarry.llm.texts import Texts, rebatch_by_bytes, ngram_hashes, text_or_empty

BUCKET_BYTES = 6 << 20
# A bucket is hot if it exceeds this multiple of the target size. Only the largest _MAX_HOT_KEYS are redistributed,
# which bounds the list sent to every task. Any remaining hot buckets only affect performance.
_HOT_KEY_THRESHOLD = 2
_MAX_HOT_KEYS = 1 << 20
_BUCKETING_BATCH_BYTES = 8 << 20
_BLOCK_SCHEMA = (
    "bucket long, doc_id array<long>, start array<int>, size array<int>, packed binary"
)
_SPAN_COLUMNS = ["doc_id", "start", "size"]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once."""
    order = np.argsort(hashes)
    run_lengths = find_runs(hashes[order])[1]
    return order[np.repeat(run_lengths > 1, run_lengths)]


def _split_duplicates(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the earliest row for each distinct ``words`` value, and the spans of its later duplicates."""
    is_candidate = np.zeros(len(rows), dtype=bool)
    is_candidate[_find_duplicate_indices(rows["hash"].to_numpy())] = True
    candidates = rows.filter(is_candidate).sort_by(
        [(name, "ascending") for name in ("hash", "words", "doc_id", "start")]
    )
    is_first = np.ones(len(candidates), dtype=bool)
    is_first[1:] = pc.not_equal(
        candidates["words"][1:], candidates["words"][:-1]
    ).to_numpy()
    first_idx = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    doc_id = candidates["doc_id"].to_numpy()
    start = candidates["start"].to_numpy()
    is_duplicate = (doc_id != doc_id[first_idx]) | (start != start[first_idx])
    return pa.concat_tables(
        [rows.filter(~is_candidate), candidates.filter(is_first)]
    ), candidates.select(_SPAN_COLUMNS).filter(is_duplicate)


@dataclass(frozen=True)
class _WindowBucketer:
    """Partitions word windows into buckets and finds the duplicates within each bucket."""

    window: int
    minimiser: int
    count: int
    bytes_each: int
    crowded: np.ndarray

    def stretches(self, batch: pa.RecordBatch) -> pa.Table:
        """Return one row per super-k-mer (consecutive windows sharing a key), with words joined by single spaces."""
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        words = Texts.of(
            pa.array([b" ".join(text.split()) for text in texts], pa.large_binary())
        ).words()
        hashes = words.hashes()
        doc_idx, first_word = words.ngrams(self.window)
        window_hash = ngram_hashes(hashes, self.window)[first_word]
        key = mix64(
            _sliding_minimum(
                ngram_hashes(hashes, self.minimiser), self.window - self.minimiser + 1
            )[first_word]
        )
        in_hot_bucket, _ = lookup_sorted(self.crowded, key % np.uint64(self.count))
        key[in_hot_bucket] = window_hash[in_hot_bucket]

        # Repetitive text keeps the same minimiser indefinitely. Splitting long runs lets the pieces be deduplicated.
        first_window, run_lengths = find_runs(key, doc_idx)
        run_idx, piece_idx = expand_group_indices(-(-run_lengths // self.window))
        first_window = first_window[run_idx] + piece_idx * self.window
        size = np.diff(first_window, append=len(key)) + self.window - 1
        return pa.table(
            {
                "bucket": (key[first_window] % np.uint64(self.count)).view(np.int64),
                "doc_id": batch["doc_id"].to_numpy()[doc_idx[first_window]],
                "start": (
                    first_word[first_window] - words.offsets[doc_idx[first_window]]
                ).astype(np.int32),
                "size": size.astype(np.int32),
                "hash": np.add.reduceat(window_hash, first_window),
                "words": words.phrases(first_word[first_window], size),
            }
        )

    def _distinct_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Table, pa.Table]]:
        for batch in rebatch_by_bytes(batches, _BUCKETING_BATCH_BYTES):
            yield _split_duplicates(
                pa.concat_tables(map(self.stretches, rebatch_by_bytes([batch])))
            )

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the number of uncompressed text bytes that :meth:`deal` would send to each bucket."""
        for rows, _ in self._distinct_stretches(batches):
            bucket, bucket_idx = np.unique(
                rows["bucket"].to_numpy(), return_inverse=True
            )
            load = np.bincount(
                bucket_idx, pc.binary_length(rows["words"]).to_numpy()
            ).astype(np.int64)
            yield pa.record_batch({"bucket": bucket, "load": load})

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield compressed blocks of super-k-mers by bucket. Duplicates found map-side are emitted as spans only."""
        compress = zstandard.ZstdCompressor(level=1).compress
        for rows, duplicates in self._distinct_stretches(batches):
            rows = rows.sort_by("bucket")
            sizes = find_runs(rows["bucket"].to_numpy())[1]
            joined = pc.binary_join(
                to_list_array(rows["words"].combine_chunks(), sizes),
                pa.scalar(b"\n", pa.large_binary()),
            )
            yield _pack_blocks(rows, [compress(block.as_buffer()) for block in joined])
            bucket = mix64(duplicates["doc_id"].to_numpy().view(np.uint64)) % np.uint64(
                self.count
            )
            yield _pack_blocks(
                duplicates.append_column(
                    "bucket", pa.array(bucket.view(np.int64))
                ).sort_by("bucket")
            )

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one bucket's duplicate spans, deduplicating incrementally so only distinct super-k-mers accumulate."""
        buffered, pending_bytes = [], 0
        for batch in batches:
            is_packed = batch["packed"].is_valid()
            yield from _flatten_spans(batch.filter(pc.invert(is_packed))).to_batches()
            blocks = batch.filter(is_packed)
            sizes = np.fromiter(
                map(zstandard.frame_content_size, blocks["packed"].to_pylist()),
                np.int64,
            )
            for start, count in zip(
                *find_runs(sizes_to_offsets(sizes)[:-1] // self.bytes_each)
            ):
                buffered.append(_unpack_blocks(blocks.slice(start, count)))
                pending_bytes += sizes[start : start + count].sum()
                if pending_bytes > _HOT_KEY_THRESHOLD * self.bytes_each:
                    distinct, duplicates = _split_duplicates(pa.concat_tables(buffered))
                    buffered, pending_bytes = [distinct], 0
                    yield from duplicates.to_batches()
        if buffered:
            distinct, duplicates = _split_duplicates(pa.concat_tables(buffered))
            yield from duplicates.to_batches()
            yield from self._repeated_windows(distinct).to_batches()

    def _repeated_windows(self, super_kmers: pa.Table) -> pa.Table:
        words = Texts.of(super_kmers["words"].combine_chunks()).words()
        row_idx, first_word = words.ngrams(self.window)
        hashes = ngram_hashes(words.hashes(), self.window)[first_word]
        candidate_idx = _find_duplicate_indices(hashes)
        row_idx = row_idx[candidate_idx]
        first_word = first_word[candidate_idx]
        windows = {
            "doc_id": super_kmers["doc_id"].to_numpy()[row_idx],
            "start": (
                super_kmers["start"].to_numpy()[row_idx]
                + first_word
                - words.offsets[row_idx]
            ).astype(np.int32),
            "size": np.full(len(candidate_idx), self.window, np.int32),
            "hash": hashes[candidate_idx],
            "words": words.phrases(first_word, self.window),
        }
        return _split_duplicates(pa.table(windows))[1]


def _pack_blocks(rows: pa.Table, packed: list[bytes] | None = None) -> pa.RecordBatch:
    """Collapse ``rows`` into one row per bucket. The input must be sorted by bucket."""
    bucket = rows["bucket"].to_numpy()
    run_starts, sizes = find_runs(bucket)
    spans = {
        name: to_list_array(rows[name].to_numpy(), sizes) for name in _SPAN_COLUMNS
    }
    payloads = pa.array(packed or [None] * len(sizes), pa.binary())
    return pa.record_batch({"bucket": bucket[run_starts], **spans, "packed": payloads})


def _flatten_spans(blocks: pa.RecordBatch) -> pa.Table:
    return pa.table({name: blocks[name].flatten() for name in _SPAN_COLUMNS})


def _unpack_blocks(blocks: pa.RecordBatch) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    super_kmers = b"\n".join(map(decompress, blocks["packed"].to_pylist())).split(b"\n")
    rows = _flatten_spans(blocks).append_column(
        "hash", pa.array(np.fromiter(map(hash, super_kmers), np.int64))
    )
    return rows.append_column("words", pa.array(super_kmers, pa.large_binary()))


def find_duplicate_spans(
    docs: DataFrame,
    window_words: int = 20,
    minimiser_words: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return possibly overlapping word spans (``doc_id``, ``start``, ``size``) covering exactly the duplicate windows.

    The bucket count is chosen to give each bucket about ``bucket_bytes`` of text. To handle skew, a counting pass
    finds the hot buckets caused by frequent minimisers. Their windows are partitioned by window hash instead,
    which still co-locates identical windows.
    """
    if window_words < 1 or minimiser_words < 1:
        raise ValueError("window_words and minimiser_words must be positive")
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    minimiser_words = min(minimiser_words, window_words)
    windows_per_super_kmer = (window_words - minimiser_words + 2) / 2
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = (
        int(text_bytes * (1 + (window_words - 1) / windows_per_super_kmer))
        // bucket_bytes
        + 1
    )
    bucketer = _WindowBucketer(
        window_words, minimiser_words, num_buckets, bucket_bytes, np.empty(0, np.uint64)
    )

    loads = (
        texts.mapInArrow(bucketer.weigh, "bucket long, load long")
        .groupBy("bucket")
        .agg(F.sum("load").alias("load"))
    )
    hot_buckets = (
        loads.where(col("load") > _HOT_KEY_THRESHOLD * bucket_bytes)
        .orderBy(desc("load"), "bucket")
        .limit(_MAX_HOT_KEYS)
    )
    bucketer = replace(
        bucketer,
        crowded=np.sort(hot_buckets.toArrow()["bucket"].to_numpy()).view(np.uint64),
    )

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return bucketer.find_repeats(batches)

    blocks = texts.mapInArrow(bucketer.deal, _BLOCK_SCHEMA)
    return blocks.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "doc_id long, start int, size int"
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        texts = Texts.of(batch["text"])
        words = texts.words()
        (starts, span_counts), (sizes, _) = flatten(batch["starts"]), flatten(
            batch["sizes"]
        )
        first_word = np.repeat(words.offsets[:-1], span_counts) + starts
        doc_end = np.repeat(words.offsets[1:], span_counts)
        start_counts = np.bincount(
            np.minimum(first_word, doc_end), minlength=len(words.starts) + 1
        )
        end_counts = np.bincount(
            np.minimum(first_word + sizes, doc_end), minlength=len(words.starts) + 1
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

        doc_idx = words.owners()
        run_starts, run_lengths = find_runs(is_removed, doc_idx)
        run_starts, run_lengths = (
            run_starts[is_removed[run_starts]],
            run_lengths[is_removed[run_starts]],
        )
        doc_idx = doc_idx[run_starts]
        # Extend each removed span to include its trailing whitespace.
        ends = np.minimum(
            np.append(words.starts, len(texts.data))[run_starts + run_lengths],
            texts.offsets[doc_idx + 1],
        )
        boundaries = np.concatenate(
            (
                [0],
                np.column_stack((words.starts[run_starts], ends)).ravel(),
                [len(texts.data)],
            )
        )
        retained_data = texts.data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        removed_bytes = np.bincount(
            doc_idx, ends - words.starts[run_starts], len(batch)
        ).astype(np.int64)
        offsets = (texts.offsets - sizes_to_offsets(removed_bytes)).astype(np.int32)

        removed_spans = pa.StructArray.from_arrays(
            [run_starts - words.offsets[doc_idx], run_lengths], ["start", "size"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.StringArray.from_buffers(
                    len(batch), pa.py_buffer(offsets), pa.py_buffer(retained_data)
                ),
                "n_words": words.counts,
                "n_removed": np.bincount(doc_idx, run_lengths, len(batch)).astype(
                    np.int64
                ),
                "removed": to_list_array(
                    removed_spans, np.bincount(doc_idx, minlength=len(batch))
                ),
            }
        )


def dedupe_substrings(
    docs: DataFrame,
    window_words: int = 20,
    minimiser_words: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that duplicates an earlier window.

    Words are split on whitespace and compared exactly. Windows are ordered by ``doc_id``, then by position, and
    are always matched against the original input. Each output row has ``doc_id``, the remaining ``text`` with its
    whitespace preserved, ``n_words``, ``n_removed`` and the ``removed`` spans (first word index and word count).

    Null text is treated as empty. Rows with a null id are excluded from matching and pass through unchanged. Rows
    sharing an id are treated as one document and have the same positions removed. Other columns are ignored.
    """
    spans = find_duplicate_spans(docs, window_words, minimiser_words, bucket_bytes)
    spans_by_doc = materialize_to_storage(
        spans.groupBy("doc_id").agg(collect_set(struct("start", "size")).alias("spans"))
    )
    docs_with_spans = docs.select(col("doc_id").cast("long"), text_or_empty()).join(
        spans_by_doc, "doc_id", "left"
    )
    starts, sizes = (
        coalesce(f"spans.{name}", array()).alias(f"{name}s")
        for name in ("start", "size")
    )
    schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, size: long>>"
    return docs_with_spans.select("doc_id", "text", starts, sizes).mapInArrow(
        _remove_spans, schema
    )
