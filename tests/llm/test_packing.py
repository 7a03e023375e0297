"""Tests for tokenization against direct tokenizer output, and for sequence packing against best-fit decreasing."""

import os
import random
from bisect import bisect_left, insort
from collections import Counter
from itertools import accumulate, groupby
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarry.llm import jobs
from tarry.llm.packing import build_sequences, pack_pieces
from tarry.llm.patterns import (
    best_fit,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_packing,
)
from tarry.llm.tokens import tokenize_pieces
from tests.compare import assert_same_rows, run_duckdb_query, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"
HISTOGRAMS = st.lists(st.integers(0, 40), min_size=1, max_size=30).map(
    lambda counts: np.array([0, *counts])
)


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_split_documents(records, path, max_tokens):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_idx, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def reference_best_fit(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def count_sequences(packed_df, capacity):
    """Count the sequences, asserting that each is contiguous from offset 0 and within ``capacity``."""
    placements = rows(packed_df, "sequence_id", "offset", "length")
    for _, pieces in groupby(placements, lambda row: row[0]):
        _, offsets, lengths = zip(*pieces)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len({row[0] for row in placements})


def test_job_packs_all_pieces_as_efficiently_as_best_fit(spark, sample_dir):
    pieces = list(
        reference_split_documents(
            run_duckdb_query("SELECT doc_id, text FROM documents", sample_dir),
            tokenizer_path(),
            1024,
        )
    )
    packed_df = jobs.packed_pieces(spark, sample_dir)
    actual = rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    assert_same_rows(actual, [(*metadata, crc32(ids)) for *metadata, ids in pieces])
    assert count_sequences(packed_df, 1024) <= 1.002 * reference_best_fit(
        [piece[3] for piece in pieces], 1024
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr("tarry.llm.tokens._ENCODE_BYTES", 2_000)
    monkeypatch.setattr("tarry.llm.tokens._MEMORY_BYTES", 20_000)
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x85",
        "a",
        "The",
        "'s",
        "'",
        "7",
        "é",
        "日",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3_000)
    ]
    records = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 500)]),
        (None, "no id"),
        (0, texts[0]),
    ]
    pieces_df = tokenize_pieces(
        with_conflicting_columns(frame(spark, records)), tokenizer_path(name), 16
    )
    assert_same_rows(
        rows(pieces_df),
        list(reference_split_documents(records, tokenizer_path(name), 16)),
    )


def test_pieces_round_trip_through_packed_sequences(spark):
    records = [(i, generate_text(random.Random(i), i)) for i in range(30)]
    sequences = build_sequences(
        pack_pieces(tokenize_pieces(frame(spark, records), tokenizer_path(), 64), 64)
    ).collect()
    unpacked = [
        (
            piece.doc_id,
            piece.piece,
            bytes(row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]),
        )
        for row in sequences
        for piece in row.pieces
    ]
    assert sorted(unpacked) == [
        (doc_id, piece_idx, ids)
        for doc_id, piece_idx, _, _, ids in reference_split_documents(
            records, tokenizer_path(), 64
        )
    ]


@pytest.mark.parametrize("capacity", [100, 5_001])
def test_packs_skewed_lengths_and_duplicate_rows(spark, capacity):
    rng = random.Random(capacity)
    records = (
        [(doc_id, 0, rng.randint(1, capacity)) for doc_id in range(600)]
        + [(None, 0, 7)] * 300
        + [(1, 1, capacity)]
    )
    packed_df = pack_pieces(
        with_conflicting_columns(frame(spark, records, PIECES_SCHEMA)), capacity
    )
    assert_same_rows(
        rows(packed_df, "doc_id", "piece", "length", "rank"),
        [(*record, "mine") for record in records],
    )
    assert count_sequences(packed_df, capacity) <= 1.02 * reference_best_fit(
        [record[2] for record in records], capacity
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert rows(pack_pieces(tokenize_pieces(frame(spark, []), tokenizer_path()))) == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            frame(spark, [(1, 0, None), (2, 0, 11), (3, 0, 10)], PIECES_SCHEMA), 10
        )


@settings(max_examples=100)
@given(HISTOGRAMS)
def test_repeat_counts_solve_nonnegative_least_squares(histogram):
    patterns = enumerate_full_patterns(histogram)
    repeat_counts = fit_repeat_counts(patterns, histogram, 1e-7)
    matrix = (patterns[:, None, :] == np.arange(1, len(histogram))[None, :, None]).sum(
        axis=0
    )
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeat_counts)
    assert (
        (repeat_counts >= 0).all()
        and (neg_gradient < 1e-5).all()
        and (abs(neg_gradient[repeat_counts > 0]) < 1e-5).all()
    )


@settings(max_examples=100)
@given(HISTOGRAMS)
def test_packing_plan_has_one_slot_per_piece(histogram):
    capacity = len(histogram) - 1
    lengths = np.repeat(np.arange(len(histogram)), histogram).tolist()
    slot_counts = Counter()
    for layout, num_sequences in plan_packing(histogram):
        assert sum(length * count for length, count in layout.items()) <= capacity
        slot_counts.update(
            {length: count * num_sequences for length, count in layout.items()}
        )
    assert slot_counts == Counter(lengths)
    assert sum(
        num_sequences for _, num_sequences in best_fit(histogram)
    ) == reference_best_fit(lengths, capacity)


def test_pattern_packing_finds_optimum_that_best_fit_misses():
    histogram = np.bincount([40, 30], [6e9, 12e9], 101).astype(np.int64)
    assert [
        sum(count for _, count in pack(histogram)) for pack in (plan_packing, best_fit)
    ] == [6 * 10**9, 7 * 10**9]
