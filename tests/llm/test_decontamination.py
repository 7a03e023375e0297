"""Tests for block-max WAND against exhaustive scoring, and for detecting injected leaks. Benchmark items are synthetic."""

import math
import random

import numpy as np
import pytest

from tarry.llm import jobs
from tarry.llm.bm25 import InvertedIndex, build_bm25_postings
from tarry.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_benchmark_items,
)
from tests.compare import assert_same_rows, run_duckdb_query, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, with_conflicting_columns, words

ITEMS_SCHEMA = "item_id long, question string, answer string"
QUESTION = "Which river runs through the town of Ombrelle in spring?"
ANSWER = "Vesk"


@pytest.mark.parametrize("block_size", [1, 3, 16, 1_000])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.9])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    term_probs = 0.9 / np.arange(1, 81) ** 0.7
    weights = rng.random((200, 80)) ** 3 * (rng.random((200, 80)) < term_probs)
    weights /= np.maximum(weights.sum(axis=1, keepdims=True), 1e-9)
    queries = rng.random((150, 80)) < term_probs * 2 * rng.random((150, 1))
    item_idx, term_idx = np.nonzero(weights)
    index = InvertedIndex.build(
        term_idx,
        weights[item_idx, term_idx],
        np.bincount(item_idx, minlength=200),
        block_size,
    )

    query_idx, term_idx = np.nonzero(queries)
    positions, known_terms = index.known(term_idx)
    batches = index.search(
        np.tile(query_idx[positions], 2), np.tile(known_terms, 2), threshold
    )
    hits = [
        hit for batch in batches for hit in zip(*(column.tolist() for column in batch))
    ]
    scores = queries @ weights.T
    assert hits
    expected_pairs = np.argwhere(scores >= threshold).tolist()
    assert_same_rows(
        hits,
        [
            (query_idx, item_idx, float(scores[query_idx, item_idx]))
            for query_idx, item_idx in expected_pairs
        ],
    )


def test_weights_match_bm25_formula(spark):
    items_df = frame(
        spark, [("a", [1, 1, 2]), ("b", [2])], "item string, terms array<long>"
    )
    _, terms, weights = rows(build_bm25_postings(items_df, 2, 2.0))[0]
    rare = math.log(2) * 2 * 2.2 / (2 + 1.2 * 1.375)
    common = math.log(1.2) * 2.2 / (1 + 1.2 * 1.375)
    assert dict(zip(terms, weights)) == pytest.approx(
        {1: rare / (rare + common), 2: common / (rare + common)}
    )


def test_job_flags_all_exact_copies_and_requires_ngram_overlap(spark, sample_dir):
    items = {
        item_id: text.split()
        for item_id, text in run_duckdb_query("FROM benchmark", sample_dir)
    }
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in run_duckdb_query(
            "SELECT doc_id, text FROM documents", sample_dir
        )
    }
    flagged = rows(
        jobs.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated", "item_ids"
    )
    assert len(flagged) == len(texts) and any(
        contaminated for _, contaminated, _ in flagged
    )
    for doc_id, contaminated, item_ids in flagged:
        assert contaminated == bool(item_ids)
        assert {
            item_id
            for item_id, item in items.items()
            if " ".join(item) in texts[doc_id]
        } <= set(item_ids)
        for item in map(items.get, item_ids):
            assert any(
                " ".join(item[start : start + 7]) in texts[doc_id]
                for start in range(len(item) - 6)
            )


def test_detects_near_copies_at_every_offset_and_in_every_shard(spark):
    rng = random.Random(1)
    items = [words(rng, rng.randint(16, 30)) for _ in range(12)]
    records = []
    for offset in range(200):
        near_copy = [
            word.capitalize() + rng.choice(["", ",", "\n"])
            for word in items[offset % 12]
        ]
        near_copy[rng.randrange(len(near_copy))] = "typo"
        records.append(
            (
                offset,
                " ".join(words(rng, offset) + near_copy + words(rng, offset % 3 * 40)),
            )
        )
    records += enumerate(
        (" ".join(rng.sample(item, len(item)) + words(rng, 3_000)) for item in items),
        1_000,
    )
    benchmark_df = frame(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        "item_id long, text string",
    )
    leaks_df = find_leaks(
        frame(spark, records),
        split_benchmark_items(benchmark_df),
        ContaminationConfig(stride_words=32, index_terms=100),
    )
    assert rows(leaks_df, "doc_id", "item_id", "is_leak") == [
        (offset, offset % 12, True) for offset in range(200)
    ]


def test_leak_requires_question_and_answer_and_edge_cases_are_not_flagged(spark):
    items = [
        (1, QUESTION, ANSWER),
        (2, QUESTION, ANSWER),
        (3, None, None),
        (4, "two", "words"),
    ]
    items = with_conflicting_columns(
        frame(spark, [*items, (5, "a b c d e f", None)], ITEMS_SCHEMA)
    )
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{QUESTION} Nobody knows."),
        (21, ANSWER),
    ]
    contaminated = [
        *[(30, f"Quiz: {QUESTION.upper()} It is the {ANSWER}.")] * 2,
        (None, "A, b, c, d, e, f"),
    ]
    docs_df = with_conflicting_columns(frame(spark, clean + contaminated))
    flagged_df = flag_contaminated(docs_df, items).where("contaminated")
    assert rows(flagged_df, "doc_id", "item_ids") == [(30, [1]), (30, [1]), (None, [5])]
    assert rows(drop_contaminated(docs_df, items)) == rows(
        with_conflicting_columns(frame(spark, clean))
    )


def test_long_item_does_not_widen_match_window_of_short_item(spark):
    rng = random.Random(3)
    short_item = words(rng, 24)
    long_item = words(rng, 5_000)
    items = [
        (item_id, " ".join(item[:12]), " ".join(item[12:]))
        for item_id, item in enumerate([short_item, long_item])
    ]
    scattered = [
        word
        for start in range(0, 24, 4)
        for word in short_item[start : start + 4] + words(rng, 400)
    ]
    texts = [
        scattered,
        words(rng, 700) + short_item,
        words(rng, 15_000) + long_item + words(rng, 50),
    ]
    leaks_df = find_leaks(
        frame(spark, list(enumerate(map(" ".join, texts)))),
        frame(spark, items, ITEMS_SCHEMA),
    )
    assert rows(leaks_df, "doc_id", "item_id", "copied_words") == [
        (1, 0, 24),
        (2, 1, 5_000),
    ]


def test_keeps_clean_rows_that_share_id_with_contaminated_row(spark):
    clean = [(1, "Nothing to see."), (1, None), (None, "Nothing to see."), (None, None)]
    docs_df = frame(
        spark, [*clean, (1, f"{QUESTION} {ANSWER}"), (None, f"{QUESTION} {ANSWER}")]
    )
    assert_same_rows(
        rows(
            drop_contaminated(
                docs_df, frame(spark, [(1, QUESTION, ANSWER)], ITEMS_SCHEMA)
            )
        ),
        clean,
    )


def test_partial_copy_is_leak_at_thirteen_words_or_more(spark):
    rng = random.Random(2)
    item = words(rng, 40)
    fragments = [
        item[:13],
        item[:7] + item[-6:],
        item[:12],
        item[:5] + item[10:15] + item[-5:],
    ]
    docs_df = frame(
        spark,
        [
            (doc_id, f"Before {' '.join(fragment)} after")
            for doc_id, fragment in enumerate(fragments)
        ],
    )
    leaks_df = find_leaks(
        docs_df,
        frame(spark, [(1, " ".join(item[:25]), " ".join(item[25:]))], ITEMS_SCHEMA),
    )
    assert rows(leaks_df, "doc_id", "copied_words", "is_leak") == [
        (0, 13, True),
        (1, 13, True),
    ]


def test_splits_items_at_last_question_mark_or_midpoint(spark):
    benchmark_df = frame(
        spark,
        [(1, "Who? Why? So."), (2, "a b\nc"), (3, None)],
        "item_id long, text string",
    )
    assert rows(split_benchmark_items(benchmark_df)) == [
        (1, "Who? Why?", " So."),
        (2, "a b", "c"),
        (3, "", ""),
    ]


def test_empty_tables_have_no_leaks(spark):
    assert rows(
        flag_contaminated(frame(spark, [(1, QUESTION)]), frame(spark, [], ITEMS_SCHEMA))
    ) == [(1, False, [], 0.0)]
    assert (
        rows(
            flag_contaminated(
                frame(spark, []), frame(spark, [(1, QUESTION, ANSWER)], ITEMS_SCHEMA)
            )
        )
        == []
    )
