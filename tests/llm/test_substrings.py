"""Tests for substring deduplication against a brute-force sliding window reference."""

import random

import pytest

from tarry.llm import jobs, jobs_sql
from tarry.llm.substrings import dedupe_substrings
from tests.compare import assert_matches_sql, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, with_conflicting_columns, words


def reference_deduplicate_substrings(records, window):
    seen = set()
    for doc_id, text in sorted(records):
        tokens, removed_indices = (text or "").encode().split(), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, [
            token for i, token in enumerate(tokens) if i not in removed_indices
        ], len(tokens), len(removed_indices)


def test_job_matches_reference_sql(spark, sample_dir):
    assert (
        assert_matches_sql(
            jobs.substring_removals(spark, sample_dir),
            jobs_sql.SUBSTRING_REMOVALS_SQL,
            sample_dir,
        )
        > 0
    )


@pytest.mark.parametrize(
    "window, minimiser, bucket_bytes",
    [(20, 4, 10**7), (6, 2, 500), (5, 1, 2_000), (1, 4, 10**4)],
)
def test_matches_reference_regardless_of_bucket_count_or_skew(
    spark, window, minimiser, bucket_bytes
):
    rng = random.Random(window)
    passages = [words(rng, size) for size in (window - 1, window, window + 1, 60)] + [
        ["echo"] * 45,
        ["to", "fro"] * 20,
    ]
    bodies = [
        sum(
            (words(rng, rng.randint(0, 9)) + rng.choice(passages) for _ in range(3)), []
        )
        for _ in range(150)
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in body)
        for body in bodies
    ]
    records = list(
        zip(
            rng.sample(range(-500, 500), 400),
            [*texts, *EDGE_CASE_TEXTS, *[texts[0]] * 80],
        )
    )
    deduped_rows = rows(
        dedupe_substrings(frame(spark, records), window, minimiser, bucket_bytes).drop(
            "removed"
        )
    )
    actual = [
        (doc_id, text.encode().split(), *counts)
        for doc_id, text, *counts in deduped_rows
    ]
    assert actual == list(reference_deduplicate_substrings(records, window))


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    records = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na  b\tc y\nz"),
        (3, "A b c"),
        (None, "a b c"),
        (4, None),
    ]
    assert rows(
        dedupe_substrings(with_conflicting_columns(frame(spark, records)), 3)
    ) == [
        (1, "a b c", 3, 0, []),
        (1, "a b c", 3, 0, []),
        (2, "x\n\ny\nz", 6, 3, [{"start": 1, "size": 3}]),
        (3, "A b c", 3, 0, []),
        (4, "", 0, 0, []),
        (None, "a b c", 3, 0, []),
    ]


@pytest.mark.parametrize("records", [[], [(1, None)], [(1, "too short")]])
def test_removes_nothing_when_input_has_no_full_window(spark, records):
    assert rows(dedupe_substrings(frame(spark, records)), "n_removed") == [(0,)] * len(
        records
    )
