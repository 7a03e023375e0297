"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tarry.llm import jobs
from tarry.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows, run_duckdb_query, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        )
        or "0",
        2,
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_duplicate_groups(records):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in records}
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 2
    ]
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_job_matches_brute_force(spark, sample_dir):
    expected = reference_duplicate_groups(
        run_duckdb_query("SELECT doc_id, text FROM documents", sample_dir)
    )
    assert rows(jobs.simhash_groups(spark, sample_dir)) == expected


def test_groups_near_duplicates_transitively(spark, tmp_path):
    rng = random.Random(1)
    tokens = generate_text(rng, 200).split()
    records = [
        (doc_id, " ".join(tokens[i : i + 1_000]))
        for i, doc_id in enumerate(rng.sample(range(999), 150))
    ]
    expected = reference_duplicate_groups(records)
    assert any(
        x[2] == y[2] and (int(x[1], 16) ^ int(y[1], 16)).bit_count() > 4
        for x, y in combinations(expected, 2)
    )
    frame(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(jobs.simhash_groups(spark, str(tmp_path))) == expected


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉCOLE Mixed\tCASE here", "la la la " * 30_000]
    expected = [
        (doc_id, signed(reference_simhash(text))) for doc_id, text in enumerate(texts)
    ]
    assert rows(compute_fingerprints(frame(spark, list(enumerate(texts))))) == expected


@pytest.mark.parametrize(
    "distance, segments, bucket_limit",
    [(2, 2, 256), (2, 2, 3), (3, 2, 20), (3, 4, 999), (1, 3, 0)],
)
def test_finds_all_hamming_pairs_in_normal_and_oversized_buckets(
    spark, distance, segments, bucket_limit
):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 2 + i % 2))
        for i in range(300)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    fingerprints_df = frame(
        spark,
        [(signed(fingerprint),) for fingerprint in fingerprints],
        "fingerprint long",
    )
    actual_pairs = set(
        rows(find_hamming_pairs(fingerprints_df, distance, segments, bucket_limit))
    )
    assert actual_pairs and actual_pairs == {
        tuple(sorted(map(signed, pair), reverse=True)) for pair in expected_pairs
    }


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = (generate_text(random.Random(seed), 20) for seed in (1, 2))
    records = [
        (5, text),
        (5, text),
        (9, text.replace(" ", "\t")),
        (None, text),
        (7, other_text),
        (3, None),
        (4, " "),
    ]
    docs_df = with_conflicting_columns(frame(spark, records))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id", "text", "fingerprint") == [
        (5, text, "mine"),
        (7, other_text, "mine"),
        (3, None, "mine"),
    ]
    groups = rows(find_near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [(3, 3), (4, 3), (5, 5), (5, 5), (7, 7), (9, 5), (None, 5)]


def test_empty_input_produces_no_groups(spark):
    assert rows(find_near_duplicate_groups(frame(spark, []))) == []


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(5)
    text_a, text_b, text_c, text_d = (" ".join(words(rng, 60)) for _ in range(4))
    expected = [
        (1, text_a, "a"),
        (1, text_b, "a"),
        (2, text_c, "a"),
        (None, text_d, "a"),
    ]
    duplicates = [
        (1, text_a, "b"),
        (2, f" {text_a}", "a"),
        (None, text_b, "a"),
        *[(None, text_d, "b")] * 50,
    ]
    docs_df = frame(
        spark, [*duplicates, *expected], "doc_id long, text string, source string"
    )
    assert_same_rows(rows(drop_near_duplicates(docs_df)), expected)
