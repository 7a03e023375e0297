"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random

import pytest

from tarry.llm import jobs
from tarry.llm.lines import dedupe_lines, drop_duplicate_lines
from tests.compare import run_duckdb_query, rows
from tests.llm.corpora import frame, get_physical_plan, with_conflicting_columns, words


def is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    mismatch = next((pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), None)
    return mismatch is None or any(
        is_within_edit_distance(a[mismatch + i :], b[mismatch + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def reference_deduplicate_lines(records, max_edits, min_fuzzy_length):
    seen_by_length = {}
    for doc_id, text in sorted(records):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            lengths = (
                range(
                    max(len(line) - max_edits, min_fuzzy_length),
                    len(line) + max_edits + 1,
                )
                if len(line) >= min_fuzzy_length
                else []
            )
            is_near_duplicate = any(
                is_within_edit_distance(line, other, max_edits)
                for length in lengths
                for other in seen_by_length.get(length, ())
            )
            if not line.encode().strip() or not (
                is_near_duplicate or line in seen_by_length.get(len(line), ())
            ):
                retained_lines.append(line)
            if line.encode().strip():
                seen_by_length.setdefault(len(line), set()).add(line)
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def apply_random_edits(rng, line):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def test_job_matches_brute_force_without_python_udfs(spark, sample_dir, capsys):
    result_df = jobs.deduped_lines(spark, sample_dir)
    assert rows(result_df) == list(
        reference_deduplicate_lines(
            run_duckdb_query("SELECT doc_id, text FROM documents", sample_dir), 1, 10
        )
    )
    assert "Python" not in get_physical_plan(result_df, capsys)


@pytest.mark.parametrize("edits, shortest", [(0, 10), (1, 1), (1, 10), (2, 6)])
def test_detects_near_duplicates_with_edits_at_any_position(spark, edits, shortest):
    rng = random.Random(edits + shortest)
    base_lines = [
        "",
        " ",
        "ab",
        "aaaaaaaaaa",
        "abababababab",
        *(" ".join(words(rng, size)) for size in (2, 3, 5, 9)),
    ]
    records = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines)) for _ in range(8)
            ),
        )
        for doc_id in range(-20, 80)
    ]
    rng.shuffle(records)
    assert rows(dedupe_lines(frame(spark, records), edits, shortest)) == list(
        reference_deduplicate_lines(records, edits, shortest)
    )


def test_preserves_columns_for_edge_case_rows_and_very_long_lines(spark):
    long_line = " ".join(words(random.Random(1), 40_000))
    records = [
        (1, long_line),
        (2, long_line[:777] + long_line[778:]),
        (3, "same\nsame"),
        (3, "same\nsame"),
        (None, "same"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [*records, (5, ""), (6, "\nsame\n\nnew")])
    )
    result_df = drop_duplicate_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [
        (1, long_line),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (5, ""),
        (6, "\n\nnew"),
        (4, None),
        (None, "same"),
    ]
    assert rows(result_df, "doc_id", "text", "lines") == [
        (*row, "mine") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(dedupe_lines(frame(spark, []))) == []
