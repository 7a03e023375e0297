"""Tests for quality classifier accuracy on held-out labels and site-level score adjustments."""

import random

import pytest

from tarry.llm import jobs
from tarry.llm.quality import (
    BYTE_CLASSES,
    FEATURE_COUNT,
    QualityModel,
    score_quality,
    train_quality_model,
    url_host,
    url_section,
)
from tests.compare import run_duckdb_query, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, with_conflicting_columns

GOOD, BAD, UNCLEAR = "aaaa", "####", "aaa#"
# Uses only the symbol ratio feature: the three texts above get logits of 3, -3 and 0.
SYMBOL_PENALTY_MODEL = QualityModel(
    3.0, tuple(-6.0 * (i == len(BYTE_CLASSES) - 1) for i in range(FEATURE_COUNT))
)
SITES_SCHEMA = "doc_id long, text string, host string, path string"


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(run_duckdb_query("SELECT doc_id, quality FROM labels", sample_dir))
    scored_rows = rows(
        jobs.quality_scores(spark, sample_dir), "doc_id", "held_out", "keep"
    )
    outcomes = [
        (labels[doc_id], keep)
        for doc_id, held_out, keep in scored_rows
        if held_out and doc_id in labels
    ]
    assert (
        len(scored_rows)
        == run_duckdb_query("SELECT count(*) FROM documents", sample_dir)[0][0]
    )
    assert sum(label == keep for label, keep in outcomes) / len(outcomes) >= 0.9
    assert outcomes.count((0, False)) >= outcomes.count((0, True))


def test_site_priors_adjust_ambiguous_scores_in_proportion_to_evidence(spark):
    rng = random.Random(1)
    records = []
    for host in range(20):
        for path in range(5):
            good_ratio = (0.2, 0.8)[host % 2] + 0.08 * (path - 2)
            records += [
                (0, GOOD if rng.random() < good_ratio else BAD, f"h{host}", f"p{path}")
                for _ in range(80)
            ]
    test_sites = [
        ("h1", "p4"),
        ("h1", "p0"),
        ("h1", "new"),
        ("sparse", "p0"),
        ("new", "new"),
        ("h0", "new"),
    ]
    records += [
        (0, GOOD, "sparse", "p0"),
        *((doc_id, UNCLEAR, *site) for doc_id, site in enumerate(test_sites, 1)),
    ]
    records += [(7, BAD, "h1", "p2"), (8, GOOD, "h0", "p2")]
    scored_df = score_quality(
        frame(spark, records, SITES_SCHEMA), SYMBOL_PENALTY_MODEL, "host", "path"
    ).where("doc_id > 0")
    scores = [score for _, score in rows(scored_df, "doc_id", "score")]
    (
        best_path,
        worst_path,
        good_host,
        sparse_host,
        unknown_host,
        bad_host,
        bad_text,
        good_text,
    ) = scores
    assert best_path > good_host > worst_path > 0.5
    assert good_host > sparse_host > unknown_host > bad_host
    assert unknown_host == pytest.approx(0.5) and bad_text < 0.5 < good_text


def test_hosts_of_equal_quality_leave_scores_unchanged(spark):
    records = [
        (0, text, host, path)
        for host in "abc"
        for path in "xy"
        for text in (GOOD, GOOD, BAD)
    ]
    scored_df = score_quality(
        frame(spark, records, SITES_SCHEMA), SYMBOL_PENALTY_MODEL, "host", "path"
    )
    for text_score, score in rows(scored_df, "text_score", "score"):
        assert score == pytest.approx(text_score)


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/1?x=/y/",
        "http://m.example.org/top",
        "not a url",
        None,
    ]
    sites_df = frame(spark, list(enumerate(urls)), "no long, url string").select(
        "no", url_host("url"), url_section("url")
    )
    assert rows(sites_df) == [
        (0, "example.org", "en"),
        (1, "example.org", ""),
        (2, None, None),
        (3, None, None),
    ]


def test_scores_every_edge_case_row(spark):
    records = [(doc_id, text, None, "p") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    records += [(None, GOOD, "h", None), *[(20, BAD, "h", "p")] * 2]
    docs_df = with_conflicting_columns(frame(spark, records, SITES_SCHEMA))
    labels_df = frame(
        spark, [(0, 1), (3, 1), (4, None), (20, 0), (20, 0)], "doc_id long, quality int"
    )
    model = train_quality_model(docs_df, labels_df)
    scored_rows = rows(score_quality(docs_df, model, "host", "path"), "doc_id", "score")
    assert len(scored_rows) == len(records) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scored_rows[:3] == [(0, 0.0), (1, 0.0), (2, 0.0)]


@pytest.mark.parametrize("records", [[], [(1, GOOD, "h", "p")]])
def test_scores_are_neutral_without_labels(spark, records):
    docs_df = frame(spark, records, SITES_SCHEMA)
    model = train_quality_model(docs_df, frame(spark, [], "doc_id long, quality int"))
    assert rows(score_quality(docs_df, model, "host", "path"), "score") == [
        (0.5,)
    ] * len(records)
