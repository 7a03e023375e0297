"""Tests for toxicity classification on held-out labels and toxic sentence detection."""

import random
from zlib import crc32

import pytest

from tarry.llm import jobs
from tarry.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.compare import run_duckdb_query, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

# A synthetic insult.
TOXIC_TEXT = "Ne grobnak te snarfle mi"
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 5)} {TOXIC_TEXT + '.' if i % 5 == 0 else ''} {generate_text(rng, 1 + i % 9)}"
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0) ^ int(i % 49 == 1)) for i in range(300)]
    labels += [(0, 1), (1, None), (None, 1), (999, 0)]
    return with_conflicting_columns(
        frame(spark, [*enumerate(texts), (0, texts[0]), (2, None)])
    ), frame(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(*corpus)


def test_f1_score_on_held_out_documents(spark, sample_dir):
    labels = dict(run_duckdb_query("SELECT doc_id, toxic FROM labels", sample_dir))
    scored_rows = rows(
        jobs.toxicity_scores(spark, sample_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert (
        len(scored_rows)
        == run_duckdb_query("SELECT count(*) FROM documents", sample_dir)[0][0]
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert (
            held_out == (crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    outcomes = [
        (labels[doc_id], pred)
        for doc_id, held_out, _, pred in scored_rows
        if held_out and doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((1, 0)) + outcomes.count((0, 1)))
        >= 0.85
    )


def test_locates_toxic_sentence_using_only_document_labels(spark, model):
    rng = random.Random(2)
    text = f"😀 {generate_text(rng, 4)} Such grobnaks, zü snarfles! {generate_text(rng, 4)}"
    [(predicted, toxic_spans)] = rows(
        score_toxicity(frame(spark, [(1, text)]), model), "predicted", "offences"
    )
    assert predicted == 1
    assert [text[span["start"] : span["end"]] for span in toxic_spans] == [
        "Such grobnaks, zü snarfles"
    ]


def test_keeps_clean_texts_of_any_length_without_shuffle(spark, model, capsys):
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(3), 5_000)]),
        (None, "Ba ko."),
        (3, "x"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [*clean_rows, (50, TOXIC_TEXT), (50, TOXIC_TEXT)])
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and rows(
        filtered_df, "doc_id", "text"
    ) == rows(frame(spark, clean_rows))
    assert "Exchange" not in get_physical_plan(filtered_df, capsys)
    assert (
        rows(score_toxicity(docs_df, model).where("doc_id < 3"), "score", "offences")
        == [(0.0, [])] * 3
    )


def test_training_sample_is_independent_of_partitioning(corpus):
    docs_df, labels_df = corpus
    model_a, model_b = (
        train_toxicity_model(docs_df.repartition(n), labels_df, "toxic", 200, 60_000)
        for n in (1, 3)
    )
    assert len(model_a.keys) and model_a.weights.tolist() == model_b.weights.tolist()


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_predicts_non_toxic_with_insufficient_labels(spark, labels):
    docs_df = frame(spark, [(1, TOXIC_TEXT), (2, "A. B. C.")])
    model = train_toxicity_model(docs_df, frame(spark, labels, LABELS_SCHEMA))
    assert rows(score_toxicity(docs_df, model), "predicted") == [(0,), (0,)]
    assert rows(score_toxicity(frame(spark, []), model)) == []
