"""End-to-end tests for the corpus pipeline stages."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tarry.llm.frames import read_table, materialize_to_storage
from tarry.llm.jobs import TOKENIZER_FILE
from tarry.llm.packing import build_sequences
from tests.compare import run_duckdb_query, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Built from the words that identify toxic documents in the sample dataset.
TOXIC_TEXT = (
    "You stupid worthless idiot. What a pathetic moron and loser, disgusting trash."
)


def test_each_stage_removes_only_expected_documents(spark, sample_dir):
    rng = random.Random(1)
    footer = "Subscribe to our newsletter, page 1"
    long_text = generate_text(rng, 200).replace("\n", " ")
    [(benchmark_text,)] = run_duckdb_query(
        "SELECT text FROM benchmark ORDER BY item_id LIMIT 1", sample_dir
    )
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        20: f"{generate_text(rng, 3)}\n{footer}",
        21: f"{generate_text(rng, 3)}\n{footer.replace('1', '2')}",
        22: f"{generate_text(rng, 3)} {TOXIC_TEXT}",
        23: long_text,
        24: long_text.replace(". ", ".  "),
        25: f"{generate_text(rng, 30)} {benchmark_text} {generate_text(rng, 30)}",
    }
    null_id_rows = [(None, "no id"), (None, long_text)]
    records = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [*texts.items(), (23, long_text), *null_id_rows]
    ]
    docs_df, removed_ids = (
        with_conflicting_columns(frame(spark, records, DOCUMENTS_SCHEMA)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize_to_storage(stage(spark, docs_df, sample_dir))
        assert result_df.dtypes == docs_df.dtypes
        removed_ids[name] = [
            doc_id
            for (doc_id,) in rows(
                docs_df.select("doc_id").exceptAll(result_df.select("doc_id"))
            )
        ]
        docs_df = result_df
    assert list(removed_ids.values()) == [[22], [], [1, 2, 23, 24, None], [25]]
    assert rows(docs_df.where("doc_id IS NULL"), "text") == [("no id",)]
    body = texts[21].rpartition("\n")[0]
    assert rows(docs_df.where("doc_id = 21"), "text", "n_chars") == [(body, len(body))]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert rows(packed_df.where("piece = 0"), "doc_id") == rows(docs_df, "doc_id")


def test_pipeline_retains_and_packs_most_documents(spark, sample_dir):
    packed_df = corpus_pipeline.run(spark, sample_dir)
    retention_rate = (
        packed_df.where("piece = 0").count()
        / read_table(spark, sample_dir, "documents").count()
    )
    assert 0.7 < retention_rate < 0.95


def test_packed_output_decodes_to_cleaned_texts(spark, sample_dir, tmp_path):
    for name in ("labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(Path(tmp_path, f"{name}.parquet"))
        )
    bodies = [generate_text(random.Random(i), 1 + 40 * i) for i in range(6)]
    records = [
        (i, body if i == 0 else f"{body}\n{bodies[0]}") for i, body in enumerate(bodies)
    ]
    frame(spark, records).write.parquet(str(Path(tmp_path, "documents.parquet")))

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    token_ids_by_doc = defaultdict(list)
    for doc_id, _, token_bytes in rows(packed_df, "doc_id", "piece", "ids"):
        token_ids_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    assert [
        tokenizer.decode(token_ids[:-1]) for token_ids in token_ids_by_doc.values()
    ] == bodies
    sequence_lengths = [
        len(sequence) // 4 for (sequence,) in rows(build_sequences(packed_df), "ids")
    ]
    assert max(sequence_lengths) == 1024 and sum(sequence_lengths) == sum(
        map(len, token_ids_by_doc.values())
    )


def test_empty_input_produces_no_sequences(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(Path(tmp_path, f"{name}.parquet"))
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
