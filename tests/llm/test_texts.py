"""Tests that tokenization on Arrow buffers matches plain Python."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tarry.llm.texts import Texts, rebatch_by_bytes


@settings(max_examples=200)
@given(st.lists(st.text(alphabet="ab\x00é😀 \t\n\x1c", max_size=40), max_size=6))
def test_words_and_hashes_match_python_split(texts):
    actual = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [word for text in texts for word in text.encode().split()]
    assert actual.texts.slices(actual.starts, actual.ends).to_pylist() == expected
    assert actual.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len(set(expected))
        == len(set(actual.hashes()))
        == len(set(zip(expected, actual.hashes())))
    )


def test_terms_are_lowercased_and_stripped_of_punctuation():
    terms = Texts.of(pa.array(["“Héllo”, WORLD—42¿x", "y…"])).terms()
    assert terms.texts.slices(terms.starts, terms.ends).to_pylist() == [
        "héllo".encode(),
        b"world",
        b"42",
        b"x",
        b"y",
    ]


def test_rebatching_does_not_split_rows():
    texts = ["a" * size for size in (3, 0, 50, 4, 4, 4, 0)]
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes([pa.record_batch({"text": texts})], 8)
    ]
    assert len(batches) > 1 and sum(batches, []) == texts
