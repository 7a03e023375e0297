"""Tokenize documents and split their token ids into pieces that fit the maximum sequence length."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tarry.llm.arrays import (
    flatten,
    to_list_array,
    sizes_to_offsets,
    expand_group_indices,
)
from tarry.llm.texts import Texts, rebatch_by_bytes, text_or_empty

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_ENCODE_BYTES = 8 << 20
_MEMORY_BYTES = 32 << 20
_WORDS_PER_STRING = 256
_STRINGS_PER_BATCH = 128


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _splits_at_spaces(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, where the space before a word always starts a new token."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so does not change the output."""

    def __init__(self, tokenizer_json: str, use_word_cache: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.encode = self._encode_by_word if use_word_cache else self._encode_whole
        self._forget()

        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
        self._starts_word = np.ones(256, dtype=bool)
        self._starts_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(content[0] for content in added_tokens.values()),
            ]
        ] = False

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _STRINGS_PER_BATCH):
            strings = texts.slice(start, _STRINGS_PER_BATCH).to_pylist()
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            counts += map(len, encoded)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Return a mask over all byte offsets, including the end, marking spaces before a word in the same text."""
        word_follows = np.append(self._starts_word[texts.data], [False, False])
        word_follows[texts.offsets] = False
        return np.append(texts.data == ord(" "), False) & word_follows[1:]

    def _encode_by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(column)
        is_boundary = self._cuts(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            self._forget()
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known, _to_string_array(texts.data, boundaries)]
        ).dictionary_encode()
        self._known = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(self._known[num_cached:])]
        )

        ids, tokens_per_word = flatten(
            self._known_ids.take(dict_encoded.indices[num_cached:])
        )
        return ids, np.diff(
            sizes_to_offsets(tokens_per_word)[
                np.searchsorted(boundaries, texts.offsets)
            ]
        )

    def _encode_words(self, column: pa.Array) -> pa.ListArray:
        """Encode words joined at safe boundaries to avoid slow per-word calls, then split the ids by byte length."""
        words = Texts.of(column)
        is_string_start = ~self._cuts(words)[words.offsets]
        is_string_start[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(
            _to_string_array(words.data, words.offsets[is_string_start])
        )
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), words.offsets)
            ),
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into the fewest pieces of at most ``max_tokens``.

    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (packed as little-endian uint32). Only a document's first piece can be shorter than ``max_tokens``.
    ``tokenizer_path`` is a Hugging Face ``tokenizers`` file on the submitting machine. As in that library, a
    special token that appears literally in the text is encoded as that token.

    Null text is treated as empty and produces only ``eos_id``. Rows with a null or duplicate id are tokenized
    normally. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_word_cache = _splits_at_spaces(json.loads(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_bytes(batches, _ENCODE_BYTES):
            encoder = encoder or _CachingEncoder(tokenizer_json, use_word_cache)
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4")
            counts = counts + 1
            piece_counts = -(-counts // max_tokens)
            doc_idx, piece_idx = expand_group_indices(piece_counts)
            end = counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
            length = np.minimum(end, max_tokens)
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(4 * length).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
