"""Vectorized word splitting and hashing on the raw bytes of an Arrow column."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tarry.llm.arrays import mix64, find_runs, expand_group_indices

CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` as valid UTF-8, aliased to ``text``, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text`` to bound a task's working memory."""
    for batch in batches:
        for start, count in zip(
            *find_runs(_get_string_offsets(batch["text"])[:-1] // target_bytes)
        ):
            yield batch.slice(start, count)


def _get_string_offsets(column: pa.Array) -> np.ndarray:
    binary = column.cast(pa.large_binary())
    return np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from ``low`` to ``high``."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one UTF-8 buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        binary = column.cast(pa.large_binary())
        offsets = _get_string_offsets(binary)
        data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def words(self) -> "Words":
        """Split the texts on whitespace, without normalization."""
        return self._stretches(
            ~(between(self.data, "\t", "\r") | (self.data == ord(" ")))
        )

    def terms(self) -> "Words":
        """Split the texts into alphanumeric terms, lowercasing A-Z.

        Non-ASCII characters are treated as letters, except for Latin-1 symbols and General Punctuation.
        """
        data = self.data | (between(self.data, "A", "Z").view(np.uint8) << 5)
        is_word_byte = (
            between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        )
        latin1_symbols = np.flatnonzero(data == 0xC2)
        punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
        is_word_byte[
            np.concatenate(
                (
                    latin1_symbols,
                    latin1_symbols + 1,
                    punctuation,
                    punctuation + 1,
                    punctuation + 2,
                )
            )
        ] = False
        return Texts(data, self.offsets)._stretches(is_word_byte)

    def _stretches(self, is_word_byte: np.ndarray) -> "Words":
        continues_word = np.zeros(len(is_word_byte) + 1, dtype=bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Copy the given byte ranges, which may overlap, into a binary array."""
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.large_binary(),
        )


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in ``texts``; text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def _eight_bytes_at(self) -> np.ndarray:
        """Return the eight bytes starting at each byte offset as a little-endian uint64."""
        padded = np.concatenate((self.texts.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def prefixes(self, num_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and ``num_bytes``-byte prefix (up to 8, as a uint64) of each long enough word."""
        word_idx = np.flatnonzero(self.ends - self.starts >= num_bytes)
        return (
            word_idx,
            self._eight_bytes_at()[self.starts[word_idx]] & _LOW_BYTE_MASKS[num_bytes],
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        blocks = self._eight_bytes_at()
        lengths = self.ends - self.starts
        hashes = (
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * _GOLDEN_RATIO

        long_words = np.flatnonzero(lengths > 8)
        group_idx, block_idx = expand_group_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[group_idx]
        byte_offset = 8 * (block_idx + 1)
        tail_blocks = (
            blocks[self.starts[word_idx] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offset, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_blocks + byte_offset.view(np.uint64) * _GOLDEN_RATIO),
        )
        return mix64(hashes)

    def phrases(self, first_word: np.ndarray, num_words: np.ndarray | int) -> pa.Array:
        """Return the bytes of each span of ``num_words`` words starting at ``first_word``."""
        return self.texts.slices(
            self.starts[first_word], self.ends[first_word + num_words - 1]
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every word n-gram contained in a single text."""
        text_idx, position = expand_group_indices(np.maximum(self.counts - n + 1, 0))
        return text_idx, self.offsets[text_idx] + position


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the word n-gram starting at each position, including n-grams that cross text boundaries."""
    count = max(len(word_hashes) - n + 1, 0)
    combined = word_hashes[:count].copy()
    for shift in range(1, n):
        combined *= _GOLDEN_RATIO
        combined += word_hashes[shift : shift + count]
    return mix64(combined)
