"""Near-duplicate document detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012)."""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from tarry.functions.columns import make_struct, explode_structs
from tarry.llm.frames import row_key, materialize_to_storage
from tarry.llm.texts import rebatch_by_bytes, text_or_empty
from tarry.operators.components import connected_components
from tarry.sources.folders import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _with_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with its SimHash ``fingerprint``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            encoded_texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprint_bytes = b"".join(
                _compute_simhash(text, shingle_words) for text in encoded_texts
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(np.frombuffer(fingerprint_bytes, "<i8"))
            )

    return texts.mapInArrow(
        fingerprint_batches,
        texts.drop("text").withColumn("fingerprint", lit(None).cast("long")).schema,
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint``, stored as a long, for every row.

    Text is lowercased (ASCII only) and split on whitespace. A bit is 1 if it is set in the XXH64 hash of more than
    half the shingles, including duplicates. Text with fewer than ``shingle_words`` words forms a single shingle,
    and null or blank text has fingerprint zero.
    """
    return _with_fingerprints(
        docs.select(col("doc_id").cast("long"), text_or_empty()), shingle_words
    )


def _build_bit_mask(bits: Iterator[int]) -> int:
    """Build a signed 64-bit mask with the given bit positions set."""
    mask = sum(1 << bit for bit in bits)
    return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _hamming_ball_masks(bits: list[int], radius: int) -> Column:
    """Return an array column of all XOR masks that flip at most ``radius`` of the given ``bits``."""
    masks = [
        _build_bit_mask(flipped_bits)
        for distance in range(radius + 1)
        for flipped_bits in combinations(bits, distance)
    ]
    return from_json(lit(str(masks)), "array<long>")


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    segments: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Find pairs ``a`` > ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each bit segment is the key of one hash table. Two nearby fingerprints are within a smaller radius in at least one
    segment, so each fingerprint probes a small Hamming ball around its segments, joins to those buckets and verifies
    the full distance. Buckets with more than ``bucket_limit`` entries are never scanned: the probe instead enumerates
    flips of the other bits within the remaining distance and looks up the full fingerprints. This bounds the work per
    fingerprint regardless of skew, without missing any pairs. A pair may be returned once per segment.
    """
    if not 1 <= segments <= FINGERPRINT_BITS or max_distance < 0:
        raise ValueError(
            f"segments must be from 1 to {FINGERPRINT_BITS}, and max_distance not negative"
        )
    segment_bits = [
        list(
            range(
                FINGERPRINT_BITS * i // segments, FINGERPRINT_BITS * (i + 1) // segments
            )
        )
        for i in range(segments)
    ]
    segment_bits = segment_bits[: max_distance + 1]
    segment_masks = array(
        *(
            _hamming_ball_masks(bits, (max_distance - i) // segments)
            for i, bits in enumerate(segment_bits)
        )
    )
    remainder_masks = array(
        *(
            _hamming_ball_masks(
                sorted(set(range(FINGERPRINT_BITS)) - set(bits)), max_distance
            )
            for bits in segment_bits
        )
    )

    a = col("a")
    b = col("b")
    key = col("key")
    flip_mask = col("flip")
    segment_keys = (
        make_struct(segment=lit(i), key=b.bitwiseAND(_build_bit_mask(bits)))
        for i, bits in enumerate(segment_bits)
    )
    targets = fingerprints.select(col("fingerprint").alias("b"))
    hash_tables = targets.select("b", explode_structs(*segment_keys))
    bucket_columns = ["segment", "key"]
    skewed_buckets = materialize(
        hash_tables.groupBy(*bucket_columns)
        .count()
        .where(col("count") > bucket_limit)
        .select(*bucket_columns)
    )

    # Probe each pair of neighbouring buckets in one direction only, from the greater key.
    probes = hash_tables.select(
        b.alias("a"),
        *bucket_columns,
        explode(segment_masks[col("segment")]).alias("flip"),
    )
    probes = probes.where(key.bitwiseXOR(flip_mask) <= key).withColumn(
        "key", key.bitwiseXOR(flip_mask)
    )
    is_match = (bit_count(a.bitwiseXOR(b)) <= max_distance) & (
        (flip_mask != 0) | (a > b)
    )

    bucket_matches = probes.join(
        hash_tables.join(skewed_buckets, bucket_columns, "left_anti"), bucket_columns
    ).where(is_match)
    candidates = probes.join(skewed_buckets, bucket_columns, "left_semi").withColumn(
        "rest", explode(remainder_masks[col("segment")])
    )
    candidates = candidates.withColumn(
        "b", a.bitwiseXOR(flip_mask).bitwiseXOR(col("rest"))
    ).where(is_match)
    pairs = bucket_matches.select(a, b).union(
        candidates.join(targets, "b", "left_semi").select(a, b)
    )
    return pairs.select(greatest(a, b).alias("a"), least(a, b).alias("b"))


def _with_components(fingerprints: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each ``fingerprint``; an isolated fingerprint is its own component."""
    components = connected_components(materialize(edges)).withColumnRenamed(
        "node", "fingerprint"
    )
    joined = fingerprints.join(components, "fingerprint", "left")
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are deduplicated before the search, so any number of exact duplicates costs one probe. Null and
    blank texts share fingerprint zero and form one group. Duplicate rows are all returned. Rows with a null id are
    matched normally but never supply the ``component_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = materialize_to_storage(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = materialize(
        _with_components(
            distinct_fingerprints,
            find_hamming_pairs(
                distinct_fingerprints, max_distance, segments, bucket_limit
            ),
        )
    )
    component_ids = materialize(
        components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return fingerprints.join(
        components.join(component_ids, "component"), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group defined by :func:`find_near_duplicate_groups`.

    The row with the smallest id is retained; a null id is chosen only if the group has no other. Ties are broken by
    content, so the result is deterministic. Rows that share an id are evaluated independently on their own text.
    """
    fingerprints = _with_fingerprints(
        docs.select(row_key().alias("row"), text_or_empty()), shingle_words
    )
    row_counts = fingerprints.groupBy("fingerprint", "row").count()
    distinct_fingerprints = materialize_to_storage(
        row_counts.groupBy("fingerprint").agg(
            F.min(struct("row", "count")).alias("first")
        )
    )
    groups = _with_components(
        distinct_fingerprints, find_hamming_pairs(distinct_fingerprints, max_distance)
    ).groupBy("component")
    representatives = materialize_to_storage(
        groups.agg(F.min("first").alias("first")).select("first.*")
    )

    # Only rows with exact duplicates need a second shuffle to deduplicate them.
    keyed_docs = docs.select(row_key().alias("row"), struct("*").alias("doc"))
    unique_docs = keyed_docs.join(
        representatives.where("count = 1"), "row", "left_semi"
    )
    duplicate_docs = keyed_docs.join(
        materialize(representatives.where("count > 1")), "row", "left_semi"
    )
    deduplicated = duplicate_docs.groupBy("row").agg(
        min_by("doc", to_json("doc")).alias("doc")
    )
    return unique_docs.union(deduplicated).select("doc.*")
