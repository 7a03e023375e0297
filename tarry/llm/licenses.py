"""License detection by matching digests of normalized text, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, list markers, copyright lines
and some spelling variants are ignored. Any other change in wording is treated as a different license.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_csv,
    from_json,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    substring,
    transform,
    when,
)

from tarry.functions.columns import with_columns_computed_once
from tarry.llm.known_licenses import LONG_TEXT_DIGESTS, build_known_license_texts
from tarry.sources.folders import materialize

# Maps variant stems, written without spaces, to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Match a copyright notice (up to "all rights reserved" or the end of the line) or a list marker at the start of a
# line, after any comment characters.
_COPYRIGHT_PATTERN = r"(?:copyright[ \t]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4}).*?(?=all rights reserved|$)"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)](?=[ \t]+\p{L})"
_LINE_NOISE_PATTERN = (
    rf"(?md)^[ \t#*/;%<!>-]*+(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})"
)

# Measured after normalization. A license text this long cannot be part of another sentence, so any text may follow it.
_LONG_LICENSE_CHARS = 200
# Prefix lengths for long license candidates: a line must match the short prefix, and the text from there the long one.
_LINE_OPENING, _OPENING = 12, 32
# Number of prefix hash slots. Tasks receive only the slots, which bounds the prefilter size for any catalog.
_PREFILTER_SLOTS = 1 << 16
_MAX_BROADCAST_BYTES = 16 << 20


def normalize_lines(text: Column) -> Column:
    """Lowercase each line, strip copyright notices and list markers, and keep only letters and digits."""
    cleaned = replace(
        regexp_replace(lower(text), _LINE_NOISE_PATTERN, ""), lit("&"), lit("and")
    )
    return regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", "")


def normalize_text(lines: Column) -> Column:
    """Remove line breaks and standardize spelling in all or part of the output of :func:`normalize_lines`."""
    text = replace(lines, lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Return ``license_id`` with the ``size``, ``opening`` and SHA-256 ``digest`` of each normalized ``text``."""
    normalized = with_columns_computed_once(
        licenses.select("license_id", "text"),
        unit=normalize_text(normalize_lines(col("text"))),
    )
    size = length("unit").alias("size")
    prefix = substring("unit", 1, _OPENING).alias("opening")
    return (
        normalized.select("license_id", size, prefix, sha2("unit", 256).alias("digest"))
        .dropna()
        .where("size > 0")
    )


def load_known_digests(spark: SparkSession) -> DataFrame:
    """Return the digests of the built-in licenses and notices, in the schema of :func:`compute_license_digests`."""
    one_row = spark.range(1, numPartitions=1)
    texts_json = json.dumps(
        [
            {"license_id": license_id, "text": text}
            for license_id, text in build_known_license_texts()
        ]
    )
    texts = one_row.select(
        inline(
            from_json(
                lit(texts_json), "array<struct<license_id: string, text: string>>"
            )
        )
    )
    digest_lines = one_row.select(
        explode(lit(LONG_TEXT_DIGESTS.strip().splitlines())).alias("row")
    )
    parsed_row = from_csv(
        "row",
        "license_id string, size int, opening string, digest string",
        {"sep": " "},
    )
    return compute_license_digests(texts).union(
        digest_lines.select(parsed_row.alias("row")).select("row.*")
    )


def _max_raw_length(size: int) -> int:
    """Return an upper bound on the input length needed to produce ``size`` normalized characters.

    This relies on no spelling variant being twice as long as its canonical form.
    """
    return 2 * (size + max(map(len, EQUIVALENT_SPELLINGS)))


def _prefix_hash_slot(text: Column, size: int) -> Column:
    return pmod(F.hash(substring(text, 1, size)), lit(_PREFILTER_SLOTS))


def _may_match_prefix(text: Column, size: int, slots: Sequence[int]) -> Column:
    """Return whether single-line ``text`` may start with the first ``size`` characters of a long license."""
    return _prefix_hash_slot(
        normalize_text(substring(text, 1, _max_raw_length(size))), size
    ).isin(slots)


def _build_lookup_keys(docs: DataFrame, long_licenses: DataFrame) -> DataFrame:
    """Build a join ``key`` for each document segment that may match a known license text.

    The full text, paragraphs and lines are keyed by digest. A line that may start a long license is also keyed by
    prefix, with ``onward`` holding enough normalized text from that line on to cover the longest license.
    """
    slot_aggs = (
        collect_set(_prefix_hash_slot(col("opening"), size))
        for size in (_LINE_OPENING, _OPENING)
    )
    max_size, line_slots, slots = long_licenses.agg(
        coalesce(F.max("size"), lit(0)), *slot_aggs
    ).first()

    def read_from_line(idx: Column, size: int) -> Column:
        return substring(
            array_join(F.slice("lines", idx + 1, _max_raw_length(size)), ""),
            1,
            _max_raw_length(size),
        )

    def index_if_candidate(line: Column, idx: Column) -> Column:
        line_may_match = _may_match_prefix(line, _LINE_OPENING, line_slots)
        return when(
            line_may_match
            & _may_match_prefix(read_from_line(idx, _OPENING), _OPENING, slots),
            idx,
        )

    texts = with_columns_computed_once(
        docs.select(col("doc_id").cast("long"), "text"),
        entire=normalize_lines(col("text")),
    )
    texts = with_columns_computed_once(
        texts, lines=array_remove(split("entire", "\n"), "")
    )
    # Explode to one row for the document and one per candidate start, so no row holds thousands of passages.
    texts = texts.withColumn(
        "start",
        explode(
            array_prepend(array_compact(transform("lines", index_if_candidate)), -1)
        ),
    )
    is_passage = col("start") >= 0
    parts = concat(array("entire"), split("entire", "\n\n"), "lines")
    parts = when(is_passage, array(read_from_line(col("start"), max_size))).otherwise(
        parts
    )
    segments = texts.select("doc_id", "start", posexplode(parts).alias("no", "unit"))

    segment = replace("unit", lit("\n"))
    segments = segments.where(
        length(segment).between(1, _max_raw_length(_LONG_LICENSE_CHARS))
        | _may_match_prefix(segment, _OPENING, slots)
    )
    return with_columns_computed_once(
        segments, text=normalize_text(col("unit"))
    ).select(
        "doc_id",
        (~is_passage & (col("no") == 0)).alias("is_entire"),
        when(is_passage, substring("text", 1, _OPENING))
        .otherwise(sha2("text", 256))
        .alias("key"),
        when(is_passage, col("text")).alias("onward"),
    )


def _broadcast_if_small(catalog: DataFrame) -> DataFrame:
    size_bytes = (
        catalog.agg(F.sum(octet_length(concat_ws(" ", *catalog.columns)))).first()[0]
        or 0
    )
    return broadcast(catalog) if size_bytes <= _MAX_BROADCAST_BYTES else catalog


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Return the sorted ``licenses`` detected per ``doc_id``, with ``is_license`` set if the full text is a license.

    A full-text match takes precedence. Otherwise, whole paragraphs and lines are matched, which detects notices.
    A complete license of 200 or more normalized characters also matches if its first 12 start a line, as in a source
    file or a list of bundled licenses. The optional ``licenses`` catalog needs ``license_id`` and ``text`` columns.
    Up to 16 MiB of digests are broadcast, so only matches and one row per document are shuffled; larger catalogs
    use a shuffle join.

    Null or blank texts match nothing. Rows with the same id, including null, are reported as one document. A license
    text listed under two identifiers returns both. Other columns are ignored.
    """
    digests = (
        load_known_digests(docs.sparkSession)
        if licenses is None
        else compute_license_digests(licenses)
    )
    catalog = materialize(digests.distinct())
    long_licenses = catalog.where(col("size") >= _LONG_LICENSE_CHARS)
    lookup = catalog.withColumn("key", col("digest")).union(
        long_licenses.withColumn("key", col("opening"))
    )
    digest_matches = col("onward").isNull() | (
        sha2(left("onward", "size"), 256) == col("digest")
    )
    matches = (
        _build_lookup_keys(docs, long_licenses)
        .join(_broadcast_if_small(lookup), "key")
        .where(digest_matches)
    )

    full_text_licenses = collect_set(when(col("is_entire"), col("license_id")))
    is_license = array_size(full_text_licenses) > 0
    license_ids = sort_array(
        when(is_license, full_text_licenses).otherwise(collect_set("license_id"))
    )
    matches_by_doc = matches.groupBy(col("doc_id").alias("found_id"))
    detected = matches_by_doc.agg(
        license_ids.alias("licenses"), is_license.alias("is_license")
    )
    doc_ids = docs.select(col("doc_id").cast("long")).distinct()
    joined = doc_ids.join(
        detected, col("doc_id").eqNullSafe(col("found_id")), "left"
    ).fillna({"is_license": False})
    return joined.select(
        "doc_id", coalesce("licenses", array()).alias("licenses"), "is_license"
    )
