"""Exact and fuzzy line deduplication with a deletion-neighbourhood join, using only built-in Spark functions.

The neighbourhood follows FastSS (Bocek, Hunt and Stiller, 2007), which records the position of each deletion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    endswith,
    explode,
    floor,
    get,
    least,
    length,
    levenshtein,
    lit,
    log2,
    md5,
    overlay,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    sqrt,
    startswith,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from tarry.functions.columns import make_struct, with_columns_computed_once
from tarry.llm.frames import WHITESPACE_CHARS, materialize_to_storage, nest_as_struct
from tarry.sources.folders import materialize

# Lines never contain a newline, so it is safe to use as the deletion marker.
_GAP_CHAR = "\n"
_LINE_KEY = ["doc_id", "line_no"]


def _is_blank(line: Column) -> Column:
    return ~line.rlike(f"[^{WHITESPACE_CHARS}]")


def _explode_nonblank_lines(docs: DataFrame) -> DataFrame:
    numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), numbered_lines
    )
    return lines.where(~_is_blank(col("line")))


def _filter_shared_contexts(df: DataFrame) -> DataFrame:
    """Return the rows whose ``context`` occurs more than once."""
    shared_contexts = df.groupBy("context").count().where("count > 1").select("context")
    return df.join(materialize_to_storage(shared_contexts), "context", "left_semi")


def _extract_segment(
    context: Column,
    text: Column,
    extra_chars: Column,
    index: Column,
    num_segments: Column,
) -> tuple[Column, Column]:
    """Return a hash of the context around segment ``index`` of ``text``, and the segment itself.

    When ``extra_chars`` is 1, boundaries are computed as if the text were one character shorter, and the selected
    segment includes the extra character.
    """
    base_length = (length(text) - extra_chars).cast("long")
    start, end = (
        floor(base_length * boundary / num_segments).cast("int")
        for boundary in (index, index + 1)
    )
    context_hash = xxhash64(
        context,
        base_length,
        index,
        F.left(text, start),
        substr(text, end + extra_chars + 1),
    )
    return context_hash, substr(text, start + 1, end - start + extra_chars)


def _extract_half(line: Column, split_id: Column) -> tuple[Column, Column]:
    """Apply :func:`_extract_segment` for one of four splits: either half, with or without an extra character."""
    return _extract_segment(lit(0), line, split_id % 2, shiftright(split_id, 1), lit(2))


def _find_edit_candidates(
    first_occurrences: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lines that may be one edit from another line, and the short segments that may contain the edit.

    Two such lines are identical outside the edited segment. A variant can therefore only match another if its
    deletion falls in a half, and then a segment of that half, whose context is shared with another line.
    """
    halves = _filter_shared_contexts(
        first_occurrences.select(
            *_LINE_KEY, posexplode("halves").alias("way", "context")
        )
    )
    splits_by_line = materialize_to_storage(
        halves.groupBy(*_LINE_KEY).agg(collect_set("way").alias("ways"))
    )
    # The candidate set grows with the corpus, so force a sort-merge join rather than a broadcast.
    candidates = materialize_to_storage(
        lines.join(splits_by_line.hint("merge"), _LINE_KEY).dropDuplicates(
            [*_LINE_KEY, "line"]
        )
    )

    split_id = col("way")
    context, segment = _extract_half(col("line"), split_id)
    candidate_halves = candidates.withColumn("way", explode("ways"))
    candidate_halves = candidate_halves.select(
        *_LINE_KEY,
        context.alias("context"),
        segment.alias("part"),
        (split_id % 2).alias("spare"),
    )
    candidate_halves = candidate_halves.withColumn(
        "pieces", floor(sqrt(length("part") - col("spare"))) + 1
    )
    segments = candidate_halves.withColumn(
        "no", explode(sequence(lit(0), col("pieces") - 1))
    )
    context, segment = _extract_segment(
        *map(col, ("context", "part", "spare", "no", "pieces"))
    )
    return candidates, _filter_shared_contexts(
        materialize_to_storage(
            segments.select(*_LINE_KEY, context.alias("context"), segment.alias("part"))
        )
    )


def _variant_keys(segments: DataFrame, max_edits: int) -> DataFrame:
    """Generate a hashed join key for each segment variant with ``max_edits`` gap markers inserted or substituted."""
    step = col("step")
    for _ in range(max_edits):
        segments = segments.withColumn(
            "step", explode(sequence(lit(0), 2 * length("part")))
        )
        segments = segments.withColumn(
            "part", overlay("part", lit(_GAP_CHAR), shiftright(step, 1) + 1, step % 2)
        )
    return segments.select(
        struct(*_LINE_KEY).alias("place"), xxhash64("context", "part").alias("key")
    )


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the edit distance is at most ``max_edits``.

    Spark's ``levenshtein`` takes quadratic time even with a threshold, so matching leading or trailing halves are
    repeatedly stripped first.
    """

    def strip_common_half(pair: Column, _: Column) -> Column:
        a, b = pair["a"], pair["b"]
        half_length = shiftright(least(length(a), length(b)), 1)
        suffixes = make_struct(
            a=substr(a, half_length + 1), b=substr(b, half_length + 1)
        )
        prefixes = make_struct(
            a=F.left(a, length(a) - half_length), b=F.left(b, length(b) - half_length)
        )
        stripped = when(startswith(a, F.left(b, half_length)), suffixes).when(
            endswith(a, F.right(b, half_length)), prefixes
        )
        return stripped.otherwise(pair)

    iterations = sequence(lit(0), floor(log2(length(left))))
    distance = aggregate(
        iterations,
        make_struct(a=left, b=right),
        strip_common_half,
        lambda pair: levenshtein(pair["a"], pair["b"], max_edits),
    )
    return distance >= 0


def _find_near_duplicate_lines(
    candidates: DataFrame, segments: DataFrame, max_edits: int
) -> DataFrame:
    """Return the line keys of the ``candidates`` that are within ``max_edits`` of an earlier candidate.

    Lines that share a variant are all within ``max_edits`` of each other, so each is paired only with the earliest.
    """
    variants = _variant_keys(materialize_to_storage(segments), max_edits)
    earliest = variants.groupBy("key").agg(
        F.min("place").alias("earlier"), count("*").alias("lines")
    )
    pairs = variants.join(
        materialize_to_storage(earliest.where("lines > 1").drop("lines")), "key"
    ).where("earlier < place")
    texts = candidates.select(struct(*_LINE_KEY).alias("place"), "line")
    distinct_pairs = (
        pairs.select("place", "earlier")
        .distinct()
        .join(texts.toDF("earlier", "earlier_line"), "earlier")
    )
    verified_pairs = distinct_pairs.join(texts, "place").where(
        _is_within_edit_distance(col("line"), col("earlier_line"), max_edits)
    )
    return materialize_to_storage(verified_pairs.select("place.*"))


def _get_retained_line_keys(
    docs: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return the keys of the lines that are not exact or near duplicates of an earlier line."""
    if max_edits < 0 or min_fuzzy_chars < 1:
        raise ValueError(
            "max_edits must not be negative, and min_fuzzy_chars must be positive"
        )
    lines = _explode_nonblank_lines(docs)
    line = col("line")
    is_fuzzy_eligible = length(line) >= min_fuzzy_chars
    half_hashes = when(
        is_fuzzy_eligible & lit(max_edits == 1),
        array(*(_extract_half(line, lit(split_id))[0] for split_id in range(4))),
    )

    # Exact duplicates are combined map-side, and digests are shuffled instead of the line text.
    digests = lines.select(
        *_LINE_KEY, unhex(md5(line)).alias("digest"), half_hashes.alias("halves")
    )
    first_occurrences = materialize_to_storage(
        digests.groupBy("digest")
        .agg(F.min(struct(*_LINE_KEY, "halves")).alias("first"))
        .select("first.*")
    )
    retained_keys = first_occurrences.select(*_LINE_KEY)
    if max_edits == 0:
        return retained_keys
    if max_edits == 1:
        candidates, segments = _find_edit_candidates(
            first_occurrences, lines.where(is_fuzzy_eligible)
        )
    else:
        candidates = materialize_to_storage(
            lines.where(is_fuzzy_eligible)
            .join(retained_keys, _LINE_KEY, "left_semi")
            .distinct()
        )
        segments = candidates.select(
            *_LINE_KEY, lit(0).alias("context"), line.alias("part")
        )
    return retained_keys.join(
        _find_near_duplicate_lines(candidates, segments, max_edits),
        _LINE_KEY,
        "left_anti",
    )


def _rebuild_documents(docs: DataFrame, retained_keys: DataFrame) -> DataFrame:
    """Rebuild each row as a ``doc`` struct with only its blank and retained lines, and add line counts."""
    retained_by_doc = materialize(
        retained_keys.groupBy("doc_id").agg(collect_list("line_no").alias("kept"))
    )
    df = (
        nest_as_struct(docs)
        .join(retained_by_doc, "doc_id", "left")
        .withColumn("lines", split("doc.text", "\n"))
    )
    exempt_line_nos = transform(
        "lines",
        lambda line, line_no: when(_is_blank(line) | col("doc_id").isNull(), line_no),
    )
    retained_line_nos = sort_array(
        array_union(array_compact(exempt_line_nos), coalesce("kept", array()))
    )
    df = with_columns_computed_once(
        df,
        left=array_compact(
            transform(retained_line_nos, lambda line_no: get("lines", line_no))
        ),
    )
    num_lines, num_retained = (
        coalesce(array_size(name), lit(0)).cast("long") for name in ("lines", "left")
    )
    doc = col("doc").withField("text", array_join("left", "\n"))
    return df.select(
        "doc_id",
        num_lines.alias("n_lines"),
        (num_lines - num_retained).alias("n_removed"),
        doc.alias("doc"),
    )


def dedupe_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 10
) -> DataFrame:
    """Remove the lines that are within ``max_edits`` character edits of an earlier line.

    Returns ``doc_id``, ``n_lines``, ``n_removed`` and the remaining ``text`` for each row. Lines are ordered by
    ``doc_id``, then line number, and compared against all earlier input lines, including those that are removed.
    Lines shorter than ``min_fuzzy_chars`` only match exact duplicates, and blank lines are always retained.
    A single edit is cheap at any line length. More edits require all variants of each full line, about
    ``(2 * length) ** max_edits`` per line, which is only practical for short lines.

    Null text stays null and has zero lines. Rows with a null id are excluded from matching and returned unchanged.
    Rows that share an id are treated as one document and retain the same line numbers. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    deduplicated = _rebuild_documents(
        texts, _get_retained_line_keys(texts, max_edits, min_fuzzy_chars)
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "doc.text")


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 10
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedupe_lines`, preserving all rows and columns of ``docs``."""
    return _rebuild_documents(
        docs, _get_retained_line_keys(docs, max_edits, min_fuzzy_chars)
    ).select("doc.*")
