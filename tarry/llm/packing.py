"""Pack document pieces into training sequences, using patterns fitted to their length histogram."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from tarry.llm.arrays import sizes_to_offsets
from tarry.llm.frames import materialize_to_storage
from tarry.llm.patterns import plan_packing
from tarry.operators.ids import assign_ids
from tarry.session import fallback_settings

# Longer sequences use multi-token length buckets, which bounds the size of the histogram, patterns and plan.
MAX_SIZES = 1024
_SLOT_COLUMNS = ["size", "each", "first_rank", "last_rank", "first_sequence"]
# Token ids rarely repeat in runs, so they only compress with a codec that uses entropy coding.
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def _build_slot_table(histogram: np.ndarray) -> pa.Table:
    """Build a lookup table that maps ranges of piece ranks to consecutive sequences.

    Ranks are 1-based and ordered by size. The ``each`` column is the number of pieces per sequence from that range.
    """
    next_rank = sizes_to_offsets(histogram) + 1
    next_sequence_id = 0
    rows = []
    for layout, num_sequences in plan_packing(histogram):
        for size, pieces_per_sequence in layout.items():
            rows.append(
                (
                    size,
                    pieces_per_sequence,
                    next_rank[size],
                    next_rank[size] + pieces_per_sequence * num_sequences - 1,
                    next_sequence_id,
                )
            )
            next_rank[size] += pieces_per_sequence * num_sequences
        next_sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _assign_positions(sized_pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``key``, based on its rank among pieces of the same ``size``."""
    rank = col("rank")
    sort_columns = ["size", "doc_id", "piece", "key"]
    slots = broadcast(
        sized_pieces.sparkSession.createDataFrame(_build_slot_table(histogram))
    )
    assignments = assign_ids(
        sized_pieces.select(*sort_columns, "length"), "rank", sort_columns
    ).join(slots, "size")
    assignments = assignments.where(rank.between(col("first_rank"), col("last_rank")))
    assignments = assignments.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) div each")
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(rank.desc())
    ) - col("length")
    return assignments.select("key", "sequence_id", offset.alias("offset"))


def pack_pieces(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Pack ``pieces`` contiguously into a small number of sequences, adding or replacing ``sequence_id`` and ``offset``.

    Rows require ``doc_id``, ``piece`` and a ``length`` from 1 to ``max_tokens``; any other length raises
    ``ValueError``. Only the length histogram is collected to the driver, and the resulting plan has a few rows per
    length. Pieces are matched to the plan by rank, which is computed over range partitions so that a dominant length
    does not cause skew. Other columns, such as the token ids, are staged in shared storage and shuffled only once,
    in the final join. Duplicate rows and rows with null ids each get their own position.
    """
    bucket_width = -(-max_tokens // MAX_SIZES)
    capacity = max_tokens // bucket_width
    length = col("length").cast("long")
    size = when(
        length.between(1, max_tokens), least(ceil(length / bucket_width), lit(capacity))
    ).alias("size")
    # Materialize the keys before use, so that recomputation after executor loss cannot change them.
    surrogate_key = monotonically_increasing_id().alias("key")
    with fallback_settings(pieces.sparkSession, _ZSTD_PARQUET_CONF):
        sized_pieces = materialize_to_storage(
            pieces.select(
                surrogate_key, size, length, "doc_id", "piece", struct("*").alias("row")
            ),
            bulk=True,
        )

    counts = dict(sized_pieces.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {max_tokens}")
    positions = materialize_to_storage(
        _assign_positions(
            sized_pieces,
            np.array([counts.get(size, 0) for size in range(capacity + 1)], np.int64),
        )
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return sized_pieces.join(positions, "key").select(row.alias("row")).select("row.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and ``pieces`` metadata for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
