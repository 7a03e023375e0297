"""Jobs that run the operators on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    lower,
    lpad,
    regexp_replace,
    sha2,
    transform,
    trim,
    when,
)

from tarry.llm.decontamination import flag_contaminated, split_benchmark_items
from tarry.llm.frames import WHITESPACE_CHARS, read_table
from tarry.llm.licenses import scan_licenses
from tarry.llm.lines import dedupe_lines
from tarry.llm.packing import build_sequences, pack_pieces
from tarry.llm.quality import score_quality, train_quality_model
from tarry.llm.search import top_k_search
from tarry.llm.simhash import find_near_duplicate_groups
from tarry.llm.substrings import dedupe_substrings
from tarry.llm.tokens import tokenize_pieces
from tarry.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

TOKENIZER_FILE = "byte_bpe_50k.json"


def is_holdout() -> Column:
    """Return whether a document is in the 25% holdout split, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~is_holdout())


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus documents, excluding holdout labels."""
    return train_toxicity_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, max_tokens: int = 1024
) -> DataFrame:
    """Tokenize ``docs`` into pieces with token id checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_pieces(docs, path, max_tokens).withColumn("ids_crc32", crc32("ids"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity score and the sentences flagged as toxic."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_corpus_toxicity_model(spark, data_dir),
        threshold,
    )
    return scored.select(
        "doc_id", is_holdout().alias("held_out"), "score", "predicted", "offences"
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def substring_removals(
    spark: SparkSession, data_dir: str, window_words: int = 20
) -> DataFrame:
    """Return the number of words that substring deduplication removes from each document.

    ``kept_sha256`` is the digest of the remaining words, joined by spaces.
    """
    deduped = dedupe_substrings(read_table(spark, data_dir, "documents"), window_words)
    normalized_text = trim(
        regexp_replace("text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def deduped_lines(spark: SparkSession, data_dir: str, max_edits: int = 1) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedupe_lines(read_table(spark, data_dir, "documents"), max_edits)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each document's quality score, using ``source`` as the host and ``lang`` as the path."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, _read_training_labels(spark, data_dir))
    return score_quality(docs, model, "source", "lang", threshold).withColumn(
        "held_out", is_holdout()
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the top ``k`` matches for each vector whose id is a multiple of ``query_every``.

    Embeddings are quantized in steps of 1/1024 before the search.
    """

    def quantize(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(1024 * x.cast("double")))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return top_k_search(vectors.where(col("vec_id") % query_every == 0), vectors, k)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's sequence and offset."""
    return pack_pieces(
        tokenize_documents(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 1024,
) -> DataFrame:
    """Return the packed training sequences with their token ids."""
    pieces = tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir, max_tokens
    )
    return build_sequences(pack_pieces(pieces, max_tokens))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the leaked item ids."""
    items = split_benchmark_items(read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(read_table(spark, data_dir, "documents"), items)
