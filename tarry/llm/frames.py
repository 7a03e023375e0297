"""DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tarry.functions.columns import make_struct
from tarry.session import fallback_settings
from tarry.sources.folders import materialize

# Whitespace for use in a regex character class: space and the control characters from tab to carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_to_storage(df: DataFrame, *, bulk: bool = False) -> DataFrame:
    """Write ``df`` to shared storage and let Spark clean up its upstream shuffle files immediately.

    Output is compressed only if ``bulk`` is set. Otherwise it keeps its uncompressed size, which Spark uses to
    decide whether to broadcast it.
    """
    with fallback_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, bulk=bulk)


def nest_as_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and nest the full row in a ``doc`` struct to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("doc")
    )


def row_key() -> Column:
    """Build a composite key from the id and a text hash, since ids may not be unique. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return make_struct(
        lacks_id=doc_id.isNull(),
        doc_id=coalesce(doc_id, lit(0)),
        text_hash=xxhash64("text"),
    )


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id`` and ``label`` (0 or 1), deterministically by id hash.

    Null labels are dropped, and a document with multiple labels gets the highest.
    """
    binarized = labels.select(
        col("doc_id").cast("long"),
        (col(label_col).cast("int") > 0).cast("int").alias("label"),
    )
    deduped = binarized.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    return deduped.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
