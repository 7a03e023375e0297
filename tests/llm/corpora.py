"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ["ba", "ko", "mi", "ne", "ra", "su", "te", "vo", "lé", "zü", "do", "pi"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "line",
    "lines",
    "kept",
    "key",
    "count",
    "score",
    "rank",
    "size",
    "row",
    "fingerprint",
    "features",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "two words",
    "   ",
    "😀 日本語 текст",
    "a\x00b",
    "z" * 100_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    """Generate random sentences with occasional line breaks between them."""
    sentences = (
        " ".join(words(rng, rng.randint(5, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def frame(
    spark: SparkSession, records: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names collide with the operators' internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan of ``df``."""
    df.explain("formatted")
    return capsys.readouterr().out
