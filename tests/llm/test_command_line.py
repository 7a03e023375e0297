"""Tests for running the corpus jobs through the CLI."""

from tarry import cli
from tarry.jobs import discover_jobs
from tarry.llm import jobs
from tests.compare import rows
from tests.llm.corpora import frame


def test_passes_cli_options_as_job_parameters(spark, tmp_path, output_dir):
    frame(spark, [(1, "a b c"), (2, "a b d")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    argv = [
        "substring_removals",
        str(tmp_path),
        "--window-words",
        "2",
        "--save",
        output_dir,
    ]
    cli.main(argv, spark, discover_jobs([jobs]))
    assert rows(spark.read.parquet(output_dir), "doc_id", "n_removed") == [
        (1, 0),
        (2, 2),
    ]
