"""Tests for the shared directory that stores intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tarry.session import fallback_settings
from tarry.sources.folders import Folder, materialize, shared_root, short_lived_steps


def make_stub_session(master, checkpoint_dir=None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=recorded_dirs.append,
        getCheckpointDir=lambda: recorded_dirs[-1] if recorded_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    assert (
        shared_root(make_stub_session("yarn", "hdfs:///checkpoints/"))
        == "hdfs:///checkpoints"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_stub_session(master))


def test_local_session_reuses_one_temp_dir():
    session = make_stub_session("local[2]")
    assert shared_root(session) == shared_root(session)
    assert Path(shared_root(session)).is_dir()


def test_cleans_up_only_results_materialized_inside_context(spark):
    def get_input_paths(df):
        return [Path(file.removeprefix("file:")) for file in df.inputFiles()]

    retained_files = get_input_paths(materialize(spark.range(3)))
    with short_lived_steps():
        temp_files = get_input_paths(materialize(spark.range(3)))
    assert retained_files and all(file.exists() for file in retained_files)
    assert temp_files and not any(file.exists() for file in temp_files)


def test_large_highly_compressible_table_is_not_broadcast(spark, capsys):
    constant_df = materialize(spark.range(2_000_000).selectExpr("0L AS id"))
    spark.range(10**9).join(constant_df, "id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_write_text_never_overwrites_existing_file(spark, output_dir):
    folder = Folder(spark, output_dir)
    folder.write_text("note", "größer")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "other")
    assert folder.read_text("note") == "größer"


def test_fallback_settings_preserve_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with fallback_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert spark.conf.get(unset_key, None) is None
