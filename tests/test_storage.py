from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import assert_rows
from tests.samples import write_files
from tripatlas.sources.tables import write_table
from tripatlas.sources.text_lines import scan_text
from tripatlas.storage import files, workspace
from tripatlas.storage.batches import BatchTable
from tripatlas.storage.versions import VersionedStore


def make_stub_session(master, checkpoint_dir):
    """Return a SparkSession stub with only the attributes needed to resolve the checkpoint root."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_root_is_resolved_from_session(monkeypatch, tmp_path):
    assert (
        workspace.get_checkpoint_root(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(make_stub_session("yarn", None))
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(workspace.get_checkpoint_root(make_stub_session("local[2]", None))).parent
        == tmp_path
    )


def test_overwritten_output_is_backed_up_and_hidden_from_readers(spark, tmp_path):
    write_files(tmp_path / "out", {"part-0": ["old"]})
    with files.publishing(spark, str(tmp_path / "out"), replace=True) as staging_dir:
        spark.sql("SELECT 'new'").write.text(staging_dir)
    assert [
        part_file.read_text() for part_file in tmp_path.glob("_aside/*/part-*")
    ] == ["old\n"]
    for path in (tmp_path / "out", tmp_path, tmp_path / "*"):
        assert_rows(scan_text(spark, str(path)).select("line_text"), [("new",)])


def test_overwrite_rejects_paths_that_are_not_job_output(spark, tmp_path):
    user_dir = write_files(tmp_path / "home", {"notes.txt": ["keep me"]})
    for path in (user_dir, f"{user_dir}/notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(1), path, replace=True)
    assert (tmp_path / "home" / "notes.txt").exists()


def test_write_table_can_overwrite_its_source(spark, tmp_path):
    path = str(tmp_path / "table")
    source_df = write_table(spark.range(3), path)
    assert_rows(
        write_table(source_df.filter("id > 0"), path, replace=True), [(1,), (2,)]
    )


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    parent_dir = write_files(tmp_path, {"other": []})
    with files.temporary_folder(spark, parent_dir, "step") as temp_dir:
        files.write_note(spark, f"{temp_dir}/note", "é")
        assert files.read_text_file(spark, f"{temp_dir}/note") == "é"
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_commit_rejects_stale_base_version(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    base_version = store.commit(None, {"rows": spark.range(1)})
    store.commit(base_version, {"rows": spark.range(2)}, writer="first")
    with pytest.raises(RuntimeError, match="another job"):
        store.commit(base_version, {"rows": spark.range(3)}, writer="second")
    assert store.current().notes == {"writer": "first"}


def test_compaction_and_batch_replay_preserve_results(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    table = BatchTable(
        spark, str(tmp_path), "key string, total bigint", sum_by_key, fan_in=2
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5):
        table.write(spark.sql(f"SELECT 'a' AS key, {10**batch_id}L AS total"), batch_id)
        assert_rows(table.read(), [("a", int("1" * (batch_id + 1)))])
    assert len(table.read().inputFiles()) == 2
