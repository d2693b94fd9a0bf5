"""Tests for table storage and workspace staging."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from castgraph.sources.store import (
    POINTER_FILE,
    BatchTable,
    current_folder,
    read_stored,
    replace_table,
    replacing,
    write_table,
)
from castgraph.workspace import Stage, get_checkpoint_dir, stage, transient_stages
from tests.samples import make_df

SCHEMA = "key STRING, value INT"


def collect_sorted_rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_table_can_be_overwritten_with_df_derived_from_it(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    original_df = replace_table(spark.range(3), str(tmp_path))
    replace_table(original_df.where("id > 1"), str(tmp_path))
    assert collect_sorted_rows(read_stored(spark, str(tmp_path))) == [(2,)]
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    replace_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="on purpose"):
        replace_table(
            spark.range(2).where(F.raise_error("on purpose").isNull()), str(tmp_path)
        )
    assert collect_sorted_rows(read_stored(spark, str(tmp_path))) == [(0,), (1,)]


def test_multi_table_write_is_atomic(spark, tmp_path):
    with replacing(spark, str(tmp_path)) as folder:
        write_table(spark.range(1), f"{folder}/ids")
    with pytest.raises(OSError), replacing(spark, str(tmp_path)) as folder:
        write_table(spark.range(5), f"{folder}/ids")
        raise OSError("stopped before the next table")
    assert collect_sorted_rows(read_stored(spark, str(tmp_path), "ids")) == [(0,)]


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        current_folder(spark, str(tmp_path / "nothing"))


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, key=["key"], compact_every=2)
    assert collect_sorted_rows(table.read()) == []
    for batch_id, keys in enumerate(["ab", "b", "c", "a"]):
        table.write(make_df(spark, [(key, batch_id) for key in keys], SCHEMA), batch_id)
    assert any("full" in folder.name for folder in tmp_path.iterdir())
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1), ("c", 2)]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 0), ("b", 1)]
    assert collect_sorted_rows(
        table.read(matching=make_df(spark, [("a",)], "key STRING"))
    ) == [("a", 3)]


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1):
        table.write(make_df(spark, [("a", batch_id)], SCHEMA), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]
    with pytest.raises(ValueError, match="past batch 0"):
        table.write(make_df(spark, [("b", 0)], SCHEMA), 0)


@pytest.mark.parametrize("key", [[], ["key"]])
def test_batches_are_compacted_incrementally_and_remain_readable(spark, tmp_path, key):
    table = BatchTable(spark, str(tmp_path), SCHEMA, key, compact_every=2)
    rows = [("abc"[batch_id % 3], batch_id) for batch_id in range(11)]
    for batch_id, row in enumerate(rows):
        table.write(make_df(spark, [row], SCHEMA), batch_id)
    segment_types = [
        name.split("-")[1] for name in (tmp_path / POINTER_FILE).read_text().split()
    ]
    assert segment_types == ["full", "since8", "delta"]
    assert collect_sorted_rows(read_stored(spark, str(tmp_path))) == sorted(
        rows[-3:] if key else rows
    )
    assert collect_sorted_rows(table.read(before=7)) == sorted(
        rows[4:7] if key else rows[:7]
    )
    matched_df = table.look_up(Stage(make_df(spark, [("c",)], "key STRING"), count=1))
    assert [value for _, value in collect_sorted_rows(matched_df)] == (
        [8] if key else [2, 5, 8]
    )
    with pytest.raises(ValueError, match="several batches"):
        current_folder(spark, str(tmp_path))


def test_truncated_pointer_file_falls_back_to_directory_listing(spark, tmp_path):
    for size in (1, 2):
        replace_table(spark.range(size), str(tmp_path))
    pointer_file = tmp_path / POINTER_FILE
    assert current_folder(spark, str(tmp_path)) == str(
        tmp_path / pointer_file.read_text().strip()
    )
    # Truncate the pointer file to simulate a crash mid-write.
    pointer_file.write_text(pointer_file.read_text()[:20])
    assert collect_sorted_rows(read_stored(spark, str(tmp_path))) == [(0,), (1,)]


def test_stage_writes_to_checkpoint_dir_and_collects_metrics(spark):
    staged = stage(spark.range(5), largest=F.max("id"))
    assert (staged.count, staged.metrics) == (5, {"largest": 4})
    files = [Path(name.removeprefix("file://")) for name in staged.rows.inputFiles()]
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    staged.discard()
    assert not any(file.exists() for file in files)


def test_only_transient_stages_are_deleted_on_context_exit(spark):
    persistent_stage = stage(spark.range(2))
    with transient_stages(spark):
        transient_files = stage(spark.range(2)).rows.inputFiles()
    assert not any(
        Path(name.removeprefix("file://")).exists() for name in transient_files
    )
    assert persistent_stage.rows.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
