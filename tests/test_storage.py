"""Staged publishing: incomplete output is never visible, and an interruption at any point is recoverable."""

import tempfile
import time
import zipfile
from contextlib import suppress

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plinth import session, storage, tables
from plinth.operators.features import clean_geometry
from plinth.sources.geoparquet import read_dataset, write_dataset
from plinth.sources.outputs import list_finished_files
from tests.support import capture_executed_plans


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_text()
        for path in folder.rglob("*")
        if path.is_file()
    }


def publish(target, files, depth):
    with storage.staged(str(target), depth) as folder:
        for name, text in files.items():
            storage.write_bytes(f"{folder}/{name}", text.encode())


OLD = {"a/1": "old", "a/2": "old", "b/1": "old", "_log/1": "old"}
NEW = {"a/2": "new", "a/3": "new", "c/1": "new", "c/2": "new", "_log/2": "new"}
EXPECTED_FILES_BY_DEPTH = {
    0: NEW,
    1: {"b/1": "old", "_log/1": "old"} | NEW,
    None: OLD | NEW,
}


@pytest.mark.parametrize("renames_folders", [True, False])
@pytest.mark.parametrize("depth", EXPECTED_FILES_BY_DEPTH)
def test_recovers_from_interruption_before_each_move(
    tmp_path, monkeypatch, depth, renames_folders
):
    monkeypatch.setattr(storage, "_renames_folders", lambda path: renames_folders)
    original_move = storage._move
    for max_moves in range(25):
        target, remaining_moves = tmp_path / str(max_moves) / "data", iter(
            range(max_moves)
        )

        def failing_move(source, destination, remaining_moves=remaining_moves):
            if next(remaining_moves, None) is None:
                raise InterruptedError
            original_move(source, destination)

        publish(target, OLD, 0)
        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(storage, "_move", failing_move)
            publish(target, NEW, depth)
        storage.recover(str(target))
        assert read_folder_contents(target) == EXPECTED_FILES_BY_DEPTH[depth]
        assert list(read_folder_contents(target.parent).values()).count("old") == len(
            OLD
        )


def test_failed_write_leaves_no_dataset(data, tmp_path):
    buildings_df = clean_geometry(
        tables.buildings(data.spark, data.folder)
    ).repartition(8)
    failing_df = buildings_df.withColumn(
        "id", F.expr("if(spark_partition_id() = 7, raise_error('lost'), id)")
    )
    with pytest.raises(PySparkException):
        write_dataset(failing_df, str(tmp_path / "data"))
    assert not (tmp_path / "data").exists()


def test_task_retry_after_partial_write_writes_rows_exactly_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 15 and TaskContext.get().attemptNumber() == 0:
                time.sleep(1)
                raise OSError("lost for the test")
            yield batch

    df = spark.range(400_000, numPartitions=2).selectExpr(
        "id", "binary(md5(string(id))) AS geometry"
    )
    root = str(tmp_path / "data")
    files_df = write_dataset(df.mapInArrow(fail_on_first_attempt, df.schema), root)
    assert read_dataset(spark, root).agg(
        F.count("*"), F.countDistinct("id")
    ).first() == (400_000, 400_000)
    assert sum(file.n_rows for file in files_df.collect()) == 400_000


def test_empty_dataset_preserves_schema_and_crs(data, tmp_path):
    empty_df = clean_geometry(tables.buildings(data.spark, data.folder)).filter(
        "fid IS NULL"
    )
    write_dataset(empty_df, str(tmp_path / "data"))
    stored_df = read_dataset(data.spark, str(tmp_path / "data"))
    assert stored_df.isEmpty() and set(stored_df.columns) == set(empty_df.columns)
    assert stored_df.schema["geometry"].metadata == {"epsg": 3035}


def test_special_partition_values_get_distinct_folders_inside_dataset(spark, tmp_path):
    values = [
        "..",
        "../x",
        "a/b",
        "a b",
        "a-b",
        "",
        None,
        "_a",
        "é",
        "a\n",
        "x" * 500,
        "x" * 501,
    ]
    root = (tmp_path / "with space" / "data").as_uri()
    write_dataset(
        spark.createDataFrame(
            [(v, None) for v in values], "key string, geometry binary"
        ),
        root,
        "key={key}",
    )
    assert len(list((tmp_path / "with space").glob("data/key=*/*.parquet"))) == len(
        values
    )
    assert {row.key for row in read_dataset(spark, root).collect()} == set(values)
    assert {
        row.key for row in list_finished_files(spark, root, "key string").collect()
    } == set(values)


def test_paths_preserve_scheme_with_remote_default_filesystem(monkeypatch):
    monkeypatch.setattr(
        storage, "_remote_home", lambda context: "hdfs://name:9000/user/me"
    )
    expected = {
        "/a/b/": "hdfs://name:9000/a/b",
        "a": "hdfs://name:9000/user/me/a",
        "file:/a": "file:///a",
        "s3a://b/c/": "s3a://b/c",
    }
    assert {path: storage.normalized(path) for path in expected} == expected
    assert list(filter(storage.is_mounted, expected)) == ["file:/a"]


def test_publishing_many_files_uses_spark_tasks(spark, tmp_path, monkeypatch):
    files = {f"part-{i}": str(i) for i in range(30)}
    publish(tmp_path / "data", OLD, 0)
    monkeypatch.setattr(storage, "_SERIAL_RENAMES", 10)
    assert capture_executed_plans(
        spark, lambda: publish(tmp_path / "data", files, None)
    )
    assert read_folder_contents(tmp_path / "data") == OLD | files


def test_intermediate_results_are_written_to_shared_folder(spark):
    stored_df = session.stored(spark.range(3), columnar=True)
    assert all(
        storage.normalized(path).startswith(session.get_shared_folder(spark))
        for path in stored_df.inputFiles()
    )
