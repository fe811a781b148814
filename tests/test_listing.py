"""Tests for recursive listing of input files."""

import pytest

from plinth.sources.decoding import list_files


def test_lists_files_recursively_including_empty_files(spark, tmp_path):
    expected = [
        "a.gpkg",
        "x/a.gpkg",
        "x/y z/é/b.gpkg.zip",
        "folder.gpkg/c.gpkg",
        *(f"{n}/d.gpkg" for n in range(20)),
    ]
    for name in [*expected, "x/notes.txt", "other/a.gpkg.part"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    (tmp_path / "x/nothing").mkdir()
    actual = list_files(spark, str(tmp_path), ".gpkg", ".gpkg.zip").collect()
    assert sorted(row.path for row in actual) == sorted(
        str(tmp_path / name) for name in expected
    )
    assert all(row.path.endswith(f"/{row.file_name}") for row in actual)
    assert len({row.file_id for row in actual}) == len(expected)


def test_empty_folder_returns_no_files_and_missing_folder_raises(spark, tmp_path):
    assert list_files(spark, str(tmp_path), ".gpkg").collect() == []
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "missing"), ".gpkg")
