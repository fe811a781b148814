"""Tests for deliveries that differ in schema or CRS, or replace earlier ones. All deliveries are synthetic."""

import json
import sqlite3
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from plinth import tables
from plinth.operators.features import clean_geometry
from plinth.plans import conversion, ingest
from plinth.sources import geopackage
from plinth.sources.decoding import decode
from tests import plain, plain_files
from tests.support import Tables, assert_rows_equal, read_report_column

HOUSE_WKB = plain.wkb([plain.rectangle(4150000, 2700000, 4150010, 2700010)])


def make_data_folder(spark, folder, contents, download_link=None):
    """Write input tables in which file n has download link "n" and the catalogue lists only `download_link`."""
    file_rows = [
        (n, "v0_1-XME.gpkg", str(n), datetime(2026, 1, 1), content)
        for n, content in enumerate(contents)
    ]
    catalogue_rows = [
        (
            1,
            json.dumps(
                {"gpkg": {"name": "v0_1-XME.gpkg", "download_link": download_link}}
            ),
        )
    ]
    for name, rows in (("gpkg_files", file_rows), ("catalogue", catalogue_rows)):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return Tables(spark, folder)


def test_each_output_preserves_source_column_types(spark, tmp_path):
    sources = [
        {
            "age": ("INTEGER", 1990, "int64"),
            "floors": ("MEDIUMINT", 2, "int32"),
            "height": ("INTEGER", 7, "int64"),
        },
        {"age": ("REAL", 1991.0, "double"), "Floors": ("TEXT", "two", "string")},
        {
            "floors": ("TEXT", "3", "string"),
            "height": ("REAL", 7.5, "double"),
            "age": ("MEDIUMINT", 1992, "int32"),
        },
    ]
    contents = (
        plain_files.geopackage(
            {"a": [(1, HOUSE_WKB, *(v for _, v, _ in columns.values()))]},
            columns={k: v[0] for k, v in columns.items()},
        )
        for columns in sources
    )
    data = make_data_folder(spark, tmp_path / "in", contents)
    actual = data.run(conversion.convert_clustered, tmp_path / "clustered")
    assert_rows_equal(
        ((row.file_id, row.age, row.height) for row in actual),
        [(0, 1990, 7), (1, 1991, None), (2, 1992, 7.5)],
    )
    actual = data.run(conversion.convert_compact, tmp_path / "compact")
    assert {row.file_id: row.column_names for row in actual} == {
        n: ",".join([*columns, "geometry"]) for n, columns in enumerate(sources)
    }
    data.run(conversion.write_flatgeobuf, tmp_path / "fgb")
    for file_id, columns in enumerate(sources):
        for path in tmp_path.glob(f"c*/data/file_id={file_id}/*.parquet"):
            table = pq.ParquetFile(path).read()
            assert {
                name: (table[name][0].as_py(), str(table[name].type))
                for name in columns
            } == {k: v[1:] for k, v in columns.items()}
        (path,) = tmp_path.glob(f"fgb/data/{file_id}/*.fgb")
        _, ((properties, _, _),) = plain_files.read_flatgeobuf(
            path.read_bytes(), pytest.importorskip("flatbuffers")
        )
        assert {name: repr(value) for name, value in properties.items()} == {
            name: repr(v[1]) for name, v in columns.items()
        }


def test_loads_projected_crs_and_reports_unsupported_crs_separately_from_corrupt_files(
    spark, tmp_path
):
    corners_by_epsg = {
        32631: (643329.124, 5540547.370),
        3034: (3654072.122, 2596848.660),
        27700: (1.0, 1.0),
    }
    contents = [
        plain_files.geopackage(
            {"a": [(1, plain.wkb([plain.rectangle(x, y, x + 9, y + 9)]), "x")]},
            epsg,
            columns={"id": "TEXT"},
        )
        for epsg, (x, y) in corners_by_epsg.items()
    ]
    files_df = spark.createDataFrame(
        [(n, "a.gpkg", content) for n, content in enumerate([*contents, b"<html>"])],
        "file_id long, file_name string, content binary",
    )
    loaded_rows = conversion.to_lonlat_dataset(files_df, str(tmp_path)).collect()
    assert {row.source_epsg: (row.source_x, row.source_y) for row in loaded_rows} | {
        27700: (1.0, 1.0)
    } == corners_by_epsg
    assert np.allclose(
        [plain.parse(row.geometry)[0][0][0] for row in loaded_rows],
        (5, 50),
        rtol=0,
        atol=2e-8,
    )
    assert (
        read_report_column(tmp_path / "unsupported"),
        read_report_column(tmp_path / "broken"),
    ) == ([2], [3])


def test_reader_bug_fails_job_instead_of_marking_file_corrupt(spark):
    faulty_format = geopackage.GEOPACKAGE._replace(open=lambda source: {}["a bug"])
    with pytest.raises(Exception, match="a bug") as exc_info:
        decode(
            spark.createDataFrame(
                [("a.gpkg", b"x")], "file_name string, content binary"
            ),
            faulty_format,
            "",
        )
    assert isinstance(exc_info.value, PythonException) or "PythonException" in str(
        exc_info.value
    )


def test_new_download_link_overwrites_previous_rows(spark, tmp_path):
    contents = [
        plain_files.geopackage(
            {"a": [(1, HOUSE_WKB, building_id), *extra_rows]}, columns={"id": "TEXT"}
        )
        for building_id, extra_rows in (("old", [(2, None, "unusable")]), ("new", []))
    ]
    for link, expected_ids, expected_counts in (
        ("0", ["old"], (1, 0, 1, 1)),
        ("1", ["new"], (1, 0, 1, 0)),
        ("2", [], (0, 0, 0, 0)),
    ):
        (summary,) = make_data_folder(spark, tmp_path / link, contents, link).run(
            ingest.ingest_catalogue, tmp_path
        )
        rows_per_file = [
            pq.ParquetFile(path).read().to_pylist()
            for path in tmp_path.glob("warehouse/buildings/*/*.parquet")
        ]
        assert (
            summary[1:5],
            [row["id"] for rows in rows_per_file for row in rows],
        ) == (expected_counts, expected_ids)


def test_geopackage_is_built_in_memory_without_mounted_storage(
    data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        geopackage, "database_folder", lambda spark: "s3://made-up/scratch"
    )
    buildings_df = clean_geometry(tables.buildings(data.spark, data.folder))
    geopackage.write_geopackage(buildings_df, str(tmp_path), "everything.gpkg")
    assert sqlite3.connect(tmp_path / "everything.gpkg").execute(
        "SELECT count(*) FROM everything"
    ).fetchone() == (len(data.buildings),)
