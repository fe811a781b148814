"""Tests for conversions and exports: returned rows, output files and rerun behaviour."""

import csv
import zipfile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from plinth.plans import conversion, ingest, inputs
from plinth.session import settings
from plinth.streaming import deliveries
from tests import plain, plain_files
from tests.support import (
    assert_rows_equal,
    attributes,
    parse_country_code,
    read_flatgeobuf_files,
    read_geo_metadata,
    read_report_column,
    snapshot_files,
)

NULL_BBOX = (None,) * 4


def get_lonlat_extent(features):
    return plain.extent(plain.box(f.lonlat) for f in features if f.shape)


def wkt(building):
    def format_ring(ring):
        return (
            "("
            + ", ".join(
                " ".join(np.format_float_positional(v, trim="-") for v in point)
                for point in ring
            )
            + ")"
        )

    polygons = ", ".join(
        "(" + ", ".join(map(format_ring, polygon)) + ")" for polygon in building.shape
    )
    return (
        f"MULTIPOLYGON ({polygons})"
        if plain.is_multi(building.geom)
        else f"POLYGON {polygons}"
    )


def test_convert_clustered_rerun_rewrites_only_corrupt_partition(data, tmp_path):
    expected = []
    for file, package in (pair for pair in data.downloads if pair[1]):
        bounds = plain.extent(plain.box(f.shape) for f in package.features if f.shape)
        keyed_features = [
            (plain.hilbert_key(plain.centre(f.shape), bounds) if f.shape else None, f)
            for f in package.features
        ]
        for row_index, (key, f) in enumerate(
            sorted(keyed_features, key=lambda pair: (pair[0] is None, pair[0] or 0))
        ):
            bbox = plain.box(f.shape) if f.shape else NULL_BBOX
            expected.append(
                (
                    file.file_id,
                    row_index,
                    key,
                    f.id,
                    f.height,
                    f.age,
                    f.type,
                    f.epsg,
                    *bbox,
                )
            )
    assert_rows_equal(data.run(conversion.convert_clustered, tmp_path), expected)
    assert read_report_column(tmp_path / "broken") == sorted(
        file.file_id for file, package in data.downloads if not package
    )
    for file, package in (pair for pair in data.downloads if pair[1]):
        output_columns = pq.read_schema(
            next(tmp_path.glob(f"data/file_id={file.file_id}/*.parquet"))
        ).names
        assert {name for layer in package.layers for name in layer.names} | {
            "bbox"
        } <= set(output_columns)

    before = snapshot_files(tmp_path / "data", "*.parquet")
    corrupt_path = min(before)
    corrupt_path.write_bytes(corrupt_path.read_bytes()[:50])
    assert_rows_equal(data.run(conversion.convert_clustered, tmp_path), expected)
    after = snapshot_files(tmp_path / "data", "*.parquet")
    assert {path.parent for path, _ in before.items() ^ after.items()} == {
        corrupt_path.parent
    }


def test_convert_compact(data, tmp_path):
    def compute_stats(package):
        wkb_sizes = [len(f.wkb) for f in package.features if f.shape]
        column_names = dict.fromkeys(
            [*(name for layer in package.layers for name in layer.names), "geometry"]
        )
        return (
            True,
            len(package.features),
            len(wkb_sizes),
            sum(wkb_sizes),
            plain.total(f.height for f in package.features),
            ",".join(column_names),
        )

    expected = [
        (file.file_id, *(compute_stats(package) if package else [False] + [None] * 5))
        for file, package in data.downloads
    ]
    assert_rows_equal(data.run(conversion.convert_compact, tmp_path), expected)
    epsg_by_partition = {
        p.parent.name: read_geo_metadata(p)["columns"]["geometry"]["crs"]["id"]["code"]
        for p in tmp_path.glob("data/*/*.parquet")
    }
    assert epsg_by_partition == {
        f"file_id={file.file_id}": package.layers[0].epsg
        for file, package in data.downloads
        if package
    }
    footers = [pq.read_metadata(path) for path in tmp_path.glob("data/*/*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert {group.column(0).compression for group in row_groups} == {"ZSTD"} and max(
        g.num_rows for g in row_groups
    ) <= 100_000
    assert_rows_equal(data.run(conversion.convert_compact, tmp_path), expected)


def test_write_flatgeobuf_round_trips_and_is_idempotent(data, tmp_path):
    def compute_stats(features):
        valid_features = [f for f in features if f.shape]
        return (
            True,
            len(features) - len(valid_features),
            len(valid_features),
            plain.total(f.height for f in valid_features),
            *get_lonlat_extent(valid_features),
        )

    expected = [
        (
            file.file_id,
            file.file_name.split(".")[0] + ".fgb",
            *(compute_stats(package.features) if package else [False] + [None] * 7),
        )
        for file, package in data.downloads
    ]
    assert_rows_equal(data.run(conversion.write_flatgeobuf, tmp_path), expected)
    before = snapshot_files(tmp_path, "*.fgb")
    assert_rows_equal(data.run(conversion.write_flatgeobuf, tmp_path), expected)
    assert snapshot_files(tmp_path, "*.fgb") == before

    for path in before:
        plain_files.read_flatgeobuf(
            path.read_bytes(), pytest.importorskip("flatbuffers"), check_index=True
        )

    conversion.to_flatgeobuf(
        inputs.downloads(data.spark, data.folder),
        str(tmp_path / "in_order"),
        index=False,
    )
    for file, package in (pair for pair in data.downloads if pair[1]):
        (path,) = tmp_path.glob(f"in_order/data/{file.file_id}/*.fgb")
        epsg, features = plain_files.read_flatgeobuf(
            path.read_bytes(), pytest.importorskip("flatbuffers")
        )
        column_names = {name for layer in package.layers for name in layer.names}
        for (properties, shape, is_multi), source in zip(
            features, (f for f in package.features if f.shape), strict=True
        ):
            assert properties == {
                name: value
                for name, value in vars(source).items()
                if name in column_names and value is not None
            }
            assert (epsg, is_multi, list(map(len, shape))) == (
                4326,
                plain.is_multi(source.wkb),
                list(map(len, source.shape)),
            )
            assert np.allclose(
                plain.points(shape), plain.points(source.lonlat), rtol=0, atol=1e-8
            )


def test_flatgeobuf_index(data, tmp_path):
    files_df = conversion.to_flatgeobuf(
        inputs.downloads(data.spark, data.folder), str(tmp_path), index=True
    )
    expected_counts = {
        file.file_id: sum(bool(f.shape) for f in package.features)
        for file, package in data.downloads
        if package
    }
    for file in files_df.collect():
        _, features = plain_files.read_flatgeobuf(
            Path(file.path).read_bytes(),
            pytest.importorskip("flatbuffers"),
            check_index=True,
        )
        assert len(features) == expected_counts.pop(file.file_id)
    assert not expected_counts
    with settings(data.spark, {"spark.plinth.maxGroupRows": 10**6}):
        conversion.to_flatgeobuf(
            inputs.downloads(data.spark, data.folder), str(tmp_path / "in_one_task")
        )
    for path in tmp_path.glob("data/*/*.fgb"):
        assert (
            tmp_path / "in_one_task" / path.relative_to(tmp_path)
        ).read_bytes() == path.read_bytes()


def test_shuffled_geopackage(data):
    actual = data.run(conversion.shuffled_geopackage)
    expected = (
        (
            file.file_id,
            feature_index,
            properties.get("id"),
            properties.get("height"),
            shape and plain.area(shape),
        )
        for file, parsed in read_flatgeobuf_files(data)
        if parsed
        for feature_index, (properties, shape, _) in enumerate(parsed[1])
    )
    assert_rows_equal(((*row[:2], *row[3:]) for row in actual), expected)
    for rows in plain.group_by(actual, lambda row: row.file_id).values():
        assert sorted(row.new_fid for row in rows) == list(range(1, len(rows) + 1))
    assert sum(row.new_fid == row.feature_no + 1 for row in actual) < len(actual) / 2
    assert_rows_equal(data.run(conversion.shuffled_geopackage), actual)


def test_ingest_catalogue_is_idempotent(data, tmp_path):
    expected = []
    for code, link in data.links.items():
        packages = [
            package for file, package in data.downloads if file.download_link == link
        ]
        features = [f for package in packages if package for f in package.features]
        n_loaded = sum(bool(f.shape) for f in features)
        expected.append(
            (
                code,
                len(packages),
                packages.count(None),
                n_loaded,
                len(features) - n_loaded,
                *get_lonlat_extent(features),
            )
        )
    assert_rows_equal(data.run(ingest.ingest_catalogue, tmp_path), expected)
    before = snapshot_files(tmp_path / "warehouse/buildings")
    assert_rows_equal(data.run(ingest.ingest_catalogue, tmp_path), expected)
    assert snapshot_files(tmp_path / "warehouse/buildings") == before


def test_stream_convert_files(data):
    expected = []
    for key, downloads in plain.group_by(
        data.downloads,
        lambda pair: (parse_country_code(pair[0].file_name), pair[0].fetched_at.date()),
    ).items():
        features = [
            f
            for _, package in downloads
            if package
            for f in package.features
            if f.shape
        ]
        expected.append(
            (
                *key,
                len(downloads),
                sum(not package for _, package in downloads),
                len(features),
                *get_lonlat_extent(features),
            )
        )
    assert_rows_equal(data.run(deliveries.stream_convert_files), expected)
