"""Tests for reading files written by other tools, checked against reference readers."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from plinth.plans import conversion, loading
from tests import plain
from tests.support import (
    ATTRIBUTE_COLUMNS,
    assert_rows_equal,
    attributes,
    parse_country_code,
    read_flatgeobuf_files,
    read_geo_metadata,
    read_report_column,
)


def read_parquet_files(data):
    """Yield (file, reader, geo metadata) for each Parquet file, or (file, None, None) if it is corrupt."""
    for file in data.rows("converted_files"):
        if file.file_name.endswith(".parquet"):
            try:
                reader = pq.ParquetFile(pa.BufferReader(file.content or b""))
                yield file, reader, json.loads(
                    reader.metadata.metadata.get(b"geo", "null")
                )
            except pa.ArrowInvalid:
                yield file, None, None


def get_crs_code(geo):
    return (
        geo
        and geo["columns"][geo["primary_column"]].get("crs", {"id": {"code": 4326}})[
            "id"
        ]["code"]
    )


def test_read_geopackage(data, tmp_path):
    expected = (
        (
            file.file_id,
            f.member,
            f.layer,
            f.fid,
            *attributes(f),
            f.floors,
            f.epsg,
            f.wkb,
        )
        for file, package in data.downloads
        if package
        for f in package.features
    )
    assert_rows_equal(data.run(loading.read_geopackage, tmp_path), expected)
    assert read_report_column(tmp_path / "broken") == sorted(
        file.file_id for file, package in data.downloads if not package
    )


def test_inspect_geopackages(data):
    def compute_stats(package):
        features = package.features
        layers = package.layers
        ids = [f.id for f in features if f.id is not None]
        counts = (
            package.n_members,
            len(layers),
            len(features),
            sum(not f.shape for f in features),
            len(ids) - len(set(ids)),
        )
        return (
            True,
            *counts,
            ",".join(sorted({layer.column for layer in layers})),
            layers[0].epsg,
        )

    expected = (
        (file.file_id, *(compute_stats(package) if package else [False] + [None] * 7))
        for file, package in data.downloads
    )
    assert_rows_equal(data.run(loading.inspect_geopackages), expected)


def test_read_geoparquet(data, tmp_path):
    expected = (
        (
            file.file_id,
            row_index,
            *(row[name] for name in ATTRIBUTE_COLUMNS),
            get_crs_code(geo),
            row.get("geometry", row.get("geom")),
        )
        for file, reader, geo in read_parquet_files(data)
        if reader
        for row_index, row in enumerate(reader.read().to_pylist())
    )
    assert_rows_equal(data.run(loading.read_geoparquet, tmp_path), expected)
    assert read_report_column(tmp_path / "broken") == sorted(
        file.file_id for file, reader, _ in read_parquet_files(data) if not reader
    )


def test_audit_geoparquet(data):
    def compute_audit_fields(reader, geo):
        row_groups = [
            reader.metadata.row_group(i) for i in range(reader.num_row_groups)
        ]
        codec = row_groups[0].column(0).compression if row_groups else None
        version = geo and geo["version"]
        has_bbox_covering = (
            bool(geo)
            and "covering" in geo["columns"][geo["primary_column"]]
            and "bbox" in reader.schema_arrow.names
        )
        layout = (
            reader.metadata.num_rows,
            len(row_groups),
            max((group.num_rows for group in row_groups), default=0),
            codec,
        )
        return (
            True,
            *layout,
            version,
            geo and geo["primary_column"],
            has_bbox_covering,
            (has_bbox_covering, version, codec) == (True, "1.1.0", "ZSTD"),
        )

    corrupt_file_fields = (False, *[None] * 7, False)
    expected = (
        (
            file.file_id,
            *(compute_audit_fields(reader, geo) if reader else corrupt_file_fields),
        )
        for file, reader, geo in read_parquet_files(data)
    )
    assert_rows_equal(data.run(loading.audit_geoparquet), expected)


def test_read_flatgeobuf(data, tmp_path):
    files = read_flatgeobuf_files(data)
    expected = (
        (
            file.file_id,
            feature_index,
            *map(properties.get, ATTRIBUTE_COLUMNS),
            parsed[0],
            shape and plain.wkb(*shape, multi=is_multi),
        )
        for file, parsed in files
        if parsed
        for feature_index, (properties, shape, is_multi) in enumerate(parsed[1])
    )
    assert_rows_equal(data.run(loading.read_flatgeobuf, tmp_path), expected)
    assert read_report_column(tmp_path / "broken") == sorted(
        file.file_id for file, parsed in files if not parsed
    )


def test_read_geojson(data, tmp_path):
    expected = (
        (
            u.country,
            u.admin_level,
            u.number,
            *map(u.properties.get, ("shapeName", "shapeISO")),
            u.shape and plain.wkb(*u.shape, multi=u.multi),
        )
        for u in data.file_units
    )
    assert_rows_equal(data.run(loading.read_geojson, tmp_path), expected)
    corrupt_files = data.sql(
        "SELECT file_name FROM boundary_files WHERE (json_valid(content) AND 'features' IN content) IS NOT TRUE"
    )
    assert read_report_column(tmp_path / "broken", "file_name") == sorted(
        name for (name,) in corrupt_files
    )


def test_compact_geoparquet(data, tmp_path):
    files = [
        (
            file,
            parsed
            and (
                parsed[0],
                [
                    (properties.get("height"), shape)
                    for properties, shape, _ in parsed[1]
                ],
            ),
        )
        for file, parsed in read_flatgeobuf_files(data)
    ]
    for file, reader, geo in read_parquet_files(data):
        rows = geo and [
            (row["height"], plain.parse(row.get("geometry", row.get("geom"))))
            for row in reader.read().to_pylist()
        ]
        files.append((file, geo and (get_crs_code(geo), rows)))
    expected = []
    for country, country_files in plain.group_by(
        files, lambda pair: parse_country_code(pair[0].file_name)
    ).items():
        rows = [
            (parsed[0], *row)
            for _, parsed in country_files
            if parsed
            for row in parsed[1]
        ]
        bboxes = (
            plain.box(s if epsg == 4326 else plain.moved(s, plain.to_lonlat))
            for epsg, _, s in rows
            if s
        )
        n_rejected = sum(not parsed for _, parsed in country_files)
        expected.append(
            (
                country,
                len(country_files),
                n_rejected,
                len(rows),
                plain.total(row[1] for row in rows),
                *plain.extent(bboxes),
            )
        )
    assert_rows_equal(data.run(conversion.compact_geoparquet, tmp_path), expected)
    missing_crs_file_ids = sorted(
        file.file_id
        for file, reader, geo in read_parquet_files(data)
        if reader and not geo
    )
    assert read_report_column(tmp_path / "unsupported") == missing_crs_file_ids
    assert read_report_column(tmp_path / "broken") == sorted(
        {file.file_id for file, parsed in files if not parsed} - {*missing_crs_file_ids}
    )
    assert {
        get_crs_code(read_geo_metadata(path))
        for path in tmp_path.glob("data/country=*/*.parquet")
    } == {4326}
