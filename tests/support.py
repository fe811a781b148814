"""Test helpers for loading tables as plain Python objects and comparing job results with expected rows."""

import json
import math
from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from plinth.plans.inventory import MANIFEST_SQL
from plinth.tables import SCHEMAS
from tests import plain, plain_files

ATTRIBUTE_COLUMNS = ("id", "id_source", "height", "age", "type")
# A 5 km by 5 km query window in the largest city.
CITY_WINDOW = (4149980.0, 2699980.0, 4154980.0, 2704980.0)


class Feature(SimpleNamespace):
    """A row with a ``shape`` in the CRS identified by ``epsg``."""

    @cached_property
    def box(self):
        return plain.box(self.shape)

    @cached_property
    def area(self):
        return plain.area(self.shape)

    @cached_property
    def centre(self):
        return plain.centre(self.shape)

    @cached_property
    def lonlat_centre(self):
        return plain.to_lonlat(*self.centre)

    @cached_property
    def lonlat(self):
        return (
            self.shape
            if self.epsg == 4326
            else plain.moved(self.shape, plain.to_lonlat)
        )

    @cached_property
    def mercator(self):
        return plain.moved(self.lonlat, plain.to_mercator)

    @cached_property
    def metres(self):
        return tuple(min(2**23 - 1, max(0, math.floor(value))) for value in self.centre)

    @cached_property
    def key(self):
        return plain.hilbert(*self.metres, 23)


class Tables:
    def __init__(self, spark, data_dir):
        self.spark, self.folder = spark, str(data_dir)

    def run(self, job, *args, **kwargs):
        args = [str(value) if isinstance(value, Path) else value for value in args]
        return job(self.spark, self.folder, *args, **kwargs).collect()

    def sql(self, query):
        conn = duckdb.connect()
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'")
        return conn.execute(query).fetchall()

    @cache
    def rows(self, table_name):
        rows = pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        epsg = 4326 if table_name == "boundaries" else 3035
        return [
            Feature(**row, shape=plain.parse(row.get("geom")), epsg=epsg)
            for row in rows
        ]

    @cached_property
    def buildings(self):
        return sorted(self.rows("buildings"), key=lambda row: row.fid)

    @cached_property
    def usable(self):
        return [row for row in self.buildings if row.shape]

    @cached_property
    def units(self):
        return sorted(
            (row for row in self.rows("boundaries") if row.shape),
            key=lambda row: row.boundary_id,
        )

    @cached_property
    def near(self):
        return plain.BruteForceIndex(self.usable)

    @cached_property
    def units_near(self):
        return plain.BruteForceIndex(self.units)

    @cache
    def units_at(self, point):
        return [
            unit
            for unit in self.units_near(*point, *point)
            if plain.contains(unit.shape, point)
        ]

    @cache
    def in_window(self, window):
        xmin, ymin, xmax, ymax = window = [
            max(-1e9, min(1e9, bound)) for bound in window
        ]
        return [
            b
            for b in self.near(*window)
            if plain.extent([b.box, window]) == tuple(window)
            or plain.meets(b.shape, [[plain.rectangle(xmin, ymin, xmax, ymax)]])
        ]

    @cached_property
    def windows(self):
        """Bounds of the valid query windows, keyed by window ID."""
        boxes = {
            w.window_id: (w.xmin, w.ymin, w.xmax, w.ymax)
            for w in self.rows("query_windows")
        }
        return {
            key: b
            for key, b in boxes.items()
            if len(plain.filter_finite(b)) == 4 and b[0] <= b[2] and b[1] <= b[3]
        }

    def events(self, kind):
        return list(
            {
                event.event_id: event
                for event in self.rows("map_events")
                if event.kind == kind
            }.values()
        )

    @cached_property
    def clicks(self):
        return [
            e
            for e in self.events("click")
            if len(plain.filter_finite([e.lon, e.lat])) == 2
            and abs(e.lon) <= 180
            and abs(e.lat) <= 85
        ]

    @cached_property
    def downloads(self):
        """Each downloaded GeoPackage paired with its parsed contents, or with None if it is corrupt."""
        return [
            (file, plain_files.read_geopackage(file.file_name, file.content))
            for file in self.rows("gpkg_files")
        ]

    @cached_property
    def links(self):
        return {code: url for code, _, _, url, _ in self.sql(MANIFEST_SQL)}

    @cached_property
    def archives(self):
        parsed = (
            (file, plain_files.read_pmtiles(file.content))
            for file in self.rows("tile_archives")
        )
        return [(file, archive) for file, archive in parsed if archive]

    @cached_property
    def file_units(self):
        units = []
        for file in self.rows("boundary_files"):
            try:
                features = json.loads(file.content)["features"]
            except (TypeError, ValueError, KeyError):
                continue
            country, level = file.file_name.removesuffix(".geojson").split("-")
            for i, feature in enumerate(features):
                geometry = feature["geometry"] or {}
                is_multi = geometry.get("type") == "MultiPolygon"
                coordinates = geometry.get("coordinates")
                shape = plain.validate_shape(
                    coordinates
                    if is_multi
                    else [coordinates] * (geometry.get("type") == "Polygon")
                )
                metadata = {
                    "country": country,
                    "admin_level": level,
                    "number": i,
                    "epsg": 4326,
                    "multi": is_multi,
                }
                units.append(
                    Feature(
                        **metadata,
                        properties=feature.get("properties") or {},
                        geom=geometry or None,
                        shape=shape,
                    )
                )
        return units


def get_zoom_for_area(area):
    return (
        math.ceil(round(9 + 0.5 * math.log2(2e7 / area), 9))
        if area and area > 0
        else None
    )


def get_areas_by_level(units):
    units_by_level = plain.group_by(
        units, lambda unit: (unit.country, unit.admin_level)
    )
    return {
        key: [
            plain.area(u.mercator) if u.shape else 0
            for u in level_units
            if u.geom is not None
        ]
        for key, level_units in units_by_level.items()
    }


def get_zoom_bands(units, countries):
    """Return the zoom range of each layer as ``{(country, layer): zooms}``."""
    areas, bands = get_areas_by_level(units), {}
    for country in {*countries, *(unit.country for unit in units)}:
        cutoffs = []
        for level in ("ADM1", "ADM2"):
            zoom = get_zoom_for_area(
                plain.min_max_mean(areas.get((country, level), []))[2]
            )
            if (
                zoom is not None
                and zoom <= 10
                and max(zoom, 0) > max(cutoffs, default=-1)
            ):
                cutoffs.append(max(zoom, 0))
        cutoffs = cutoffs or [10]
        for layer, low, high in zip(
            [*["ADM0", "ADM1"][: len(cutoffs)], "buildings"],
            [-1, *cutoffs],
            [*cutoffs, 17],
        ):
            bands[country, layer] = range(low + 1, high + 1)
    return bands


def read_flatgeobuf_files(tables):
    flatbuffers = pytest.importorskip("flatbuffers")
    files = (
        file
        for file in tables.rows("converted_files")
        if file.file_name.endswith(".fgb")
    )
    return [
        (file, plain_files.read_flatgeobuf(file.content, flatbuffers)) for file in files
    ]


def plan_layers(tables):
    """Return the zoom range and features for each (country, layer)."""
    bands = get_zoom_bands(
        tables.rows("boundaries"), (b.country for b in tables.buildings)
    )
    layers = plain.group_by(
        [*tables.usable, *tables.units],
        lambda f: (f.country, getattr(f, "admin_level", "buildings")),
    )
    return {key: (zooms, layers[key]) for key, zooms in bands.items()}


def get_unclipped_tile_features(features, zooms):
    """Yield (feature, tile, unclipped shape in tile coordinates) for buffered tiles within two units of its bbox."""
    for feature in features:
        for tile in (
            tile
            for z in zooms
            for tile in plain.candidate_tiles(feature.mercator, z, margin=82)
        ):
            yield feature, tile, plain.to_tile_coords(feature.mercator, *tile)


def intersects_buffered_tile(shape):
    return plain.meets([[plain.rectangle(-82, -82, 4178, 4178)]], shape)


def must_show(shape):
    return plain.area(plain.clipped(shape, 0, 4096)) >= 64


def capture_executed_plans(spark, action):
    """Run ``action`` and return the physical plans of all the queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    action()
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    )
    return [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]


def attributes(row):
    return tuple(getattr(row, name) for name in ATTRIBUTE_COLUMNS)


def get_tile_properties(row):
    values = zip(ATTRIBUTE_COLUMNS, attributes(row))
    return {
        name: value
        for name, value in values
        if value is not None and (name != "height" or math.isfinite(value))
    }


def parse_country_code(file_name):
    return file_name.split("-")[1].split(".")[0] if "-" in file_name else None


def snapshot_files(directory, pattern="*"):
    """Return the inode and mtime of each matching file, to detect whether a rerun modified it."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.rglob(pattern)
        if path.is_file()
    }


def read_report_column(report_dir, column="file_id"):
    return sorted(
        json.loads(line)[column]
        for path in report_dir.rglob("*.json")
        for line in path.read_text().splitlines()
    )


def read_geo_metadata(path):
    return json.loads(pq.read_metadata(path).metadata[b"geo"])


def assert_rows_equal(actual, expected, tolerance=1e-7):
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``, and NaN equals NaN."""

    def sort_key(row):
        return (
            [repr(value) for value, is_float in zip(row, float_mask) if not is_float],
            plain.filter_finite(v for v in row if type(v) is float),
        )

    def values_equal(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual, expected = list(map(tuple, actual)), list(map(tuple, expected))
    float_mask = [
        any(isinstance(value, float) for value in column) for column in zip(*actual)
    ]
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"found {actual_row!r:.600}\nexpected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_valid_polygons(spark, wkts):
    """Assert that all polygons are valid according to JTS, which is bundled with Spark."""
    jts = spark.sparkContext._jvm.org.locationtech.jts
    for start in range(0, len(wkts), 20_000):
        collection = jts.io.WKTReader().read(
            f"GEOMETRYCOLLECTION ({', '.join(wkts[start : start + 20_000])})"
        )
        error = jts.operation.valid.IsValidOp(collection).getValidationError()
        assert error is None, error.toString()
