"""Clipped geometries and encoded tiles match the exact geometry within tolerance."""

import gzip
import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth import tables
from plinth.operators.features import reproject
from plinth.plans import conversion, tile_budgets, tile_building
from plinth.session import settings
from tests import plain, plain_files
from tests.support import (
    Feature,
    assert_rows_equal,
    assert_valid_polygons,
    get_unclipped_tile_features,
    intersects_buffered_tile,
    must_show,
    plan_layers,
    snapshot_files,
    get_tile_properties,
)


def assert_area_close(shape, area):
    clipped_shape = plain.clipped(shape)
    assert abs((area or 0) - plain.area(clipped_shape)) <= 2 * plain.perimeter(
        clipped_shape
    )
    assert area is None or intersects_buffered_tile(shape)


def test_tile_geometry(data):
    actual = {row[:4]: row for row in data.run(tile_building.tile_geometry)}
    assert_valid_polygons(data.spark, [row.wkt for row in actual.values()])
    for b, tile, shape in get_unclipped_tile_features(data.usable, range(11, 18)):
        if row := actual.pop((b.fid, *tile), None):
            actual_shape = plain.from_wkt(row.wkt)
            assert all(
                -80 <= value <= 4176 and type(value) is int
                for point in plain.points(actual_shape)
                for value in point
            )
            assert all(
                plain.ring_area(ring) * (-1 if i else 1) > 0
                for polygon in actual_shape
                for i, ring in enumerate(polygon)
            )
            assert row.area == plain.area(actual_shape)
            assert (
                max(
                    plain.distance_to_clipped_shape(shape, point)
                    for point in plain.points(actual_shape)
                )
                <= 2
            )
        if len(plain.points(shape)) > 50 or not plain.self_crossing(b.shape):
            assert_area_close(shape, row and row.area)
    assert not actual


def test_repaired_tile_polygons_are_valid_in_all_layers(data):
    actual = data.run(tile_building.repair_tile_polygons)
    assert_valid_polygons(data.spark, [row.wkt for row in actual])
    assert {row.layer for row in actual} == {"ADM0", "ADM1", "buildings"}
    self_intersecting_fids = {
        b.fid
        for b in data.usable
        if len(plain.points(b.shape)) < 50 and plain.self_crossing(b.shape)
    }
    assert self_intersecting_fids and self_intersecting_fids <= {
        row.feature_id for row in actual if row.repaired and row.layer == "buildings"
    }
    areas = {
        (row.feature_id, row.z, row.x, row.y): row.area
        for row in actual
        if row.layer == "buildings"
    }
    simple_buildings = (
        b
        for b in data.usable
        if len(plain.points(b.shape)) < 50 and b.fid not in self_intersecting_fids
    )
    for b, tile, shape in get_unclipped_tile_features(simple_buildings, [17]):
        assert_area_close(shape, areas.get((b.fid, *tile)))


def test_build_tiles_is_correct_and_idempotent(data, tmp_path):
    actual = {row[:4]: row for row in data.run(tile_building.build_tiles, tmp_path)}
    min_counts = Counter()
    max_counts = Counter()
    actual_counts = Counter()
    for (country, layer), (zooms, features) in plan_layers(data).items():
        for b, tile, shape in get_unclipped_tile_features(
            features, zooms if layer == "buildings" else ()
        ):
            key = (country, *tile), frozenset(get_tile_properties(b).items())
            min_counts[key] += must_show(shape)
            max_counts[key] += intersects_buffered_tile(shape)
    for tile_key, row in actual.items():
        ((layer, features),) = plain_files.read_tile(row.data).items()
        assert (layer, row.n_features, row.tile_id) == (
            "buildings",
            len(features),
            plain.tile_id(*tile_key[1:]),
        )
        actual_counts.update(
            (tile_key, frozenset(properties.items())) for properties, _ in features
        )
    assert min_counts <= actual_counts <= max_counts

    archive = plain_files.read_pmtiles((tmp_path / "archives/XME.pmtiles").read_bytes())
    zooms, features = plan_layers(data)["XME", "buildings"]
    assert {key: tile for key, (_, tile) in archive.tiles.items()} == {
        r.tile_id: r.data for r in actual.values() if r.country == "XME"
    }
    assert np.allclose(
        archive.bounds,
        plain.extent(plain.box(b.lonlat) for b in features),
        rtol=0,
        atol=1e-7,
    )
    assert (
        archive.zooms == (zooms[0], 17)
        and archive.metadata["vector_layers"][0]["fields"]["height"] == "Number"
    )
    files_before = snapshot_files(tmp_path, "*.pmtiles")
    assert_rows_equal(data.run(tile_building.build_tiles, tmp_path), actual.values())
    assert snapshot_files(tmp_path, "*.pmtiles") == files_before


def test_boundary_tiles(data):
    actual = {row[:4]: row for row in data.run(tile_building.boundary_tiles)}
    for (_, layer), (zooms, features) in plan_layers(data).items():
        for boundary, tile, shape in get_unclipped_tile_features(
            features, zooms if layer != "buildings" else ()
        ):
            row = actual.pop((boundary.boundary_id, *tile), None)
            assert_area_close(shape, row and row.area)
            assert row is None or (row.layer, row.shape_name) == (
                layer,
                boundary.shape_name,
            )
    assert not actual


def test_fit_tile_bytes(data):
    tiles = plain.group_by(
        (
            (plain.lonlat_to_tile(*b.lonlat_centre, z), b)
            for b in data.usable
            for z in range(11, 18)
        ),
        lambda pair: pair[0],
    )
    actual = data.run(tile_budgets.fit_tile_bytes, 4000)
    distances_by_retention = {True: [], False: []}
    assert_rows_equal(
        (row[:4] for row in actual),
        ((*tile, len(group)) for tile, group in tiles.items()),
    )
    for row in actual:
        buildings = [b for _, b in tiles[row[:3]]]
        retained_counts = Counter(
            frozenset(p.items())
            for p, _ in plain_files.read_tile(gzip.decompress(row.data))["buildings"]
        )
        assert len(row.data) <= 4000 and retained_counts.total() == row.n_kept
        assert retained_counts <= Counter(
            frozenset(get_tile_properties(b).items()) for b in buildings
        )
        if row.full_bytes <= 4000:
            assert len(row.data) == row.full_bytes
        elif all(len(b.id_source or "") + len(b.geom) < 900 for b in buildings):
            assert len(row.data) >= 2000
        if row.full_bytes > 4000 and 1 < len(buildings) < 500:
            for b in buildings:
                nearest_distance = min(
                    math.dist(b.centre, other.centre)
                    for other in buildings
                    if other is not b
                )
                distances_by_retention[
                    frozenset(get_tile_properties(b).items()) in retained_counts
                ].append(nearest_distance)
    assert np.median(distances_by_retention[False]) < np.median(
        distances_by_retention[True]
    )
    assert_rows_equal(data.run(tile_budgets.fit_tile_bytes, 4000), actual)


def test_tile_within_byte_limit_retains_all_buildings_regardless_of_count(
    spark, tmp_path
):
    footprint_wkb = plain.wkb([plain.rectangle(4150000, 2700000, 4150020, 2700020)])
    buildings_df = spark.range(210_000).select(
        F.col("id").alias("fid"),
        F.lit("XME").alias("country"),
        F.lit(footprint_wkb).alias("geom"),
    )
    buildings_df.write.parquet(str(tmp_path / "buildings.parquet"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tile_budgets, "BUILDING_ZOOMS", (14, 14))
        (tile,) = tile_budgets.fit_tile_bytes(spark, str(tmp_path)).collect()
    assert (tile.n_input, tile.n_kept, tile.full_bytes) == (
        210_000,
        210_000,
        len(tile.data),
    )


@pytest.mark.parametrize("max_bytes", [4000, 600])
def test_generalised_tiles_account_for_every_shape(data, tmp_path, max_bytes):
    actual = data.run(
        tile_building.generalise_tileset, tmp_path, max_features=20, max_bytes=max_bytes
    )
    input_counts = Counter()
    tiny_areas = plain.group_by([], None)
    large_shapes = plain.group_by([], None)
    for (country, layer), (zooms, features) in plan_layers(data).items():
        for b, z in ((b, z) for b in features for z in zooms if layer == "buildings"):
            tiles = plain.candidate_tiles(b.mercator, z)
            area = (
                plain.area(b.mercator) * (4096 * 2**z / plain.EARTH_CIRCUMFERENCE) ** 2
            )
            if is_tiny := b.area > 0 and area < 4:
                tiny_areas[country, *plain.lonlat_to_tile(*b.lonlat_centre, z)].append(
                    area
                )
            for tile in tiles:
                input_counts[country, *tile] += 1
                large_shapes[country, *tile] += (
                    [] if is_tiny else [plain.to_tile_coords(b.mercator, *tile)]
                )
    assert {row[:4]: row.n_input for row in actual} == input_counts
    for row in actual:
        assert (
            row.n_tiny == len(tiny_areas[row[:4]])
            and abs(row.n_squares - sum(tiny_areas[row[:4]]) / 4) <= 0.51
        )
        assert row.n_shapes == row.n_features + row.n_merged + row.n_dropped
        assert (
            sum(map(must_show, large_shapes[row[:4]]))
            <= row.n_shapes - row.n_squares
            <= len(large_shapes[row[:4]])
        )
        features = (
            plain_files.read_tile(gzip.decompress(row.data))["buildings"]
            if row.data
            else []
        )
        assert (
            len(features) == row.n_features <= 20 and len(row.data or b"") <= max_bytes
        )
        if row.n_dropped:
            assert row.n_features <= 1
            assert len(row.data or b"") >= max_bytes / 2 or row.n_shapes < 30
            continue
        areas = [plain.ring_area(ring) for _, rings in features for ring in rings]
        assert (
            areas.count(4) >= row.n_squares
            and sum(area > 0 for area in areas) >= row.n_shapes
        )
        clipped_shapes = [plain.clipped(shape) for shape in large_shapes[row[:4]]]
        assert sum(areas) >= 4 * row.n_squares + sum(
            max(plain.area(s) - 2 * plain.perimeter(s), 0) for s in clipped_shapes
        )
    assert any(row.n_merged for row in actual) and any(row.n_squares for row in actual)
    thinned_df = data.spark.read.parquet(
        *map(str, tmp_path.glob("archives/_thinned/*/*/*.parquet"))
    )
    assert thinned_df.count() == sum(row.n_features < row.n_shapes for row in actual)
    if max_bytes == 4000:
        with settings(data.spark, {"spark.plinth.maxGroupRows": 10**6}):
            assert_rows_equal(
                data.run(
                    tile_building.generalise_tileset,
                    max_features=20,
                    max_bytes=max_bytes,
                ),
                actual,
            )
        assert_rows_equal(data.run(tile_building.generalise_tileset, tmp_path), actual)
    else:
        assert any(row.n_dropped for row in actual)


def test_tile_converted_files_extends_max_zoom_until_no_thinning_is_needed(
    data, tmp_path
):
    rows = conversion.read_converted(
        tables.load(data.spark, data.folder, "converted_files")
    ).rows.collect()
    features = (
        Feature(country=row.country, epsg=row.epsg, shape=plain.parse(row.geometry))
        for row in rows
    )
    expected = []
    for country, country_features in plain.group_by(
        (f for f in features if f.shape), lambda f: f.country
    ).items():
        centres = (
            plain.to_laea_europe(*f.centre) if f.epsg == 4326 else f.centre
            for f in country_features
        )
        points = sorted(
            {tuple(map(math.floor, centre)) for centre in centres},
            key=lambda point: plain.hilbert(*point, 23),
        )
        log_distances = [math.log2(math.dist(a, b)) for a, b in pairwise(points)]
        estimated_zoom = max(
            11,
            (
                math.ceil(
                    math.log2(8 * plain.EARTH_CIRCUMFERENCE / 4096)
                    - np.mean(log_distances)
                )
                if log_distances
                else 0
            ),
        )
        counts = {
            z: Counter(
                tile
                for f in country_features
                for tile in plain.candidate_tiles(f.mercator, z)
            )
            for z in range(11, 23)
        }
        max_zoom = next(
            (z for z in range(estimated_zoom, 22) if max(counts[z].values()) <= 20), 22
        )
        expected += [
            (country, *tile, estimated_zoom, max_zoom, n)
            for z in range(11, max_zoom + 1)
            for tile, n in counts[z].items()
        ]
    actual = data.run(tile_building.tile_converted_files, tmp_path, budget=20)
    assert_rows_equal((row[:7] for row in actual), expected)
    for row in actual:
        assert (
            len(plain_files.read_tile(row.data or b"").get("buildings", []))
            == row.n_features
            <= min(row.n_input, 20)
        )
    archive = plain_files.read_pmtiles(
        (tmp_path / f"archives/{actual[0].country}.pmtiles").read_bytes()
    )
    assert archive.zooms == (11, actual[0].max_zoom)
    fixed_zoom_rows = data.run(
        tile_building.tile_converted_files,
        tmp_path,
        min_zoom=14,
        max_zoom=15,
        overwrite=True,
    )
    assert {row.z for row in fixed_zoom_rows} == {14, 15}
