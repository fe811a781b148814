"""Compare zoom plans, tile covers and thinning with brute-force reference implementations."""

import math
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from plinth.plans import tile_budgets, tile_planning
from tests import plain
from tests.support import (
    Tables,
    assert_rows_equal,
    get_areas_by_level,
    plan_layers,
    get_zoom_for_area,
)


def reference_thinning(data):
    """Yield (country, tile, buildings in Hilbert order, retained fids) for each country and tile."""
    for z in range(11, 18):
        for (country, tile), buildings in plain.group_by(
            data.usable,
            lambda b: (b.country, plain.lonlat_to_tile(*b.lonlat_centre, z)),
        ).items():
            buildings = sorted(buildings, key=lambda b: (b.key, b.fid))
            gaps = [(-math.inf, buildings[0].fid)] + [
                (a.key - b.key, b.fid) for a, b in pairwise(buildings)
            ]
            yield country, tile, buildings, {fid for _, fid in sorted(gaps)[:20]}


def test_mean_area(data):
    area_stats = {
        key: (len(areas), plain.min_max_mean(areas)[2])
        for key, areas in get_areas_by_level(data.rows("boundaries")).items()
    }
    assert_rows_equal(
        data.run(tile_planning.mean_area),
        (
            (*key, n, mean, get_zoom_for_area(mean))
            for key, (n, mean) in area_stats.items()
        ),
        1e-3,
    )


def test_zoom_bands(data):
    expected = (
        (*key, zooms[0], zooms[-1], len(features))
        for key, (zooms, features) in plan_layers(data).items()
    )
    assert_rows_equal(data.run(tile_planning.zoom_bands), expected)


def test_tile_cover(data):
    candidates = (
        ((*key, *tile), len(plain.points(f.shape)))
        for key, (zooms, features) in plan_layers(data).items()
        for f in features
        for z in zooms
        for tile in plain.candidate_tiles(f.mercator, z)
    )
    tiles = plain.group_by(candidates, lambda pair: pair[0])
    assert_rows_equal(
        data.run(tile_planning.tile_cover),
        (
            (*tile, len(group), sum(n for _, n in group))
            for tile, group in tiles.items()
        ),
    )


def test_guess_max_zoom(data):
    expected = []
    for country, buildings in plain.group_by(data.usable, lambda b: b.country).items():
        points = [point for _, point in sorted({(b.key, b.metres) for b in buildings})]
        log_distances = [math.log(math.dist(a, b)) for a, b in pairwise(points)]
        spacing = (
            math.exp(sum(log_distances) / len(log_distances)) if log_distances else None
        )
        zoom = spacing and next(
            z for z in range(23) if 40075016.686 / (4096 * 2**z) <= spacing / 8
        )
        expected.append((country, len(points), spacing, zoom))
    assert_rows_equal(data.run(tile_planning.guess_max_zoom), expected)


def test_extend_zooms(data):
    expected = []
    for country, buildings in plain.group_by(data.usable, lambda b: b.country).items():
        for z in range(14, 23):
            counts = Counter(
                plain.lonlat_to_tile(*b.lonlat_centre, z) for b in buildings
            ).values()
            if max(counts) <= 20:
                break
        expected.append((country, z, len(counts), max(counts), max(counts) <= 20))
    assert_rows_equal(data.run(tile_planning.extend_zooms, budget=20), expected)


def test_estimated_tile_counts(data):
    groups = {**plain.group_by(data.usable, lambda b: b.country), "*": data.usable}
    actual = data.run(tile_planning.approx_tile_counts)
    assert_rows_equal(
        (row[:3] for row in actual),
        (
            (name, z, len(buildings))
            for name, buildings in groups.items()
            for z in range(18)
        ),
    )
    for country, z, _, estimate in actual:
        exact_count = len(
            {plain.lonlat_to_tile(*b.lonlat_centre, z) for b in groups[country]}
        )
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_estimated_tile_counts_ignore_duplicates_and_row_order(data, tmp_path):
    buildings = pq.read_table(f"{data.folder}/buildings.parquet")
    pq.write_table(
        pa.concat_tables([buildings[::-1], buildings[::3]]),
        tmp_path / "buildings.parquet",
    )
    expected, actual = (
        dataset.run(tile_planning.approx_tile_counts)
        for dataset in (data, Tables(data.spark, tmp_path))
    )
    assert {row[:2]: row.est_tiles for row in expected} == {
        row[:2]: row.est_tiles for row in actual
    }


def test_thin_tiles(data):
    expected = (
        (z, fid, country, x, y, len(buildings))
        for country, (z, x, y), buildings, retained_fids in reference_thinning(data)
        for fid in retained_fids
    )
    assert_rows_equal(data.run(tile_budgets.thin_tiles, budget=20), expected)


def test_coalesce_tiles(data, tmp_path):
    expected = []
    for country, (z, x, y), buildings, retained_fids in reference_thinning(data):
        for b in buildings:
            if b.fid in retained_fids:
                expected.append([z, b.fid, country, x, y, b.height, 0, 0, 0])
            expected[-1][-3:] = (
                total + increment
                for total, increment in zip(
                    expected[-1][-3:], (1, len(b.shape), b.area)
                )
            )
    assert_rows_equal(
        data.run(tile_budgets.coalesce_tiles, tmp_path, budget=20), expected
    )
    written_shapes = pq.read_table(tmp_path / "features", filters=[("z", "=", 11)])[
        "geometry"
    ].to_pylist()
    assert sorted(p for shape in written_shapes for p in plain.parse(shape)) == sorted(
        p for b in data.usable for p in b.shape
    )


def test_reduce_tiny_polygons(data, tmp_path):
    areas = (
        (
            (country, *plain.lonlat_to_tile(*b.lonlat_centre, z)),
            plain.area(b.mercator) * (4096 * 2**z / plain.EARTH_CIRCUMFERENCE) ** 2,
        )
        for (country, layer), (zooms, features) in plan_layers(data).items()
        if layer == "buildings"
        for b in features
        if b.area > 0
        for z in zooms
    )
    tiny_areas_by_tile = plain.group_by(
        (pair for pair in areas if pair[1] < 4), lambda pair: pair[0]
    )
    actual = data.run(tile_budgets.reduce_tiny_polygons, tmp_path)
    assert_rows_equal(
        (row[:-1] for row in actual),
        (
            (*tile, len(group), sum(a for _, a in group))
            for tile, group in tiny_areas_by_tile.items()
        ),
        1e-4,
    )
    assert all(abs(row.n_squares - row.tiny_area / 4) <= 1 for row in actual)
    squares = pq.read_table(tmp_path / "squares").to_pylist()
    buildings_by_fid = {b.fid: b for b in data.usable}
    assert len(squares) == sum(row.n_squares for row in actual) > 0
    for square in squares:
        b, shape = buildings_by_fid[square["fid"]], plain.from_wkt(square["wkt"])
        (((expected_centre,),),) = plain.to_tile_coords(
            [[[plain.to_mercator(*b.lonlat_centre)]]],
            square["z"],
            square["x"],
            square["y"],
        )
        assert (
            plain.area(shape) == 4
            and math.dist(plain.centre(shape), expected_centre) < 1
            and square["id"] == b.id
        )
