"""Tests for partitioning strategies and sort orders, checked against brute-force results."""

import hashlib
import math

import pyarrow.parquet as pq

from plinth import tables
from plinth.operators.features import clean_geometry
from plinth.plans import comparisons, partitioning
from plinth.sources.geoparquet import read_dataset
from tests import plain
from tests.support import CITY_WINDOW, assert_rows_equal, snapshot_files


def get_extent(buildings):
    return plain.extent(b.box for b in buildings if b.shape)


def find_region(data, building):
    matching_units = (
        (
            u
            for u in data.units_at(building.lonlat_centre)
            if (u.admin_level, u.country) == ("ADM1", building.country)
        )
        if building.shape
        else ()
    )
    return next(((u.boundary_id, u.shape_iso) for u in matching_units), (None, None))


def compute_hilbert_keys(data):
    bounds = get_extent(data.usable)
    return {b.fid: plain.hilbert_key(b.centre, bounds) for b in data.usable}


def count_scanned_chunks(data, layouts):
    for name, chunks in layouts.items():
        chunk_stats = [(get_extent(chunk), len(chunk)) for chunk in chunks]
        for window_id, window in data.windows.items():
            row_counts = [
                n_rows
                for bbox, n_rows in chunk_stats
                if plain.boxes_intersect(bbox, window)
            ]
            yield name, window_id, len(row_counts), sum(row_counts)


def test_partition_by_country_overwrites_only_target_partition(data, tmp_path):
    retained_by_country = plain.group_by(
        (
            b
            for b in data.buildings
            if b.country != "XBR" or "OTHER-LICENSE" not in b.source_name
        ),
        lambda b: b.country,
    )
    expected = (
        (
            country,
            len(buildings),
            plain.total(b.height for b in buildings),
            *get_extent(buildings),
        )
        for country, buildings in retained_by_country.items()
    )
    assert_rows_equal(
        data.run(partitioning.partition_by_country, tmp_path, relicensed="XBR"),
        expected,
    )

    root = tmp_path / "data"
    before = snapshot_files(root, "*.parquet")
    partitioning.overwrite_country_partition(
        clean_geometry(tables.buildings(data.spark, data.folder)).filter("fid IS NULL"),
        str(root),
        "XAL",
    )
    assert {
        path.parent.name
        for path, _ in before.items() ^ snapshot_files(root, "*.parquet").items()
    } == {"country=XAL"}
    assert {
        country
        for (country,) in read_dataset(data.spark, str(root))
        .select("country")
        .collect()
    } == retained_by_country.keys() - {"XAL"}


def test_partition_by_region(data, tmp_path):
    expected = [(b.fid, b.country, *find_region(data, b)) for b in data.buildings]
    assert_rows_equal(data.run(partitioning.partition_by_region, tmp_path), expected)
    assert len(list(tmp_path.glob("data/country=*/boundary_id=*"))) == len(
        {row[1:3] for row in expected}
    )


def test_sort_hilbert(data, tmp_path):
    hilbert_keys = compute_hilbert_keys(data)
    sorted_fids = sorted(
        (b.fid for b in data.buildings), key=lambda fid: hilbert_keys.get(fid, math.inf)
    )
    assert_rows_equal(
        data.run(partitioning.sort_hilbert, tmp_path),
        ((fid, hilbert_keys.get(fid), n) for n, fid in enumerate(sorted_fids)),
    )
    assert [
        fid
        for path in sorted(tmp_path.glob("data/*.parquet"))
        for fid in pq.read_table(path)["fid"].to_pylist()
    ] == sorted_fids


def test_quadtree_partitions(data, tmp_path):
    capacity = max(50, math.ceil(len(data.usable) / 256))

    def iter_leaves(buildings, depth):
        for cell, cell_buildings in plain.group_by(
            buildings, lambda b: tuple(v >> 23 - depth for v in b.metres)
        ).items():
            yield from (
                iter_leaves(cell_buildings, depth + 1)
                if len(cell_buildings) > capacity and depth < 23
                else [(depth, *cell, len(cell_buildings), *get_extent(cell_buildings))]
            )

    expected = list(iter_leaves(data.usable, 0))
    assert_rows_equal(data.run(partitioning.quadtree_partitions, tmp_path), expected)
    assert len(list(tmp_path.glob("data/square=*"))) == len(expected)


def test_kdtree_partitions(data):
    partitions = [data.usable]
    for level in range(6):
        sorted_partitions = (
            sorted(part, key=lambda b: (b.centre[level % 2], b.fid))
            for part in partitions
        )
        partitions = [
            half
            for part in sorted_partitions
            for half in (part[: (len(part) + 1) // 2], part[(len(part) + 1) // 2 :])
        ]
    expected = (
        (n, len(part), min(b.fid for b in part), *get_extent(part))
        for n, part in enumerate(partitions)
        if part
    )
    assert_rows_equal(data.run(partitioning.kdtree_partitions), expected)


def test_partitioning_comparison(data):
    partition_keys = {
        "single": lambda b: 0,
        "country": lambda b: b.country,
        "region": lambda b: (b.country, find_region(data, b)),
    }
    layouts = {
        name: plain.group_by(data.usable, key_fn).values()
        for name, key_fn in partition_keys.items()
    }
    assert_rows_equal(
        data.run(comparisons.partitioning_comparison),
        count_scanned_chunks(data, layouts),
    )


def test_ordering_comparison(data):
    hilbert_keys = compute_hilbert_keys(data)
    layouts = {}
    sort_keys = {
        "source": lambda b: 0,
        "shuffled": lambda b: hashlib.md5(str(b.fid).encode()).hexdigest(),
        "hilbert": lambda b: hilbert_keys[b.fid],
    }
    for name, key_fn in sort_keys.items():
        groups = plain.group_by(
            enumerate(sorted(data.usable, key=key_fn)),
            lambda pair: 256 * pair[0] // len(data.usable),
        )
        layouts[name] = [[b for _, b in group] for group in groups.values()]
    assert_rows_equal(
        data.run(comparisons.ordering_comparison), count_scanned_chunks(data, layouts)
    )


def test_format_benchmark(data, tmp_path):
    actual = data.run(comparisons.format_benchmark, tmp_path, CITY_WINDOW)
    expected = []
    for country, buildings in plain.group_by(
        data.buildings, lambda b: b.country
    ).items():
        n_in_window = sum(b.country == country for b in data.in_window(CITY_WINDOW))
        stats = (
            len(buildings),
            *plain.min_max_mean(b.height for b in buildings),
            n_in_window,
        )
        expected += [
            (country, name, *stats)
            for name in ("gpkg", "plain parquet", "sorted parquet")
        ]
        expected.append((country, "zipped gpkg", *[None] * 5))
    assert_rows_equal(((*row[:2], *row[4:]) for row in actual), expected)
    rows_by_format = {row.format: row for row in actual if row.country == "XME"}
    gpkg_size, zipped_size = (
        sum(path.stat().st_size for path in tmp_path.glob(f"{name}/XME.*"))
        for name in ("gpkg", "zipped")
    )
    assert (
        rows_by_format["gpkg"][2:4] == (gpkg_size / 2**20, 0)
        and rows_by_format["zipped gpkg"].pct_smaller
        == 100 * (gpkg_size - zipped_size) / gpkg_size
    )
