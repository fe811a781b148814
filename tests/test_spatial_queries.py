"""Tests for bounding box queries and web map requests, checked against brute-force results."""

import math
import unicodedata

import numpy as np

from plinth.plans import viewer, windows
from plinth.streaming import map_usage
from tests import plain, plain_files
from tests.support import CITY_WINDOW, assert_rows_equal, snapshot_files


def find_clicked_buildings(data, click):
    point = plain.to_laea_europe(click.lon, click.lat)
    return [b for b in data.near(*point, *point) if plain.contains(b.shape, point)]


def test_filter_bbox(data):
    expected = (
        (b.fid, b.country, b.id, b.height, b.age, b.type)
        for b in data.in_window(CITY_WINDOW)
    )
    assert_rows_equal(data.run(windows.filter_bbox, CITY_WINDOW), expected)


def test_count_in_windows(data):
    buildings_by_window = {
        window_id: data.in_window(window) for window_id, window in data.windows.items()
    }
    stats_by_window = {
        window_id: (len(buildings), *plain.min_max_mean(b.height for b in buildings))
        for window_id, buildings in buildings_by_window.items()
    }
    expected = (
        (w.window_id, *stats_by_window.get(w.window_id, [None] * 4))
        for w in data.rows("query_windows")
    )
    assert_rows_equal(data.run(windows.count_in_windows), expected)


def test_window_summary(data):
    valid_windows = (
        w for w in data.rows("query_windows") if w.window_id in data.windows
    )
    windows_by_size = plain.group_by(
        valid_windows, lambda w: -1 if w.size_m is None else w.size_m
    )
    counts_by_size = {
        size: [len(data.in_window(data.windows[w.window_id])) for w in group]
        for size, group in windows_by_size.items()
    }
    expected = (
        (
            size,
            len(counts),
            counts.count(0),
            sum(counts) / len(counts),
            min(counts),
            max(counts),
        )
        for size, counts in counts_by_size.items()
    )
    assert_rows_equal(data.run(windows.window_summary), expected)


def test_window_benchmark(data):
    groups = plain.group_by(
        data.run(windows.window_benchmark), lambda row: (row.country, row.size_m)
    )
    buildings_by_country = plain.group_by(data.usable, lambda b: b.country)
    relative_offsets = []
    assert len(groups) == 3 * len(buildings_by_country)
    for (country, size), rows in groups.items():
        bounds = plain.extent(b.box for b in buildings_by_country[country])
        counts = [row.n_buildings for row in rows]
        assert sorted(row.draw for row in rows) == list(range(10))
        for row in rows:
            matches = data.in_window(
                (row.xmin, row.ymin, row.xmin + size, row.ymin + size)
            )
            assert row[3:7] == bounds and row.n_buildings == sum(
                b.country == country for b in matches
            )
            assert row[-3:] == (sum(counts) / 10, min(counts), max(counts))
            for window_min, low, high in zip(
                (row.xmin, row.ymin), bounds[:2], bounds[2:]
            ):
                assert low <= window_min <= max(low, high - size)
                relative_offsets += (
                    [(window_min - low) / (high - size - low)]
                    if high - size > low
                    else []
                )
    assert (
        abs(np.mean(relative_offsets) - 0.5) < 4 * (12 * len(relative_offsets)) ** -0.5
    )


def test_approx_counts_are_within_100m_tolerance_and_reuse_summary(data, tmp_path):
    x, y = np.array([b.centre for b in data.usable]).T

    def count_in_bbox(xmin, ymin, xmax, ymax, buffer_m):
        return (
            (x >= xmin - buffer_m)
            & (x <= xmax + buffer_m)
            & (y >= ymin - buffer_m)
            & (y <= ymax + buffer_m)
        ).sum()

    actual = dict(data.run(windows.approx_window_counts, tmp_path))
    assert actual.keys() == data.windows.keys()
    assert all(
        count_in_bbox(*window, -100) <= actual[window_id] <= count_in_bbox(*window, 100)
        for window_id, window in data.windows.items()
    )
    before = snapshot_files(tmp_path)
    assert (
        dict(data.run(windows.approx_window_counts, tmp_path)) == actual
        and snapshot_files(tmp_path) == before
    )


def test_pick_features(data):
    hits = ((click, find_clicked_buildings(data, click)) for click in data.clicks)
    expected = (
        (
            click.event_id,
            matches[0].fid,
            matches[0].height,
            matches[0].age,
            matches[0].type,
            len(matches),
        )
        for click, matches in hits
        if matches
    )
    assert_rows_equal(data.run(viewer.pick_features), expected)


def test_stream_building_picks(data):
    picks_by_fid = plain.group_by(
        (
            (matches[0], click)
            for click in data.clicks
            if (matches := find_clicked_buildings(data, click))
        ),
        lambda pick: pick[0].fid,
    )
    expected = (
        (
            fid,
            picks[0][0].country,
            len(picks),
            len({c.session_id for _, c in picks} - {None}),
        )
        for fid, picks in picks_by_fid.items()
    )
    assert_rows_equal(data.run(map_usage.stream_building_picks), expected)


def test_nearest_building(data):
    expected = []
    for click in data.clicks:
        x, y = plain.to_laea_europe(click.lon, click.lat)
        distances = {
            b.fid: plain.distance(b.shape, (x, y))
            for b in data.near(x - 51, y - 51, x + 51, y + 51)
        }
        min_distance = min(distances.values(), default=math.inf)
        tied_fids = [
            fid
            for fid, distance in distances.items()
            if distance <= min_distance + 0.001
        ]
        expected.append(
            (
                click.event_id,
                *(
                    (min(tied_fids), min_distance)
                    if min_distance <= 50
                    else (None, None)
                ),
            )
        )
    assert_rows_equal(data.run(viewer.nearest_building), expected, 1e-5)


def test_pick_boundaries(data):
    expected = (
        (
            click.event_id,
            level,
            units[0].boundary_id,
            units[0].shape_name,
            units[0].shape_iso,
            len(units),
        )
        for click in data.clicks
        for level, units in plain.group_by(
            data.units_at((click.lon, click.lat)), lambda unit: unit.admin_level
        ).items()
    )
    assert_rows_equal(data.run(viewer.pick_boundaries), expected)


def test_tiles_in_view(data):
    feature_counts = {}
    for _, archive in data.archives:
        for tile_id, (_, tile) in archive.tiles.items():
            if features := plain_files.read_tile(tile).get("buildings"):
                feature_counts[tile_id] = feature_counts.get(tile_id, 0) + len(features)
    tiles_by_zoom = plain.group_by(
        ((*plain.tile_id_to_zxy(key), n) for key, n in feature_counts.items()),
        lambda tile: tile[0],
    )
    expected = []
    for view in data.events("view"):
        if (
            len(
                plain.filter_finite(
                    [view.zoom, view.west, view.south, view.east, view.north]
                )
            )
            < 5
        ):
            continue
        if view.west <= view.east and view.south <= view.north:
            z = max(0, min(17, math.floor(view.zoom)))
            _, x0, y0 = plain.lonlat_to_tile(
                view.west, max(-85.05, min(85.05, view.north)), z
            )
            _, x1, y1 = plain.lonlat_to_tile(
                view.east, max(-85.05, min(85.05, view.south)), z
            )
            counts_in_view = [
                n for _, x, y, n in tiles_by_zoom[z] if x0 <= x <= x1 and y0 <= y <= y1
            ]
            expected.append(
                (
                    view.event_id,
                    z,
                    (x1 - x0 + 1) * (y1 - y0 + 1),
                    len(counts_in_view),
                    sum(counts_in_view),
                )
            )
    assert_rows_equal(data.run(viewer.tiles_in_view), expected)


def test_city_search(data):
    def normalize_text(text):
        return unicodedata.normalize("NFC", text or "").lower().strip(" ")

    named_units = [(normalize_text(unit.shape_name), unit) for unit in data.units]
    expected = []
    for search in data.events("search"):
        query = normalize_text(search.search_text)
        matches = sorted(
            (name != query, u.admin_level, u.boundary_id, u)
            for name, u in named_units
            if query and name.startswith(query)
        )
        expected += [
            (search.event_id, rank, u.boundary_id, u.shape_name, *u.box)
            for rank, (*_, u) in enumerate(matches[:5], 1)
        ]
    assert_rows_equal(data.run(viewer.city_search), expected)
