"""Task count, not task size, scales with table size, and geometry is shuffled only when necessary."""

import re

import pytest

from plinth import tables
from plinth.operators.features import usable
from plinth.plans import overviews, prediction, quality, tile_budgets
from plinth.plans.windows import window_summary
from plinth.session import settings, stored
from tests import plain
from tests.support import Tables, assert_rows_equal, capture_executed_plans

N_HOUSES = 400
SMALL_TASKS_CONF = {"spark.plinth.maxTaskRows": N_HOUSES // 16}


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Create synthetic terraces of twenty attached houses each and one query window whose boundary crosses them."""
    folder = tmp_path_factory.mktemp("town")
    houses = []
    for fid in range(N_HOUSES):
        x = 4150000 + 15 * (fid % 20)
        y = 2700000 + 900 * (fid // 20)
        building_type = "non-" * (fid % 2) + "residential"
        geom = plain.wkb([plain.rectangle(x, y, x + 15, y + 12)])
        houses.append(
            (
                fid,
                "XME",
                "survey",
                str(fid),
                None,
                3.0 + fid % 7,
                1900 + fid % 90,
                building_type,
                geom,
            )
        )
    windows = [(1, 5000, 4150100.0, 2700005.0, 4155100.0, 2705005.0)]
    for name, rows in (("buildings", houses), ("query_windows", windows)):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return Tables(spark, folder)


def capture_shuffles(spark, action):
    """Run the action and return (columns, keys, partition count) for each hash or range shuffle in its plans."""
    pattern = r"\) Exchange\nInput ([^\n]*)\nArguments: (?:hash|range)partitioning\(([^\n]*), (\d+)\), "
    matches = re.findall(pattern, "\n".join(capture_executed_plans(spark, action)))
    return [
        (*(set(re.findall(r"(\w+)#", names)) for names in (columns, keys)), int(n))
        for columns, keys, n in matches
    ]


def test_coalesce_tiles_shuffles_footprints_once_for_all_zooms(town):
    actual = []
    shuffles = capture_shuffles(
        town.spark,
        lambda: actual.extend(town.run(tile_budgets.coalesce_tiles, budget=5)),
    )
    assert {"z" in columns for columns, _, _ in shuffles if "geometry" in columns} == {
        False
    }
    assert sum(row.n_merged for row in actual) == 7 * N_HOUSES
    with settings(
        town.spark, {"spark.plinth.maxGroupRows": 10, "spark.plinth.maxTaskRows": 500}
    ):
        assert_rows_equal(town.run(tile_budgets.coalesce_tiles, budget=5), actual)


def capture_stored_row_counts(monkeypatch, module, column):
    """Patch `module.stored` and return a list that collects the row count of each stored DataFrame with `column`."""

    def store_and_count(df, **options):
        stored_df = stored(df, **options)
        if column in stored_df.columns:
            row_counts.append(stored_df.count())
        return stored_df

    row_counts = []
    monkeypatch.setattr(module, "stored", store_and_count)
    return row_counts


def test_thinning_task_count_scales_with_building_count(town):
    expected = town.run(tile_budgets.thin_tiles, 5)
    actual = []
    with settings(
        town.spark, {"spark.plinth.maxTaskRows": 50, "spark.plinth.maxGroupRows": 25}
    ):
        shuffles = capture_shuffles(
            town.spark, lambda: actual.extend(town.run(tile_budgets.thin_tiles, 5))
        )
    assert_rows_equal(actual, expected)
    partition_counts = {n for columns, _, n in shuffles if "fid" in columns}
    assert sum(partition_counts) >= 7 * N_HOUSES / 50


@pytest.mark.parametrize(
    "job", [prediction.predict_height, prediction.predict_type, prediction.predict_year]
)
def test_neighbour_search_task_count_scales_with_building_count(town, job):
    expected = town.run(job)
    actual = []
    original_conf = town.spark.conf.getAll
    with settings(town.spark, SMALL_TASKS_CONF):
        shuffles = capture_shuffles(town.spark, lambda: actual.extend(town.run(job)))
    assert_rows_equal(actual, expected)
    assert {n for columns, _, n in shuffles if "cell_x" in columns} == {16}
    assert town.spark.conf.getAll == original_conf


def test_window_boundary_check_task_count_scales_with_building_count(town):
    actual = []
    with settings(town.spark, SMALL_TASKS_CONF):
        shuffles = capture_shuffles(
            town.spark, lambda: actual.extend(town.run(window_summary))
        )
    assert_rows_equal(actual, [(5000, 1, 0, 6.0 * 14, 6 * 14, 6 * 14)])
    assert min(n for columns, _, n in shuffles if "geometry" in columns) >= 16


def test_block_id_assignment_does_not_reshuffle_footprints(town):
    actual = []
    with settings(town.spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffles = capture_shuffles(
            town.spark, lambda: actual.extend(town.run(overviews.building_blocks))
        )
    assert_rows_equal(actual, ((fid, fid - fid % 20, 20) for fid in range(N_HOUSES)))
    assert {
        "geometry" in columns
        for columns, _, _ in shuffles
        if columns & {"component", "lowest"}
    } == {False}


def test_joining_overlaps_to_buildings_does_not_reshuffle_footprints(town):
    actual = []
    with settings(town.spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffles = capture_shuffles(
            town.spark, lambda: actual.extend(town.run(quality.overlapping_footprints))
        )
    assert actual == []
    assert {
        "geometry" in columns
        for columns, _, _ in shuffles
        if columns & {"id", "row", "shape"}
    } == {False}
