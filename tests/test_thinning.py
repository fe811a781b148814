"""Feature coalescing in dense tiles: results for edge-case rows and the number of footprint scans."""

import re

import pytest
from pyspark.sql import functions as F

from plinth import tables
from plinth.operators import groups
from plinth.plans.tile_budgets import coalesce_tiles
from plinth.session import settings
from tests import plain
from tests.support import Tables, assert_rows_equal, capture_executed_plans

SMALL_TASKS_CONF = {"spark.plinth.maxTaskRows": 100}
HOT_TILES_CONF = {**SMALL_TASKS_CONF, "spark.plinth.maxGroupRows": 15}
SLICED_TILES_CONF = {**SMALL_TASKS_CONF, "spark.plinth.maxGroupRows": 6}


def make_building_row(fid, country, x_offset):
    geom = plain.wkb(
        [plain.rectangle(4150000 + x_offset, 2700000, 4150010 + x_offset, 2700010)]
    )
    return (
        fid,
        country,
        "register",
        None,
        None,
        3.0 + fid if fid % 3 else None,
        None,
        None,
        geom,
    )


def make_tables(spark, folder, rows):
    spark.createDataFrame(rows, tables.SCHEMAS["buildings"]).write.parquet(
        str(folder / "buildings.parquet")
    )
    return Tables(spark, folder)


@pytest.fixture(scope="module")
def street(spark, tmp_path_factory):
    """Create synthetic buildings, including null countries, a duplicate row, a reused fid and null or empty WKB."""
    rows = [
        make_building_row(fid, "XME" if fid % 5 else None, 17 * fid)
        for fid in range(60)
    ]
    rows += [
        make_building_row(70, "XAL", 0),
        make_building_row(70, "XAL", 0),
        make_building_row(71, "XAL", 20),
        make_building_row(71, "XAL", 90_000),
    ]
    rows += [
        (*make_building_row(80 + i, "XME", 0)[:-1], geom)
        for i, geom in enumerate([None, b""])
    ]
    return make_tables(spark, tmp_path_factory.mktemp("street"), rows)


@pytest.mark.parametrize(
    "limits", [{}, SMALL_TASKS_CONF, HOT_TILES_CONF, SLICED_TILES_CONF]
)
def test_edge_case_rows_coalesce_identically_on_all_execution_paths(street, limits):
    expected = []
    for z in range(11, 18):
        buildings_by_tile = plain.group_by(
            street.usable,
            lambda b, z=z: (b.country, *plain.lonlat_to_tile(*b.lonlat_centre, z)[-2:]),
        )
        for tile, buildings in buildings_by_tile.items():
            merge_target = min(buildings, key=lambda b: (b.key, b.fid))
            expected.append(
                (
                    z,
                    merge_target.fid,
                    *tile,
                    merge_target.height,
                    len(buildings),
                    len(buildings),
                    100.0 * len(buildings),
                )
            )
    with settings(street.spark, limits):
        assert_rows_equal(street.run(coalesce_tiles, budget=1), expected)


def test_coalescing_empty_table_returns_no_rows(spark, tmp_path):
    assert make_tables(spark, tmp_path, []).run(coalesce_tiles) == []


def test_repartitioning_does_not_rescan_footprints(street):
    with settings(street.spark, SMALL_TASKS_CONF):
        plans = capture_executed_plans(
            street.spark, lambda: street.run(coalesce_tiles, budget=3)
        )
    assert ["rangepartitioning" in plan for plan in plans if "listagg" in plan] == [
        False
    ]


def test_hot_tiles_require_no_extra_scans(street):
    def run_and_count_scans(limits):
        rows = []
        with settings(street.spark, limits):
            plans = capture_executed_plans(
                street.spark, lambda: rows.extend(street.run(coalesce_tiles, budget=3))
            )
        return rows, len(re.findall(r"\) Scan parquet", "\n".join(plans)))

    (baseline_rows, n_baseline_scans), (hot_rows, n_hot_scans) = run_and_count_scans(
        SMALL_TASKS_CONF
    ), run_and_count_scans(HOT_TILES_CONF)
    assert_rows_equal(hot_rows, baseline_rows)
    assert n_hot_scans == n_baseline_scans


@pytest.mark.parametrize("most_placed", [100, 5])
def test_repartition_balanced_colocates_keys_and_separates_largest_groups(
    spark, monkeypatch, most_placed
):
    monkeypatch.setattr(groups, "_MOST_PLACED_GROUPS", most_placed)
    df = spark.range(800).selectExpr(
        "id", "if(id < 600, nullif(id DIV 120, 0), id DIV 5) AS key"
    )
    with settings(spark, SMALL_TASKS_CONF):
        repartitioned_df = groups.repartition_balanced(
            df, ["key"], 800, df.groupBy("key").count()
        )
    actual = repartitioned_df.select(
        "id", "key", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.id for row in actual) == list(range(800))
    assert (
        len({(row.key, row.task) for row in actual}) == 45
        and len({row.task for row in actual if row.id < 600}) == 5
    )
    if most_placed >= 45:
        assert (
            max(map(len, plain.group_by(actual, lambda row: row.task).values())) == 120
        )
