"""Edge-case tests for finding pairs of overlapping footprints."""

import itertools

import pytest
from pyspark.sql import functions as F

from plinth.operators import footprints
from plinth.operators.features import normalize_geometry
from tests import plain
from tests.support import assert_rows_equal, capture_executed_plans


def square(x, side=10):
    return plain.wkb([plain.rectangle(x, 0, x + side, side)])


def collect_overlap_pairs(spark, rows):
    buildings_df = normalize_geometry(
        spark.createDataFrame(rows, "fid bigint, id string, geom binary"), 3035
    )
    pairs_df = footprints.find_overlapping_pairs(buildings_df, "id")
    return pairs_df.select(
        "first.fid", "first.id", "second.fid", "second.id", "shared_area"
    ).collect()


# All rows are synthetic. The WKB in the "cut" row is intentionally truncated.
EDGE_CASE_ROWS = [
    *[(1, "a", square(0)), (2, None, square(0)), (3, "shifted", square(2))],
    *[(4, "twice", square(100)), (4, "twice", square(100)), (5, "b", square(101))],
    *[
        (None, "no fid", square(200)),
        (6, "c", square(200)),
        (7, "d", square(203)),
        (None, "alone", square(204)),
    ],
    *[(8, "here", square(300)), (8, "there", square(400)), (9, "e", square(304))],
    *[(10, "null", None), (11, "null", None), (12, "empty", b""), (13, "empty", b"")],
    *[
        (14, "cut", square(0)[:30]),
        (15, "flat", square(5, 0)),
        (16, "flat", square(5, 0)),
        (17, "wall", square(12)),
    ],
]
EDGE_CASE_PAIRS = [
    *[
        (1, "a", 2, None, 100.0),
        (1, "a", 3, "shifted", 80.0),
        (2, None, 3, "shifted", 80.0),
    ],
    *[(4, "twice", 5, "b", 90.0)] * 2,
    *[(None, "no fid", 7, "d", 70.0), (6, "c", 7, "d", 70.0)],
    *[(8, "here", 9, "e", 60.0), (8, "there", 9, "e", 60.0)],
]


def test_handles_nulls_duplicate_fids_and_invalid_geometry(spark, low_limits):
    assert_rows_equal(collect_overlap_pairs(spark, EDGE_CASE_ROWS), EDGE_CASE_PAIRS)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", None)], [(1, "a", square(0)), (2, "b", square(10))]]
)
def test_returns_no_pairs_without_overlaps(spark, rows):
    assert collect_overlap_pairs(spark, rows) == []


def test_handles_geometry_hash_collisions(spark, monkeypatch):
    n_queries = len(
        capture_executed_plans(
            spark, lambda: collect_overlap_pairs(spark, EDGE_CASE_ROWS)
        )
    )
    monkeypatch.setattr(F, "xxhash64", F.length)
    assert (
        len(
            capture_executed_plans(
                spark,
                lambda: assert_rows_equal(
                    collect_overlap_pairs(spark, EDGE_CASE_ROWS), EDGE_CASE_PAIRS
                ),
            )
        )
        > n_queries
    )


def test_duplicate_geometries_produce_each_pair_once(spark):
    fids = range(300)
    expected = ((a, None, b, None, 100.0) for a, b in itertools.combinations(fids, 2))
    assert_rows_equal(
        collect_overlap_pairs(spark, [(fid, None, square(0)) for fid in fids]), expected
    )
