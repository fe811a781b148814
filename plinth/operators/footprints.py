"""Spatial self-joins of footprints, in metres, to find blocks of attached buildings and duplicates.

Every join starts from ``build_footprint_index``, which deduplicates identical geometries.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import unpack
from plinth.functions.geometry import meets, overlap
from plinth.functions.values import (
    BBOX_FIELDS,
    bboxes_intersect,
    centre,
    aggregate_bbox,
)
from plinth.operators.box_join import box_join, cell_index, longest_side
from plinth.operators.components import with_component
from plinth.operators.features import deduplicate_geometries
from plinth.operators.groups import find_large_groups, join_group_values
from plinth.session import (
    limit,
    scoped_shuffle_partitions,
    stored,
    materialize_for_join,
    stored_with,
    task_count,
)

CELL_METRES = 64.0
_AREA_TOLERANCE = 1e-9
_COPIES_PER_SALT = 128
_OTHER_SIDE_ALIASES = (
    "fid AS other_fid",
    "geometry AS other_geometry",
    "bbox AS other_bbox",
)

# Filters a DataFrame of footprint pairs to those that satisfy a spatial predicate.
PairFilter = Callable[[DataFrame], DataFrame]


def build_footprint_index(buildings: DataFrame, *attributes: str) -> DataFrame:
    """Return each distinct usable geometry with its ``bbox``, ``n_copies``, and the lowest ``fid`` and its attributes."""
    attribute_aggs = [F.min_by(name, "fid").alias(name) for name in attributes]
    return stored(
        deduplicate_geometries(
            buildings,
            F.min("fid").alias("fid"),
            F.count("*").alias("n_copies"),
            *attribute_aggs,
        )
    )


def blocks(buildings: DataFrame) -> DataFrame:
    """Label each usable building with the lowest fid and size of its connected component of intersecting footprints."""
    return _assign_groups(buildings, _filter_intersecting).toDF(
        "fid", "block_fid", "block_size"
    )


def find_duplicate_groups(buildings: DataFrame, share: float = 0.5) -> DataFrame:
    """Return buildings that overlap another by ``share``, with the lowest fid and size of their transitive group."""
    return _assign_groups(
        buildings, partial(_filter_overlapping, share=share), alone_too=False
    ).toDF("fid", "kept_fid", "group_size")


def find_overlapping_pairs(
    buildings: DataFrame, *attributes: str, share: float = 0.5
) -> DataFrame:
    """Return building pairs (``first``, ``second``) whose ``shared_area`` is at least ``share`` of the smaller area.

    Areas are computed once per pair of distinct geometries, but n duplicates produce n(n-1)/2 output pairs,
    which salting spreads across tasks. ``find_duplicate_groups`` needs only one row per building.
    """
    index = build_footprint_index(buildings)
    candidates = _find_candidate_pairs(index).unionByName(
        _pair_with_self(index.filter("n_copies > 1"))
    )
    overlaps = stored(
        _filter_overlapping(candidates, share).selectExpr(
            "fid AS a", "other_fid AS b", "shared_area"
        )
    )

    shapes, members = _materialize_paired_shapes(buildings, attributes, index, overlaps)
    salts = shapes.selectExpr(
        "shape AS b", "explode(sequence(0L, n_salts - 1)) AS salt"
    )
    salted_left = overlaps.join(salts, "b").join(
        members.selectExpr("shape AS a", "row AS one"), "a"
    )
    salted_left = salted_left.repartition(
        task_count(buildings.sparkSession), "b", "salt"
    )
    pairs = salted_left.join(members.toDF("b", "other", "salt"), ["b", "salt"]).filter(
        "a != b OR one.fid < other.fid"
    )
    return pairs.selectExpr(
        "least(one, other) AS first", "greatest(one, other) AS second", "shared_area"
    )


def _materialize_paired_shapes(
    buildings: DataFrame, attributes: Sequence[str], index: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the shapes that appear as ``a`` or ``b`` in ``pairs``, and the buildings with those shapes.

    Buildings are joined to shapes on a hash to avoid shuffling geometries. If more buildings match than
    the index counted, there is a hash collision, and the join is retried on the full geometry.
    """
    shape_ids = (
        pairs.selectExpr("explode(array(a, b)) AS shape").distinct().hint("merge")
    )
    index = index.withColumns(
        {"shape": F.col("fid"), "n_salts": F.ceil(F.col("n_copies") / _COPIES_PER_SALT)}
    )
    building_rows = buildings.filter("geometry IS NOT NULL").withColumn(
        "row", F.struct("fid", *attributes)
    )
    for join_key in (
        F.xxhash64("geometry").alias("key"),
        F.col("geometry").alias("key"),
    ):
        shapes = index.select(join_key, "shape", "n_copies", "n_salts").join(
            shape_ids, "shape", "left_semi"
        )
        shapes, expected = stored_with(shapes, n=F.sum("n_copies"))
        members = building_rows.select(join_key, "row").join(
            shapes.hint("merge"), "key"
        )
        members = members.selectExpr(
            "shape", "row", "pmod(xxhash64(row.fid), n_salts) AS salt"
        )
        members, actual = stored_with(members, n=F.count("*"))
        if actual["n"] == (expected["n"] or 0):
            break
    return shapes, members


def _filter_intersecting(pairs: DataFrame) -> DataFrame:
    return pairs.filter(bboxes_intersect("bbox", "other_bbox")).filter(
        meets("geometry", "other_geometry")
    )


def _filter_overlapping(pairs: DataFrame, share: float) -> DataFrame:
    for axis in "xy":
        lower_bounds, upper_bounds = (
            f"bbox.{axis}{bound}, other_bbox.{axis}{bound}" for bound in ("min", "max")
        )
        pairs = pairs.filter(f"least({upper_bounds}) > greatest({lower_bounds})")
    with_areas = pairs.select("*", unpack(overlap("geometry", "other_geometry")))
    return with_areas.filter(
        f"shared_area > {_AREA_TOLERANCE}d AND shared_area >= {share}d * smaller_area - {_AREA_TOLERANCE}d"
    )


def _assign_groups(
    buildings: DataFrame, pair_filter: PairFilter, alone_too: bool = True
) -> DataFrame:
    """Label each usable building with the lowest fid and size of its connected component under ``pair_filter``.

    Once the edges are built, only duplicated geometries are retained, as the join key for finding their copies.
    """
    with scoped_shuffle_partitions(buildings.sparkSession, buildings.count()):
        index = build_footprint_index(buildings)
        duplicated = F.when(F.col("n_copies") > 1, F.struct("geometry", "bbox")).alias(
            "copied"
        )
        shapes = stored(
            with_component(
                index.select("fid", "n_copies", duplicated),
                "fid",
                _build_spanning_edges(index, pair_filter),
            )
        )
        component_stats = shapes.groupBy("component").agg(
            F.min("fid").alias("lowest"), F.sum("n_copies").alias("size")
        )
        shapes = join_group_values(shapes, component_stats, ["component"]).select(
            "fid", "lowest", "size", "copied"
        )
        shapes = stored(shapes if alone_too else shapes.filter("size > 1"))
        duplicates = shapes.filter("copied IS NOT NULL").select(
            "fid", "lowest", "size", "copied.*"
        )
        if not alone_too:
            duplicates = pair_filter(_pair_with_self(duplicates))
        duplicates = buildings.join(
            materialize_for_join(duplicates.select("geometry", "lowest", "size")),
            "geometry",
        )
        return (
            shapes.filter("copied IS NULL")
            .drop("copied")
            .union(stored(duplicates.select("fid", "lowest", "size")))
        )


def _build_spanning_edges(index: DataFrame, pair_filter: PairFilter) -> DataFrame:
    """Build enough edges between footprints to connect every component, without necessarily listing all pairs.

    In dense grid cells, near-duplicates are first clustered at linear cost, and then only
    footprints from different clusters are compared.
    """
    gridded = index.withColumns(
        {f"_{axis}": F.floor(centre(axis) / CELL_METRES) for axis in "xy"}
    )
    dense_cells = find_large_groups(
        gridded, ["_x", "_y"], math.isqrt(limit(index.sparkSession, "maxGroupRows"))
    )
    if dense_cells is None:
        return pair_filter(_find_candidate_pairs(index)).selectExpr(
            "fid AS a", "other_fid AS b"
        )

    members = stored(
        with_component(
            index,
            "fid",
            _build_near_duplicate_edges(
                gridded.join(dense_cells, ["_x", "_y"], "left_semi"), pair_filter
            ),
        )
    )
    clusters = members.groupBy(F.col("component").alias("pile"))
    clusters = stored(
        clusters.agg(aggregate_bbox().alias("extent"), F.count("*").alias("n"))
    )
    with_cluster_size = stored(
        join_group_values(
            members,
            clusters.selectExpr("pile AS component", "n AS own_n"),
            ["component"],
        )
    )
    # Probe from the members of the larger cluster, so that the work stays where the rows already are.
    candidates = box_join(
        with_cluster_size, "bbox", clusters, "extent", CELL_METRES
    ).filter("(own_n, component) > (n, pile)")
    pairs = candidates.join(
        members.selectExpr("component AS pile", *_OTHER_SIDE_ALIASES), "pile"
    )
    return (
        pair_filter(pairs)
        .selectExpr("component AS a", "pile AS b")
        .union(members.select("fid", "component"))
    )


def _build_near_duplicate_edges(index: DataFrame, pair_filter: PairFilter) -> DataFrame:
    """Bucket footprints by quantized bbox, then compare each to its lowest-fid representative, and those to each other."""
    cell_size = f"pow(2, ceil(log2(greatest({longest_side('bbox')}, 0.001d))) - 3)"
    quantized = index.withColumn(
        "rough_box",
        F.array(
            *(F.expr(cell_index(f"bbox.{field}", cell_size)) for field in BBOX_FIELDS)
        ),
    )
    representatives = quantized.groupBy("rough_box").agg(
        F.min_by(F.struct("fid", "geometry", "bbox"), "fid").alias("leader")
    )
    representatives = stored(representatives.select("rough_box", "leader.*"))
    bucket_pairs = join_group_values(
        quantized,
        representatives.selectExpr("rough_box", *_OTHER_SIDE_ALIASES),
        ["rough_box"],
    )
    pairs = bucket_pairs.unionByName(
        _find_candidate_pairs(representatives), allowMissingColumns=True
    )
    return pair_filter(pairs).selectExpr("fid AS a", "other_fid AS b")


def _find_candidate_pairs(index: DataFrame) -> DataFrame:
    """Return pairs of distinct geometries whose bounding boxes intersect."""
    return box_join(
        index, "bbox", index.selectExpr(*_OTHER_SIDE_ALIASES), "other_bbox", CELL_METRES
    ).filter("fid < other_fid")


def _pair_with_self(index: DataFrame) -> DataFrame:
    return index.selectExpr("*", *_OTHER_SIDE_ALIASES)
