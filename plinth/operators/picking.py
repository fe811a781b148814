"""Point-in-polygon and nearest-neighbour joins between points and footprints, in metres.

Footprints far from every point are pruned before any shuffle, and both points and footprints are
deduplicated before they are compared.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.geometry import distance_to_point, meets_box
from plinth.functions.values import box
from plinth.operators.box_join import box_join, cell_index, longest_side
from plinth.operators.features import usable
from plinth.operators.footprints import CELL_METRES, build_footprint_index
from plinth.operators.groups import join_group_values
from plinth.session import stored, materialize_for_join

TIE_TOLERANCE_METRES = 0.001
# Footprints below this size are indexed by the grid cell that contains their lower-left corner.
_MAX_INDEXED_SIDE_METRES = 128
_DISTRICT_METRES = 16384
_MAX_PUSHDOWN_DISTRICTS = 5000


def pick_buildings(
    points: DataFrame, buildings: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Inner-join materialized ``points`` to the lowest-fid building that each ``point`` intersects, adding ``n_hits``."""
    hits = _find_candidates(points, buildings, 0, attributes).filter(
        meets_box("geometry", "probe")
    )
    min_fid_hit = F.min_by(F.struct("fid", *attributes), "fid").alias("hit")
    hits_by_point = hits.groupBy("point").agg(
        min_fid_hit, F.sum("n_copies").alias("n_hits")
    )
    return join_group_values(
        points, hits_by_point.select("point", "hit.*", "n_hits"), ["point"], "inner"
    )


def with_nearest_building(
    points: DataFrame, buildings: DataFrame, max_distance: float
) -> DataFrame:
    """Add the ``fid`` of and ``distance`` to the nearest footprint within ``max_distance`` of each ``point``.

    ``points`` should be materialized. Ties within a millimetre are broken by lowest fid.
    """
    pairs = _find_candidates(points, buildings, max_distance + TIE_TOLERANCE_METRES, ())
    distances = stored(
        pairs.select(
            "point", "fid", distance_to_point("geometry", "point").alias("own_distance")
        )
    )
    min_distances = (
        distances.groupBy("point")
        .agg(F.min("own_distance").alias("distance"))
        .filter(F.col("distance") <= max_distance)
    )
    nearest = join_group_values(distances, min_distances, ["point"], "inner").filter(
        f"own_distance <= distance + {TIE_TOLERANCE_METRES}d"
    )
    return join_group_values(
        points,
        nearest.groupBy("point", "distance").agg(F.min("fid").alias("fid")),
        ["point"],
    )


def partition_by_district(buildings: DataFrame) -> DataFrame:
    """Materialize usable buildings partitioned by district, for repeated selective reads by ``prune_by_district``."""
    indexed = _with_grid_cell(usable(buildings), _DISTRICT_METRES, "district")
    return stored(
        indexed.repartitionByRange("district", "fid").sortWithinPartitions("district"),
        columnar=True,
    )


def prune_by_district(points: DataFrame, indexed_buildings: DataFrame) -> DataFrame:
    """Filter to buildings that a point could intersect, using predicate pushdown for few districts and a join for many."""
    districts = _find_nearby_cells(points, 0, _DISTRICT_METRES)
    district_rows = districts.limit(_MAX_PUSHDOWN_DISTRICTS + 1).collect()
    if len(district_rows) > _MAX_PUSHDOWN_DISTRICTS:
        joined = indexed_buildings.join(
            materialize_for_join(districts), F.expr("district = _square"), "left"
        )
        return joined.filter("district <=> _square").drop("_square")
    return indexed_buildings.filter(
        f"district IS NULL OR district IN ({', '.join(str(cell_id) for (cell_id,) in district_rows) or 'NULL'})"
    )


def _find_candidates(
    points: DataFrame, buildings: DataFrame, radius: float, attributes: Sequence[str]
) -> DataFrame:
    """Join each distinct point to the distinct footprints whose bbox is within ``radius`` of it on both axes."""
    side = 2 * _MAX_INDEXED_SIDE_METRES + math.ceil(radius)
    nearby_cells = materialize_for_join(_find_nearby_cells(points, radius, side))
    indexed = _with_grid_cell(usable(buildings), side, "_own")
    nearby_buildings = indexed.join(
        nearby_cells, F.expr("_own = _square"), "left"
    ).filter("_own <=> _square")
    bounds = [f"point.{axis} {sign} {float(radius)}d" for sign in "-+" for axis in "xy"]
    probes = points.select("point").distinct().withColumn("probe", box(*bounds))
    return box_join(
        build_footprint_index(nearby_buildings, *attributes),
        "bbox",
        probes,
        "probe",
        CELL_METRES,
    )


def _with_grid_cell(footprints: DataFrame, side: int, output_col: str) -> DataFrame:
    cell_id = _square(cell_index("bbox.xmin", side), cell_index("bbox.ymin", side))
    return footprints.withColumn(
        output_col,
        F.expr(
            f"if({longest_side('bbox')} < {_MAX_INDEXED_SIDE_METRES}, {cell_id}, NULL)"
        ),
    )


def _find_nearby_cells(points: DataFrame, radius: float, side: int) -> DataFrame:
    """Return the grid cells that could index a footprint within ``radius`` of a point."""
    for axis in "xy":
        first, last = (
            cell_index(f"point.{axis} + {float(offset)}d", side)
            for offset in (-radius - _MAX_INDEXED_SIDE_METRES, radius)
        )
        points = points.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _{axis}"
        )
    return points.selectExpr(f"{_square('_x', '_y')} AS _square").distinct()


def _square(x: str, y: str) -> str:
    return f"shiftleft({x}, 32) ^ {y}"
