"""Bounding-box spatial joins, implemented as equi-joins on the cells of a multi-level grid.

Each box is assigned to the finest level at which it covers only a few cells, which bounds fan-out
regardless of box size. A pair is matched at the coarser of its two levels, and only in the cell
containing the lower-left corner of the intersection, which avoids duplicates. The right side is broadcast
if its estimated size is small; otherwise both sides are shuffled and adaptive query execution handles skewed cells.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.values import box, bboxes_intersect, estimate_row_bytes
from plinth.session import broadcast_if_small, materialize_for_join

# Cell size grows by a factor of 2**LEVEL_BITS per level; a box is at most CELLS_ACROSS cells long at its level.
LEVEL_BITS, CELLS_ACROSS = 3, 4
_MAX_COORDINATE = "1e15d"
_CELL_COLUMNS = ["_grid", "_cell_x", "_cell_y"]


def box_join(
    left: DataFrame,
    left_box: str,
    right: DataFrame,
    right_box: str,
    cell_size: float,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows with equal ``join_keys`` whose boxes intersect or touch. Other column names must differ.

    ``cell_size`` is the side length of the finest cells; use a few times that of a typical small box.
    Both inputs are scanned twice; the first pass finds the grid levels in use.
    """
    left_levels = left.select(
        _level(left_box, cell_size), F.lit(None).alias("_bytes")
    ).distinct()
    return _grid_join(
        left, left_box, left_levels, right, right_box, cell_size, join_keys
    )


def point_join(
    points: DataFrame,
    point_col: str,
    boxes: DataFrame,
    bbox: str,
    cell_size: float,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Join points (structs of x and y) to boxes like ``box_join``, scanning the points only once."""
    points = points.withColumn("_point", box(*[f"{point_col}.x", f"{point_col}.y"] * 2))
    return _grid_join(points, "_point", None, boxes, bbox, cell_size, join_keys).drop(
        "_point"
    )


def prefilter_by_boxes(
    df: DataFrame, bbox: str, boxes: DataFrame, other_box: str, cell_size: float
) -> DataFrame:
    """Keep rows whose box may intersect one of ``boxes``.

    This coarse filter avoids shuffling ``df`` when the boxes cover few cells.
    """
    for axis in "xy":
        min_cell, max_cell = (
            cell_index(f"{other_box}.{axis}{bound}", cell_size)
            for bound in ("min", "max")
        )
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({min_cell} - 1, {max_cell})) AS _near_{axis}"
        )
    cells = (
        boxes.filter(f"{other_box} IS NOT NULL").select("_near_x", "_near_y").distinct()
    )
    join_conditions = [
        F.expr(f"{cell_index(f'{bbox}.{axis}min', cell_size)} = _near_{axis}")
        for axis in "xy"
    ]
    joined = df.filter(f"{bbox} IS NOT NULL").join(
        materialize_for_join(cells), join_conditions, "left"
    )
    return joined.filter(
        f"_near_x IS NOT NULL OR {longest_side(bbox)} >= {float(cell_size)}d"
    ).drop(*cells.columns)


def cell_index(coordinate: str, cell_size: str | float) -> str:
    """Return SQL for a coordinate's grid cell index. Extreme values are clamped to the outermost cells."""
    return f"floor({_clamp_coordinate(coordinate)} / double({cell_size}))"


def longest_side(bbox: str) -> str:
    sides = (
        f"{_clamp_coordinate(f'{bbox}.{axis}max')} - {_clamp_coordinate(f'{bbox}.{axis}min')}"
        for axis in "xy"
    )
    return f"greatest({', '.join(sides)})"


def _grid_join(
    left: DataFrame,
    left_box: str,
    left_levels_df: DataFrame | None,
    right: DataFrame,
    right_box: str,
    cell_size: float,
    join_keys: Sequence[str],
) -> DataFrame:
    row_cell_size = f"({float(cell_size)}d * shiftleft(1L, {LEVEL_BITS} * _level))"
    fan_out = F.expr(f"pow({longest_side(right_box)} / {row_cell_size} + 2, 2)")
    right_sizes = (
        right.select("*", _level(right_box, cell_size))
        .groupBy("_level")
        .agg(F.sum(estimate_row_bytes(right.schema) * fan_out))
    )
    level_stats = (
        right_sizes if left_levels_df is None else right_sizes.union(left_levels_df)
    ).collect()
    right_bytes = {
        level: n_bytes for level, n_bytes in level_stats if n_bytes is not None
    }
    left_levels = [level for level, n_bytes in level_stats if n_bytes is None] or [0]

    # A grid is keyed by its signed cell size. Each level has two grids: positive for pairs whose left box is
    # at least as coarse, negative for the rest. This prevents two small boxes from matching in a coarse cell.
    def cell_size_sql(level: int) -> str:
        return f"{float(cell_size) * 2 ** (LEVEL_BITS * level)}d"

    left_grids = [
        row_cell_size,
        *(
            f"if(_level < {level}, -{cell_size_sql(level)}, NULL)"
            for level in right_bytes
        ),
    ]
    right_grids = [f"if(_level > {min(left_levels)}, -{row_cell_size}, NULL)"]
    right_grids += [
        f"if(_level <= {level}, {cell_size_sql(level)}, NULL)" for level in left_levels
    ]
    right = broadcast_if_small(
        _explode_to_cells(right, right_box, cell_size, right_grids),
        sum(right_bytes.values()) * len(left_levels),
    )
    candidate_pairs = _explode_to_cells(left, left_box, cell_size, left_grids).join(
        right, [*join_keys, *_CELL_COLUMNS]
    )
    reference_cell = (
        cell_index(
            f"greatest({left_box}.{axis}min, {right_box}.{axis}min)", "abs(_grid)"
        )
        for axis in "xy"
    )
    is_reference_cell = F.expr("_cell_x = {} AND _cell_y = {}".format(*reference_cell))
    return candidate_pairs.filter(
        F.when(bboxes_intersect(left_box, right_box), is_reference_cell)
    ).drop(*_CELL_COLUMNS)


def _clamp_coordinate(coordinate: str) -> str:
    return f"greatest(-{_MAX_COORDINATE}, least({_MAX_COORDINATE}, {coordinate}))"


def _level(bbox: str, cell_size: float) -> Column:
    base_max_side = CELLS_ACROSS * float(cell_size)
    return F.expr(
        f"int(ceil(log({2**LEVEL_BITS}, greatest({longest_side(bbox)} / {base_max_side}d, 1)))) AS _level"
    )


def _explode_to_cells(
    df: DataFrame, bbox: str, cell_size: float, grids: Sequence[str]
) -> DataFrame:
    df = df.filter(f"{bbox}.xmin IS NOT NULL").select("*", _level(bbox, cell_size))
    df = df.selectExpr("*", f"explode(array({', '.join(grids)})) AS _grid").filter(
        "_grid IS NOT NULL"
    )
    for axis in "xy":
        min_cell, max_cell = (
            cell_index(f"{bbox}.{axis}{bound}", "abs(_grid)")
            for bound in ("min", "max")
        )
        df = df.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS _cell_{axis}"
        )
    return df.drop("_level")
