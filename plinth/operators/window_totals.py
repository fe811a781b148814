"""Spatial range aggregation over many query windows, without joining each window to every item it contains.

Items are pre-aggregated into a pyramid of grid cells that record their actual extent. A window uses
the aggregates of fully contained cells and drills down only into cells on its boundary, so its cost
scales with its perimeter rather than its item count. Items are aggregated into cells map-side, and
only those in a boundary cell are ever shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.geometry import meets_box
from plinth.functions.values import (
    bbox_within,
    bboxes_intersect,
    aggregate_bbox,
    finite_or_null,
    estimate_row_bytes,
)
from plinth.operators.box_join import box_join, cell_index, longest_side
from plinth.operators.features import usable
from plinth.operators.groups import join_group_values
from plinth.session import (
    broadcast_if_small,
    run_concurrently,
    scoped_shuffle_partitions,
    stored,
    materialize_for_join,
    stored_with,
)

_FAN_OUT_BITS = 4
_TOP_CELLS_PER_WINDOW = 32
_FOOTPRINT_CELL_METRES = 128.0

Totals = Mapping[str, Callable[[str], Column]]


def aggregate_in_windows(
    windows: DataFrame,
    items: DataFrame,
    agg_funcs: Totals,
    cell: float,
    keys: Sequence[str] = (),
    exact_predicate: Column | None = None,
) -> DataFrame:
    """Add to each row of ``windows`` the aggregates of the items whose ``bbox`` intersects its ``window``.

    ``agg_funcs`` maps item columns to their aggregate function (``F.sum``, ``F.min``, ``F.max``);
    results are null for windows with no matches. Items must match the window on ``keys``, and
    those not fully contained must also satisfy ``exact_predicate``. ``cell`` is the finest grid cell size.
    ``items`` is read twice.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    distinct_windows = (
        windows.filter("window IS NOT NULL").select(*keys, "window").distinct()
    )
    parent = F.expr(
        f"struct({cell_index('bbox.xmin', cell)} AS x, {cell_index('bbox.ymin', cell)} AS y)"
    )
    items = items.withColumn("_parent", parent)
    grid_span = F.expr(
        "greatest(max(_cell.x) - min(_cell.x), max(_cell.y) - min(_cell.y))"
    )
    spark = items.sparkSession
    base_level = _roll_up_level(
        items, keys, [*agg_exprs, F.count("*").alias("_n_items")]
    )
    (distinct_windows, window_metrics), (base_level, item_metrics) = run_concurrently(
        spark,
        partial(
            stored_with, distinct_windows, side=F.max(F.expr(longest_side("window")))
        ),
        partial(
            stored_with, base_level, cells_across=grid_span, n_items=F.sum("_n_items")
        ),
    )
    base_level = base_level.drop("_n_items")
    n_items = item_metrics["n_items"] or 0
    n_boundary_cells = 0

    cells_across = min(
        (window_metrics["side"] or 0) / cell, item_metrics["cells_across"] or 0
    )
    levels = [items, base_level]
    while cells_across > _TOP_CELLS_PER_WINDOW:
        levels.append(stored(_roll_up_level(levels[-1], keys, agg_exprs)))
        cells_across = cells_across / 2**_FAN_OUT_BITS
        cell = cell * 2**_FAN_OUT_BITS

    is_contained, partial_results = bbox_within("bbox", "window"), []
    matches = box_join(
        levels.pop().drop("_parent"), "bbox", distinct_windows, "window", cell, keys
    )
    for child_level in reversed(levels):
        size_bytes = F.sum(F.when(~is_contained, estimate_row_bytes(matches.schema)))
        with scoped_shuffle_partitions(spark, n_items + n_boundary_cells):
            matches, boundary_metrics = stored_with(
                matches, size_bytes=size_bytes, n_rows=F.count_if(~is_contained)
            )
        n_boundary_cells = boundary_metrics["n_rows"]
        partial_results.append(matches.filter(is_contained))
        boundary_cells = matches.filter(~is_contained).select(
            *keys, "window", F.col("_cell").alias("_parent")
        )
        if child_level is items:
            # Pre-aggregate identical items, so that duplicates are joined to each window only once.
            distinct_cells = broadcast_if_small(
                boundary_cells.drop("window").distinct(), boundary_metrics["size_bytes"]
            )
            child_level = items.join(distinct_cells, [*keys, "_parent"], "left_semi")
            child_level = child_level.groupBy(*items.drop(*agg_funcs).columns).agg(
                *agg_exprs
            )
        matches = child_level.join(
            broadcast_if_small(boundary_cells, boundary_metrics["size_bytes"]),
            [*keys, "_parent"],
        )
        matches = matches.filter(bboxes_intersect("bbox", "window")).drop("_parent")
    partial_results += (
        [matches]
        if exact_predicate is None
        else [
            matches.filter(is_contained),
            matches.filter(~is_contained).filter(exact_predicate),
        ]
    )

    combined = reduce(
        DataFrame.union,
        (df.select(*keys, "window", *agg_funcs) for df in partial_results),
    )
    with scoped_shuffle_partitions(spark, n_items + n_boundary_cells):
        aggregated = materialize_for_join(
            combined.groupBy(*keys, "window").agg(*agg_exprs)
        )
    return join_group_values(windows, aggregated, [*keys, "window"])


def _roll_up_level(
    level: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    cells = level.groupBy(*keys, "_parent.x", "_parent.y").agg(
        aggregate_bbox().alias("bbox"), *agg_exprs
    )
    parent = f"struct(shiftright(x, {_FAN_OUT_BITS}) AS x, shiftright(y, {_FAN_OUT_BITS}) AS y) AS _parent"
    return cells.selectExpr("* EXCEPT (x, y)", "struct(x, y) AS _cell", parent)


def count_in_windows(
    windows: DataFrame, buildings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the count and the minimum, maximum and mean height of the footprints that intersect each ``window``.

    Coordinates are in metres. All four columns are null where the window is null.
    """
    height = finite_or_null("height")
    footprints = usable(buildings).select(
        *keys,
        "geometry",
        "bbox",
        F.lit(1).alias("n_buildings"),
        height.isNotNull().cast("int").alias("n_heights"),
        *(height.alias(f"{agg_name}_height") for agg_name in ("sum", "min", "max")),
    )
    agg_funcs = {
        "n_buildings": F.sum,
        "n_heights": F.sum,
        "sum_height": F.sum,
        "min_height": F.min,
        "max_height": F.max,
    }
    exact_predicate = meets_box("geometry", "window")
    aggregated = aggregate_in_windows(
        windows, footprints, agg_funcs, _FOOTPRINT_CELL_METRES, keys, exact_predicate
    )
    return aggregated.withColumns(
        {
            "n_buildings": F.expr("if(window IS NULL, NULL, coalesce(n_buildings, 0))"),
            "mean_height": F.expr("try_divide(sum_height, n_heights)"),
        }
    ).drop("n_heights", "sum_height")
