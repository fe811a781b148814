"""Bounding box queries on the building table, in EPSG:3035."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth import storage, tables
from plinth.functions.values import BBOX_FIELDS, box, centre, aggregate_bbox, uniform
from plinth.operators import features, window_totals
from plinth.plans.inputs import query_windows
from plinth.session import resolve_output_folder, stored
from plinth.sources.outputs import publish_table

# Bounding box covering the full extent of EPSG:3035.
FULL_GRID_BOUNDS = (-2e7, -2e7, 2e7, 2e7)
DENSITY_CELL_METRES = 128

_COUNT_AGGREGATES = {"mean_count": F.avg, "min_count": F.min, "max_count": F.max}


def filter_bbox(
    spark: SparkSession, data_dir: str, window: features.Bounds = FULL_GRID_BOUNDS
) -> DataFrame:
    """Return the buildings whose exact footprint intersects ``window``."""
    return features.filter_bbox(tables.buildings(spark, data_dir), window).select(
        "fid", "country", "id", "height", "age", "type"
    )


def count_in_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and height statistics of the buildings intersecting each query window."""
    window_stats = window_totals.count_in_windows(
        query_windows(spark, data_dir), tables.buildings(spark, data_dir)
    )
    return window_stats.select(
        "window_id", "n_buildings", "min_height", "max_height", "mean_height"
    )


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise building counts by query window size, using -1 for a missing size."""
    windows = (
        query_windows(spark, data_dir)
        .filter("window IS NOT NULL")
        .fillna({"size_m": -1})
    )
    return (
        window_totals.count_in_windows(windows, tables.buildings(spark, data_dir))
        .groupBy("size_m")
        .agg(
            F.count("*").alias("n_windows"),
            F.expr("count_if(n_buildings = 0) AS n_empty"),
            *(
                agg_func("n_buildings").alias(name)
                for name, agg_func in _COUNT_AGGREGATES.items()
            ),
        )
    )


def window_benchmark(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (500, 5000, 20000),
    draws: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Count each country's buildings in random square windows sampled from its extent, with statistics per size."""
    buildings = tables.buildings(spark, data_dir)
    extents = (
        features.usable(buildings)
        .groupBy("country")
        .agg(aggregate_bbox().alias("extent"))
    )
    squares = extents.select(
        "country", F.explode(F.lit(list(sizes))).alias("size_m"), "extent"
    ).selectExpr(
        "country",
        "size_m",
        f"explode(sequence(0, {draws - 1})) AS draw",
        *(f"extent.{name} AS ext_{name}" for name in BBOX_FIELDS),
    )
    for axis in "xy":
        max_offset = F.expr(f"greatest(ext_{axis}max - size_m - ext_{axis}min, 0)")
        fraction = uniform(seed, "country", "size_m", "draw", F.lit(axis))
        squares = squares.withColumn(
            f"{axis}min", F.col(f"ext_{axis}min") + fraction * max_offset
        )
    windows = stored(
        squares.withColumn(
            "window", box("xmin", "ymin", "xmin + size_m", "ymin + size_m")
        )
    )
    by_country_and_size = Window.partitionBy("country", "size_m")
    return window_totals.count_in_windows(windows, buildings, keys=["country"]).select(
        *squares.columns,
        "n_buildings",
        *(
            agg_func("n_buildings").over(by_country_and_size).alias(name)
            for name, agg_func in _COUNT_AGGREGATES.items()
        ),
    )


def write_density(buildings: DataFrame, root: str) -> None:
    """Publish the number of building centres per grid cell."""
    cell_columns = [
        F.floor(centre(axis) / DENSITY_CELL_METRES).alias(f"cell_{axis}")
        for axis in "xy"
    ]
    publish_table(features.usable(buildings).groupBy(*cell_columns).count(), root)


def estimate_counts(windows: DataFrame, root: str) -> DataFrame:
    """Add ``est_buildings`` from a published density grid. Building positions are off by at most half a cell."""
    density = windows.sparkSession.read.schema(
        "cell_x bigint, cell_y bigint, count bigint"
    ).parquet(root)
    cell_centre = [f"(cell_{axis} + 0.5d) * {DENSITY_CELL_METRES}" for axis in "xy"]
    cells = density.select(box(*cell_centre * 2).alias("bbox"), "count")
    window_counts = window_totals.aggregate_in_windows(
        windows, cells, {"count": F.sum}, cell=8 * DENSITY_CELL_METRES
    )
    return window_counts.withColumn(
        "est_buildings", F.expr("double(coalesce(count, 0))")
    ).drop("count")


def approx_window_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Estimate the building count per query window. The density grid in ``output`` is built once and then reused."""
    root = f"{resolve_output_folder(spark, output)}/density"
    if overwrite or not storage.exists(root):
        write_density(tables.buildings(spark, data_dir), root)
    windows = query_windows(spark, data_dir).filter("window IS NOT NULL")
    return estimate_counts(windows, root).select("window_id", "est_buildings")
