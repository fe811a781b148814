"""Aggregate buildings into regions, tiles, blocks and settlements for low zoom levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import tables
from plinth.functions.tiles import TILE, tile_index
from plinth.functions.values import (
    centre,
    aggregate_bbox,
    extent_aggregates,
    finite_or_null,
)
from plinth.operators import footprints
from plinth.operators.components import with_component
from plinth.operators.features import usable
from plinth.operators.regions import join_points_to_regions
from plinth.operators.zoom_plan import explode_zooms
from plinth.plans.inputs import load_positioned_buildings
from plinth.session import repartition_if_small, stored


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate building count, area, height and age per administrative unit, matching buildings by centre point."""
    boundaries = tables.boundaries(spark, data_dir)
    buildings = usable(
        repartition_if_small(tables.buildings(spark, data_dir)), "lonlat_centre", "area"
    )
    matches = join_points_to_regions(
        buildings,
        "lonlat_centre",
        boundaries.select("boundary_id", "geometry"),
        "boundary_id",
    )
    stats = matches.groupBy("boundary_id").agg(
        F.count("*").alias("n_buildings"),
        F.expr("count_if(type = 'residential') AS n_residential"),
        F.sum("area").alias("footprint_area"),
        F.avg(finite_or_null("height")).alias("mean_height"),
        F.avg("age").alias("mean_age"),
    )
    regions = usable(boundaries).select("boundary_id", "country", "admin_level")
    return regions.join(stats, "boundary_id", "left").fillna(
        0, ["n_buildings", "n_residential", "footprint_area"]
    )


def density_pyramid(
    spark: SparkSession, data_dir: str, max_zoom: int = 14
) -> DataFrame:
    """Aggregate buildings per tile at each overview zoom level. Lower levels are rolled up from ``max_zoom``."""
    buildings = load_positioned_buildings(spark, data_dir, "area").withColumn(
        "height", finite_or_null("height")
    )
    max_zoom_tiles = buildings.groupBy(
        "country", *(tile_index(f"world_{axis}", max_zoom).alias(axis) for axis in "xy")
    ).agg(
        F.count("*").alias("n_buildings"),
        F.sum("area").alias("area"),
        F.count("height").alias("n_heights"),
        F.sum("height").alias("sum_height"),
        F.max("height").alias("max_height"),
    )
    ancestor_tiles = explode_zooms(max_zoom_tiles, 0, max_zoom).withColumns(
        {axis: F.expr(f"{axis} >> ({max_zoom} - z)") for axis in "xy"}
    )
    return ancestor_tiles.groupBy(*TILE).agg(
        F.sum("n_buildings").alias("n_buildings"),
        F.countDistinct("country").alias("n_countries"),
        F.sum("area").alias("footprint_area"),
        F.expr("try_divide(sum(sum_height), sum(n_heights)) AS mean_height"),
        F.max("max_height").alias("max_height"),
    )


def building_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each building to a block of attached buildings that can be rendered as a single shape."""
    return footprints.blocks(tables.buildings(spark, data_dir))


def settlement_clusters(
    spark: SparkSession, data_dir: str, cell_metres: int = 200
) -> DataFrame:
    """Find contiguous built-up areas as connected components of occupied grid cells sharing an edge or corner."""
    buildings = usable(tables.buildings(spark, data_dir))
    cells = buildings.groupBy(
        *(F.floor(centre(axis) / cell_metres).alias(axis) for axis in "xy")
    )
    cells = stored(
        cells.agg(
            F.min("fid").alias("fid"),
            F.count("*").alias("n_buildings"),
            aggregate_bbox().alias("bbox"),
        )
    )
    forward_neighbours = cells.selectExpr(
        "fid AS a", "stack(4, x, y + 1, x + 1, y - 1, x + 1, y, x + 1, y + 1) AS (x, y)"
    )
    edges = forward_neighbours.join(cells.selectExpr("x", "y", "fid AS b"), ["x", "y"])
    settlements = (
        with_component(cells, "fid", edges)
        .groupBy("component")
        .agg(
            F.min("fid").alias("min_fid"),
            F.count("*").alias("n_cells"),
            F.sum("n_buildings").alias("n_buildings"),
            *extent_aggregates(),
        )
    )
    return settlements.drop("component")
