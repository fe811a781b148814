"""Select the zoom levels to build and estimate the tiling workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import tables
from plinth.functions.tiles import MAX_ZOOM, TILE, tile_index
from plinth.functions.values import rollup_key
from plinth.operators import zoom_plan
from plinth.operators.features import usable
from plinth.operators.thinning import MAX_TILE_FEATURES
from plinth.operators.tiling import explode_to_tiles, with_tile
from plinth.operators.zoom_plan import BUILDINGS, DEEPEST_ZOOM, explode_zooms, with_band
from plinth.plans.inputs import load_positioned_buildings, load_zoom_bands
from plinth.session import repartition_if_small

_SKETCH_BITS = 14


def mean_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean on-screen unit area per country and admin level, and the zoom at which units become legible."""
    return zoom_plan.compute_mean_areas(tables.boundaries(spark, data_dir))


def zoom_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zoom range and feature count for each country and layer."""
    counts = (
        _load_layers(spark, data_dir)
        .groupBy("country", "layer")
        .agg(F.count("*").alias("n_features"))
    )
    return (
        load_zoom_bands(spark, data_dir)
        .join(counts, ["country", "layer"], "left")
        .fillna({"n_features": 0})
    )


def tile_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate features and their vertices per country, layer and tile."""
    layers = _load_layers(spark, data_dir, "mercator_bbox", "n_points")
    features = with_band(layers, F.col("layer"), load_zoom_bands(spark, data_dir))
    return (
        explode_to_tiles(explode_zooms(features), "mercator_bbox")
        .groupBy("country", "layer", *TILE)
        .agg(F.count("*").alias("n_features"), F.sum("n_points").alias("n_points"))
    )


def guess_max_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's max zoom from the typical distance between consecutive buildings in Hilbert order."""
    return zoom_plan.estimate_max_zooms(
        usable(tables.buildings(spark, data_dir), "metre_key", "metre_cell")
    )


def extend_zooms(
    spark: SparkSession,
    data_dir: str,
    first_zoom: int = 14,
    budget: int = MAX_TILE_FEATURES,
) -> DataFrame:
    """Find each country's lowest zoom with at most ``budget`` buildings per tile, capped at ``DEEPEST_ZOOM``."""
    building_tiles = with_tile(
        explode_zooms(
            load_positioned_buildings(spark, data_dir), first_zoom, DEEPEST_ZOOM
        )
    )
    zoom_stats = (
        building_tiles.groupBy("country", *TILE)
        .count()
        .groupBy("country", F.col("z").alias("max_zoom"))
        .agg(F.count("*").alias("n_tiles"), F.max("count").alias("fullest"))
        .withColumn("fits", F.col("fullest") <= budget)
    )
    lowest_zoom = F.min(F.struct("max_zoom", "n_tiles", "fullest", "fits")).alias(
        "first"
    )
    return (
        zoom_stats.filter(f"fits OR max_zoom = {DEEPEST_ZOOM}")
        .groupBy("country")
        .agg(lowest_zoom)
        .select("country", "first.*")
    )


def approx_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tile count at each zoom, per country and overall. Only fixed-size sketches are shuffled."""
    max_zoom_coords = (
        tile_index(f"world_{axis}", MAX_ZOOM).cast("long").alias(axis) for axis in "xy"
    )
    tile_keys = {
        f"z{z}": F.expr(f"(x >> {MAX_ZOOM - z} << 32) | (y >> {MAX_ZOOM - z})")
        for z in range(MAX_ZOOM + 1)
    }
    sketches = (
        F.theta_sketch_agg(tile_key, _SKETCH_BITS).alias(name)
        for name, tile_key in tile_keys.items()
    )
    estimates = F.array(
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS))
            for name in tile_keys
        )
    )
    return (
        load_positioned_buildings(spark, data_dir)
        .select("country", *max_zoom_coords)
        .groupBy("country")
        .agg(F.count("*").alias("n_buildings"), *sketches)
        .rollup("country")
        .agg(F.sum("n_buildings").alias("n_buildings"), estimates.alias("estimates"))
        .select(
            rollup_key("country"),
            "n_buildings",
            F.posexplode("estimates").alias("z", "est_tiles"),
        )
        .select("country", "z", "n_buildings", "est_tiles")
    )


def _load_layers(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Union the usable buildings and boundaries, with their ``layer`` and the requested measures."""
    buildings = usable(
        repartition_if_small(tables.buildings(spark, data_dir)), *measures
    ).withColumn("layer", F.lit(BUILDINGS))
    boundaries = usable(
        tables.boundaries(spark, data_dir), *measures
    ).withColumnRenamed("admin_level", "layer")
    return buildings.select("country", "layer", *measures).union(
        boundaries.select("country", "layer", *measures)
    )
