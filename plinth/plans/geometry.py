"""Jobs that measure, reproject and simplify the geometries in a table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import tables
from plinth.functions.batch import unpack
from plinth.functions.geometry import Batch, h3_cell, compute_measures, simplified
from plinth.functions.tiles import metres_per_tile_unit
from plinth.functions.values import extent_aggregates, aggregate_with_total
from plinth.kernels.crs import COMMON, MERCATOR, validate_epsg
from plinth.operators import features
from plinth.session import repartition_if_small


def add_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each footprint's ground area in square metres, and its polygon and hole counts."""
    measures = ("area", "n_polygons", "n_holes")
    return features.with_measures(tables.buildings(spark, data_dir), *measures).select(
        "fid", *measures
    )


def extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of usable footprints, per country and overall."""
    bboxes = features.with_measures(tables.buildings(spark, data_dir), "bbox")
    return aggregate_with_total(
        bboxes, "country", F.count("bbox").alias("n_usable"), *extent_aggregates()
    )


def add_h3(spark: SparkSession, data_dir: str, resolution: int = 4) -> DataFrame:
    """Compute each footprint's lon/lat centroid and H3 cell."""
    h3_col = f"h3_res{resolution}"
    h3_df = features.with_h3(tables.buildings(spark, data_dir), resolution, h3_col)
    return h3_df.selectExpr(
        "fid", "lonlat_centroid.x AS lon", "lonlat_centroid.y AS lat", h3_col
    )


def cell_counts(
    spark: SparkSession, data_dir: str, resolutions: Sequence[int] = (2, 4, 9)
) -> DataFrame:
    """Count buildings and countries per H3 cell at each resolution, to help choose a partitioning resolution."""
    centroids = features.with_measures(
        tables.buildings(spark, data_dir), "lonlat_centroid"
    )
    cells = (
        F.struct(
            F.lit(res).alias("resolution"),
            h3_cell("lonlat_centroid.x", "lonlat_centroid.y", res).alias("h3_cell"),
        )
        for res in resolutions
    )
    h3_df = centroids.filter("lonlat_centroid IS NOT NULL").select(
        "country", F.inline(F.array(*cells))
    )
    return h3_df.groupBy("resolution", "h3_cell").agg(
        F.count("*").alias("n_buildings"),
        F.countDistinct("country").alias("n_countries"),
    )


def reproject(
    spark: SparkSession, data_dir: str, target_epsgs: Sequence[int] = COMMON
) -> DataFrame:
    """Reproject each footprint to each target CRS, and return its point count, first vertex and bounding box."""
    buildings = tables.buildings(spark, data_dir)
    measures = ("n_points", "first_point", "bbox")

    def measure_in_crs(epsg: int) -> Column:
        transform = partial(Batch.converted, target=validate_epsg(epsg))
        return F.struct(
            F.lit(epsg).alias("epsg"),
            compute_measures(
                "geometry", features.row_epsg(buildings), measures, transform
            ).alias("it"),
        )

    return buildings.select(
        "fid", F.inline(F.array(*map(measure_in_crs, target_epsgs)))
    ).selectExpr(
        "fid",
        "epsg",
        "it.n_points",
        "it.first_point.x AS first_x",
        "it.first_point.y AS first_y",
        "it.bbox.*",
    )


def flip_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap boundary coordinates to lat/lon, for tools that expect that axis order."""
    return features.flip_coordinates(tables.boundaries(spark, data_dir)).select(
        "boundary_id", "geometry", "bbox.*"
    )


def simplify_boundaries(
    spark: SparkSession, data_dir: str, zooms: Sequence[int] = (2, 5, 8)
) -> DataFrame:
    """Simplify each usable boundary in Web Mercator, with a tolerance of one tile unit at each zoom."""
    boundaries = features.usable(
        features.reproject(
            repartition_if_small(tables.boundaries(spark, data_dir)), MERCATOR
        )
    )
    tolerances = F.array(
        *(
            F.struct(
                F.lit(z).alias("z"), F.lit(metres_per_tile_unit(z)).alias("tolerance")
            )
            for z in zooms
        )
    )
    per_zoom = boundaries.select("boundary_id", "geometry", F.inline(tolerances))
    return per_zoom.select(
        "boundary_id", "z", unpack(simplified("geometry", "tolerance"))
    )
