"""Shared job inputs derived from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import tables
from plinth.functions.values import BBOX_FIELDS, box, all_finite
from plinth.operators.features import usable
from plinth.operators.tiling import with_world_position
from plinth.operators.zoom_plan import compute_zoom_bands
from plinth.session import repartition_if_small


def downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "gpkg_files").select(
        "file_id", "file_name", "content"
    )


def converted_files(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    return tables.load(spark, data_dir, "converted_files").filter(
        F.col("file_name").endswith(suffix)
    )


def query_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the query bounding boxes as ``window``, which is null unless the bounds are finite and min <= max."""
    is_valid = all_finite(*BBOX_FIELDS) & F.expr("xmin <= xmax AND ymin <= ymax")
    window = F.when(is_valid, box(*BBOX_FIELDS)).alias("window")
    return tables.load(spark, data_dir, "query_windows").select(
        "window_id", "size_m", window
    )


def load_zoom_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zoom bands for every country that has boundaries or buildings."""
    return compute_zoom_bands(
        tables.boundaries(spark, data_dir), tables.buildings(spark, data_dir)
    )


def load_positioned_buildings(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Load usable buildings with the world coordinates of their centre and the requested measures."""
    return with_world_position(
        usable(
            repartition_if_small(tables.buildings(spark, data_dir)),
            "lonlat_centre",
            *measures
        )
    )
