"""Schemas and loaders for the tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from plinth.kernels.crs import EUROPE, LONLAT
from plinth.operators.features import normalize_geometry
from plinth.session import prepare_session

ATTRIBUTE_COLUMNS = ("id", "id_source", "height", "age", "type")
ATTRIBUTE_SCHEMA = "id string, id_source string, height double, age int, type string"

SCHEMAS = {
    "buildings": f"fid bigint, country string, source_name string, {ATTRIBUTE_SCHEMA}, geom binary",
    "building_edits": (
        "edit_id bigint, fid bigint, op string, edited_at timestamp_ntz, received_at timestamp_ntz, "
        f"country string, source_name string, {ATTRIBUTE_SCHEMA}, geom binary"
    ),
    "boundaries": (
        "boundary_id bigint, country string, admin_level string, shape_name string, shape_iso string, geom binary"
    ),
    "catalogue": "entry_no bigint, entry string",
    "gpkg_files": "file_id bigint, file_name string, download_link string, fetched_at timestamp_ntz, content binary",
    "boundary_files": "file_name string, content string",
    "converted_files": "file_id bigint, file_name string, content binary",
    "tile_archives": "file_id bigint, country string, file_name string, content binary",
    "query_windows": "window_id bigint, size_m int, xmin double, ymin double, xmax double, ymax double",
    "map_events": (
        "event_id bigint, session_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, kind string, "
        "lon double, lat double, zoom double, west double, south double, east double, north double, "
        "style string, search_text string"
    ),
    "stored_files": (
        "listing_id bigint, run_id bigint, file_name string, size_bytes bigint, finished boolean, "
        "listed_at timestamp_ntz"
    ),
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        prepare_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the building footprints as features in EPSG:3035."""
    return normalize_geometry(load(spark, data_dir, "buildings"), EUROPE)


def boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the administrative boundaries as features in EPSG:4326."""
    return normalize_geometry(load(spark, data_dir, "boundaries"), LONLAT)
