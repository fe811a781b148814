"""Read and validate downloaded and converted files.

A corrupt file yields no rows and is reported in ``output/broken``; the remaining files are still processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import tables
from plinth.operators.features import with_measures
from plinth.plans.inputs import converted_files, downloads
from plinth.session import resolve_output_folder
from plinth.sources import flatgeobuf, geojson, geopackage, geoparquet
from plinth.sources.decoding import Decoded
from plinth.tables import ATTRIBUTE_SCHEMA, ATTRIBUTE_COLUMNS


def read_geopackage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read features from all layers of each plain or zipped GeoPackage, leaving geometries as stored."""
    decoded = geopackage.read_geopackage(
        downloads(spark, data_dir), f"{ATTRIBUTE_SCHEMA}, floors int"
    )
    return _get_rows_and_report_errors(decoded, output).select(
        "file_id",
        "member",
        "layer",
        "fid",
        *ATTRIBUTE_COLUMNS,
        "floors",
        "epsg",
        "geometry",
    )


def read_geoparquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read GeoParquet files with different layouts into a common schema."""
    decoded = geoparquet.read_geoparquet(
        converted_files(spark, data_dir, ".parquet"), ATTRIBUTE_SCHEMA
    )
    return _get_rows_and_report_errors(decoded, output).select(
        "file_id", "row_no", *ATTRIBUTE_COLUMNS, "epsg", "geometry"
    )


def read_flatgeobuf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read FlatGeobuf features in file order. Unusable geometries are returned as null."""
    decoded = flatgeobuf.read_flatgeobuf(
        converted_files(spark, data_dir, ".fgb"), ATTRIBUTE_SCHEMA
    )
    return _get_rows_and_report_errors(decoded, output).select(
        "file_id", "feature_no", *ATTRIBUTE_COLUMNS, "epsg", "geometry"
    )


def read_geojson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read administrative boundaries, keyed by country and level. Unusable geometries are returned as null."""
    decoded = geojson.read_geojson(
        geojson.with_country_and_level(tables.load(spark, data_dir, "boundary_files"))
    )
    label_exprs = (
        "string(properties.shapeName) AS shape_name",
        "string(properties.shapeISO) AS shape_iso",
    )
    return _get_rows_and_report_errors(decoded, output).selectExpr(
        "country", "admin_level", "feature_no", *label_exprs, "geometry"
    )


def inspect_geopackages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's read status, layout, and counts of features, unusable geometries and duplicate IDs."""
    decoded = geopackage.read_geopackage(downloads(spark, data_dir), "id string")
    counts = (
        with_measures(decoded.rows, "n_points")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_features"),
            F.expr("count_if(n_points IS NULL) AS n_unusable"),
            F.expr("count(id) - count(DISTINCT id) AS n_repeated_ids"),
        )
    )
    return decoded.files.join(counts, "file_id", "left").selectExpr(
        "file_id",
        "error IS NULL AS ok",
        "n_members",
        "n_layers",
        *(
            f"if(error IS NULL, coalesce({name}, 0), NULL) AS {name}"
            for name in counts.columns[1:]
        ),
        "if(n_layers > 0, array_join(geometry_columns, ','), NULL) AS geometry_columns",
        "epsg",
    )


def audit_geoparquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row groups, compression and geo metadata of each stored Parquet file, using only its footer."""
    metadata_columns = (
        "n_rows",
        "n_row_groups",
        "max_group_rows",
        "codec",
        "geo_version",
        "primary_column",
        "has_covering",
    )
    return geoparquet.audit_files(converted_files(spark, data_dir, ".parquet")).select(
        "file_id", "ok", *metadata_columns, "passes"
    )


def _get_rows_and_report_errors(decoded: Decoded, output: str | None) -> DataFrame:
    return decoded.reporting(
        f"{resolve_output_folder(decoded.rows.sparkSession, output)}/broken"
    ).rows
