"""Partition or sort the buildings table spatially so that queries scan less data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import storage, tables
from plinth.functions.names import is_openly_licensed
from plinth.functions.values import extent_aggregates, finite_or_null
from plinth.operators.features import clean_geometry, usable, with_measures
from plinth.operators.layout import (
    with_hilbert_key,
    with_kd_partition,
    with_quadtree_cell,
)
from plinth.operators.regions import join_points_to_regions
from plinth.session import resolve_output_folder, stored
from plinth.sources.geoparquet import read_dataset, with_row_number, write_dataset
from plinth.sources.outputs import with_placeholders

FOLDER_PER_COUNTRY = "country={country}"


def overwrite_country_partition(buildings: DataFrame, root: str, country: str) -> None:
    """Overwrite only the given country's partition with its rows in ``buildings``, even if there are none."""
    partition_keys = buildings.sparkSession.range(1, numPartitions=1).select(
        F.lit(country).alias("country")
    )
    write_dataset(
        with_placeholders(
            buildings.filter(F.col("country") == country), partition_keys
        ),
        root,
        FOLDER_PER_COUNTRY,
    )


def partition_by_country(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    relicensed: str | None = None,
) -> DataFrame:
    """Write and summarize one partition per country, excluding restricted sources from the ``relicensed`` country."""
    root = f"{resolve_output_folder(spark, output)}/data"
    buildings = clean_geometry(tables.buildings(spark, data_dir))
    write_dataset(buildings, root, FOLDER_PER_COUNTRY)
    if relicensed is not None:
        overwrite_country_partition(
            buildings.filter(is_openly_licensed("source_name")), root, relicensed
        )
    return (
        read_dataset(spark, root, buildings.schema)
        .groupBy("country")
        .agg(
            F.count("*").alias("n_buildings"),
            F.sum(finite_or_null("height")).alias("sum_height"),
            *extent_aggregates(),
        )
    )


def with_region(buildings: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``boundary_id`` and ``shape_iso`` of the lowest-ID same-country ADM1 region containing ``lonlat_centre``."""
    regions = boundaries.filter("admin_level = 'ADM1'").select(
        "boundary_id", "country", "geometry"
    )
    matches = join_points_to_regions(
        buildings.select("fid", "country", "lonlat_centre"),
        "lonlat_centre",
        regions,
        "boundary_id",
        ["country"],
    )
    first_matches = matches.groupBy("fid").agg(
        F.min("boundary_id").alias("boundary_id")
    )
    return buildings.join(
        first_matches.join(
            boundaries.select("boundary_id", "shape_iso"), "boundary_id"
        ),
        "fid",
        "left",
    )


def partition_by_region(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one partition per ADM1 region and return each building's assignment.

    Unmatched buildings are written to a separate partition per country.
    """
    root = f"{resolve_output_folder(spark, output)}/data"
    buildings = stored(
        clean_geometry(
            with_measures(tables.buildings(spark, data_dir), "bbox", "lonlat_centre")
        )
    )
    assigned_df = with_region(buildings, tables.boundaries(spark, data_dir)).drop(
        "lonlat_centre"
    )
    with storage.staged(root, replace_depth=0) as staging_dir:
        write_dataset(
            assigned_df, staging_dir, "country={country}/boundary_id={boundary_id}"
        )
    return read_dataset(spark, root, assigned_df.schema).select(
        "fid", "country", "boundary_id", "shape_iso"
    )


def sort_hilbert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full table in Hilbert curve order and return each building's sort key and row number."""
    root = f"{resolve_output_folder(spark, output)}/data"
    keyed_df = with_hilbert_key(
        stored(clean_geometry(tables.buildings(spark, data_dir)))
    )
    files = write_dataset(
        keyed_df, root, order=[F.asc_nulls_last("hilbert_key"), "fid"]
    )
    return with_row_number(read_dataset(spark, root, keyed_df.schema), files).select(
        "fid", "hilbert_key", "row_no"
    )


def quadtree_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one partition per quadtree cell and return its count and extent. Cells are smaller in dense areas."""
    root = f"{resolve_output_folder(spark, output)}/data"
    assigned_df = with_quadtree_cell(usable(tables.buildings(spark, data_dir)))
    with storage.staged(root, replace_depth=0) as staging_dir:
        write_dataset(assigned_df, staging_dir, "square={depth}_{cell_x}_{cell_y}")
    cells = read_dataset(spark, root, assigned_df.schema).groupBy(
        "depth", "cell_x", "cell_y"
    )
    return cells.agg(F.count("*").alias("n_buildings"), *extent_aggregates())


def kdtree_partitions(spark: SparkSession, data_dir: str, levels: int = 6) -> DataFrame:
    """Return the count and extent of each k-d tree partition (64 by default), equally sized regardless of skew."""
    assigned_df = with_kd_partition(
        usable(tables.buildings(spark, data_dir)).select("fid", "bbox"), levels
    )
    return assigned_df.groupBy("partition_no").agg(
        F.count("*").alias("n_buildings"),
        F.min("fid").alias("min_fid"),
        *extent_aggregates(),
    )
