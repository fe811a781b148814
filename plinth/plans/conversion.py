"""Convert source files to other formats and layouts.

The ``to_...`` functions accept any DataFrame of files (see ``sources.decoding``). They write to
``output/data``, and record rejected files in ``output/broken`` and ``output/unsupported``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import tables
from plinth.functions.names import extract_country_code
from plinth.functions.values import extent_aggregates, finite_or_null, uniform
from plinth.kernels.crs import LONLAT, SUPPORTED_EPSG_CODES
from plinth.operators.features import (
    BBOX_SCHEMA,
    clean_geometry,
    reproject,
    usable,
    with_h3,
    with_measures,
)
from plinth.operators.groups import ScanPass, join_group_values, position, scan_groups
from plinth.operators.layout import with_hilbert_key
from plinth.plans.inputs import converted_files, downloads
from plinth.session import (
    resolve_output_folder,
    run_concurrently,
    stored,
    materialize_for_join,
)
from plinth.sources import flatgeobuf, geopackage, geoparquet
from plinth.sources.decoding import Decoded
from plinth.sources.geoparquet import Encoding, read_dataset, write_dataset
from plinth.sources.outputs import (
    list_finished_files,
    filter_pending_rows,
    with_placeholders,
)
from plinth.storage import staged
from plinth.tables import ATTRIBUTE_SCHEMA

DATASET_PER_FILE = "file_id={file_id}"
FLATGEOBUF_PER_FILE = "{file_id}/{stem}.fgb"
# Optimized for file size: a high compression level and no bounding boxes.
COMPACT_ENCODING = Encoding(compression_level=15, row_group_rows=100_000)
NO_CELL = "none"

_SOURCE_ORDER = ("member", "layer", "fid")


def to_clustered_geoparquet(
    files: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Convert each GeoPackage to a Hilbert-sorted GeoParquet dataset with bounding boxes.

    Preserves the source column types. Returns all completed output files.
    """
    root = f"{output}/data"
    pending = filter_pending_rows(files, root, DATASET_PER_FILE, overwrite)
    decoded = geopackage.read_geopackage(pending, own_types=True, boxes=True).reporting(
        f"{output}/broken"
    )
    hilbert_df = with_hilbert_key(clean_geometry(decoded.rows), by=["file_id"])
    output_df = _with_per_file_layout(
        hilbert_df,
        decoded.files.filter("is_empty"),
        decoded,
        "hilbert_key",
        "geometry",
        "bbox",
    )
    write_dataset(
        output_df,
        root,
        DATASET_PER_FILE,
        order=[F.asc_nulls_last("hilbert_key"), *_SOURCE_ORDER],
    )
    return list_finished_files(files.sparkSession, root, "file_id bigint")


def convert_clustered(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Convert all downloads to spatially sorted GeoParquet, and return the written features with row numbers."""
    files = to_clustered_geoparquet(
        downloads(spark, data_dir), resolve_output_folder(spark, output), overwrite
    )
    schema = f"id string, height double, age int, type string, hilbert_key bigint, {BBOX_SCHEMA}"
    part_files = files.select(
        "file_id", geoparquet.first_row().alias("first_row"), "file_name", "path"
    )
    features = (
        geoparquet.read_geoparquet(part_files, schema)
        .all_rows()
        .withColumn("row_no", F.expr("first_row + row_no"))
    )
    return features.select(
        "file_id",
        "row_no",
        "hilbert_key",
        "id",
        "height",
        "age",
        "type",
        "epsg",
        "bbox.*",
    )


def to_compact_geoparquet(
    files: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Convert each GeoPackage to a size-optimized GeoParquet dataset.

    Preserves the source column types and row order. Returns all completed output files.
    """
    root = f"{output}/data"
    pending = filter_pending_rows(files, root, DATASET_PER_FILE, overwrite)
    decoded = geopackage.read_geopackage(pending, own_types=True).reporting(
        f"{output}/broken"
    )
    output_df = _with_per_file_layout(
        clean_geometry(decoded.rows).drop("bbox"),
        decoded.files.filter("is_empty"),
        decoded,
        "geometry",
    )
    write_dataset(
        output_df,
        root,
        DATASET_PER_FILE,
        order=_SOURCE_ORDER,
        encoding=COMPACT_ENCODING,
    )
    return list_finished_files(files.sparkSession, root, "file_id bigint")


def convert_compact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Convert all downloads to size-optimized GeoParquet, and return status and output statistics per download."""
    sources = downloads(spark, data_dir)
    files = to_compact_geoparquet(
        sources, resolve_output_folder(spark, output), overwrite
    )
    written = geoparquet.read_geoparquet(
        files.select("file_id", "file_name", "path"), "height double"
    )
    file_stats = written.files.groupBy("file_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.max(F.array_join("columns", ",")).alias("column_names"),
    )
    feature_stats = (
        written.all_rows()
        .groupBy("file_id")
        .agg(
            F.count("geometry").alias("n_geometries"),
            F.sum(F.length("geometry")).alias("geometry_bytes"),
            F.sum(finite_or_null("height")).alias("sum_height"),
        )
    )
    return (
        sources.select("file_id")
        .join(file_stats, "file_id", "left")
        .join(feature_stats, "file_id", "left")
        .selectExpr(
            "file_id",
            "n_rows IS NOT NULL AS ok",
            "n_rows",
            *(
                f"if(n_rows IS NULL, NULL, coalesce({name}, 0)) AS {name}"
                for name in ("n_geometries", "geometry_bytes")
            ),
            "sum_height",
            "column_names",
        )
    )


def to_lonlat_dataset(
    files: DataFrame, output: str, attributes: str | None = None
) -> DataFrame:
    """Reproject each GeoPackage from its source CRS, write a single lon/lat dataset, and return its rows.

    Every usable feature keeps its ``source_epsg`` and its original first vertex (``source_x``, ``source_y``).
    """
    decoded = geopackage.read_geopackage(
        files, attributes, SUPPORTED_EPSG_CODES
    ).reporting(f"{output}/broken")
    source_features = (
        with_measures(decoded.rows, "first_point")
        .filter("first_point IS NOT NULL")
        .withColumns(
            {
                "source_epsg": F.col("epsg"),
                "source_x": F.col("first_point.x"),
                "source_y": F.col("first_point.y"),
            }
        )
    )
    features = reproject(source_features.drop("first_point"), LONLAT)
    write_dataset(features, f"{output}/data")
    return read_dataset(files.sparkSession, f"{output}/data", features.schema)


def to_h3_partitions(files: DataFrame, output: str, resolution: int = 4) -> DataFrame:
    """Merge all GeoPackages into one lon/lat dataset partitioned by H3 cell, and return the output files."""
    decoded = geopackage.read_geopackage(files, systems=SUPPORTED_EPSG_CODES).reporting(
        f"{output}/broken"
    )
    h3_df = with_h3(reproject(decoded.rows, LONLAT, "lonlat_centroid"), resolution)
    features = h3_df.drop("lonlat_centroid").fillna({"h3_cell": NO_CELL})
    with staged(f"{output}/data", replace_depth=0) as staging_dir:
        write_dataset(features, staging_dir, "h3_cell={h3_cell}")
    return list_finished_files(files.sparkSession, f"{output}/data", "h3_cell string")


def partition_by_h3(
    spark: SparkSession, data_dir: str, output: str | None = None, resolution: int = 4
) -> DataFrame:
    """Partition all downloads by H3 cell, and return statistics per partition.

    Unusable features are written to the "none" partition.
    """
    output = resolve_output_folder(spark, output)
    to_h3_partitions(downloads(spark, data_dir), output, resolution)
    dataset = read_dataset(
        spark,
        f"{output}/data",
        f"h3_cell string, file_id bigint, height double, {BBOX_SCHEMA}",
    )
    return dataset.groupBy("h3_cell").agg(
        F.count("*").alias("n_features"),
        F.countDistinct("file_id").alias("n_files"),
        F.sum(finite_or_null("height")).alias("sum_height"),
        *extent_aggregates(),
    )


def to_flatgeobuf(
    files: DataFrame, output: str, overwrite: bool = False, index: bool = True
) -> DataFrame:
    """Convert each GeoPackage to a lon/lat FlatGeobuf file.

    Returns all completed output files, with the number of unusable features in ``n_skipped``.
    """
    spark, root = files.sparkSession, f"{output}/data"
    pending = filter_pending_rows(
        _with_stem(files), root, FLATGEOBUF_PER_FILE, overwrite
    )
    decoded = geopackage.read_geopackage(
        pending, systems=SUPPORTED_EPSG_CODES, own_types=True, boxes=True
    )
    features = decoded.reporting(f"{output}/broken").rows
    output_df = _with_per_file_layout(
        reproject(usable(features), LONLAT),
        decoded.files.filter("error IS NULL"),
        decoded,
    )
    with staged(root) as staging_dir:
        flatgeobuf.write_flatgeobuf(
            output_df,
            staging_dir,
            FLATGEOBUF_PER_FILE,
            _SOURCE_ORDER,
            hidden=_SOURCE_ORDER,
            index=index,
        )
        skipped = features.filter("bbox IS NULL").select("file_id", *_SOURCE_ORDER)
        skipped.write.parquet(f"{staging_dir}/_skipped/features")
    skipped = (
        spark.read.schema(skipped.schema)
        .parquet(f"{root}/_skipped/features")
        .distinct()
    )
    skip_counts = skipped.groupBy("file_id").agg(F.count("*").alias("n_skipped"))
    return (
        list_finished_files(spark, root, "file_id bigint")
        .join(skip_counts, "file_id", "left")
        .fillna({"n_skipped": 0})
    )


def write_flatgeobuf(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Convert all downloads to lon/lat FlatGeobuf, and return status and output statistics per download."""
    sources = downloads(spark, data_dir)
    files = to_flatgeobuf(sources, resolve_output_folder(spark, output), overwrite)
    written = flatgeobuf.read_flatgeobuf(
        files.select("file_id", "n_skipped", "file_name", "path"), "height double"
    )
    feature_stats = with_measures(written.all_rows(), "bbox").groupBy("file_id")
    feature_stats = feature_stats.agg(
        F.count("*").alias("n_features"),
        F.sum(finite_or_null("height")).alias("sum_height"),
        *extent_aggregates(),
    )
    statuses = _with_stem(sources).join(
        written.files.select("file_id", "n_skipped"), "file_id", "left"
    )
    return statuses.join(feature_stats, "file_id", "left").selectExpr(
        "file_id",
        "stem || '.fgb' AS out_name",
        "n_skipped IS NOT NULL AS ok",
        "n_skipped",
        "if(n_skipped IS NULL, NULL, coalesce(n_features, 0)) AS n_features",
        *feature_stats.columns[2:],
    )


def to_shuffled_geopackages(files: DataFrame, output: str, seed: int = 0) -> DataFrame:
    """Convert each FlatGeobuf file to a zipped GeoPackage in random feature order, and return the output files."""
    decoded = flatgeobuf.read_flatgeobuf(_with_stem(files)).reporting(
        f"{output}/broken"
    )
    random_scan = ScanPass(
        [uniform(seed, "file_id", "feature_no"), "feature_no"], {"fid": position()}
    )
    features = scan_groups(
        decoded.rows.drop("file_name"), ["file_id"], random_scan
    ).withColumn("fid", F.col("fid") + 1)
    empty_files = decoded.files.filter("is_empty").select("file_id", "stem", "epsg")
    output_df = stored(with_placeholders(with_measures(features, "bbox"), empty_files))
    return geopackage.write_geopackage(
        output_df, f"{output}/data", "{file_id}/{stem}.gpkg.zip"
    )


def shuffled_geopackage(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate unsorted inputs for layout comparisons from the FlatGeobuf files, and return each feature's new fid."""
    files = to_shuffled_geopackages(
        converted_files(spark, data_dir, ".fgb"),
        resolve_output_folder(spark, output),
        seed,
    )
    written = geopackage.read_geopackage(
        files.select("file_id", "file_name", "path"),
        "feature_no bigint, id string, height double",
    )
    features = with_measures(written.all_rows(), "area")
    return features.selectExpr(
        "file_id", "feature_no", "fid AS new_fid", "id", "height", "area"
    )


def read_converted(files: DataFrame, attributes: str = ATTRIBUTE_SCHEMA) -> Decoded:
    """Read FlatGeobuf and GeoParquet features in their source CRS, deriving ``country`` from the file name."""
    files = files.withColumn("country", extract_country_code("file_name"))
    fgb, parquet = run_concurrently(
        files.sparkSession,
        lambda: flatgeobuf.read_flatgeobuf(
            files.filter("endswith(file_name, '.fgb')"),
            attributes,
            SUPPORTED_EPSG_CODES,
        ),
        lambda: geoparquet.read_geoparquet(
            files.filter("NOT endswith(file_name, '.fgb')"),
            attributes,
            SUPPORTED_EPSG_CODES,
        ),
    )
    status_cols = ("file_id", "file_name", "country", "error")
    return Decoded(
        fgb.rows.unionByName(
            parquet.rows.withColumnRenamed("row_no", "feature_no")
        ).drop("file_name"),
        fgb.files.select(*status_cols).union(parquet.files.select(*status_cols)),
        fgb.n_rejected + parquet.n_rejected,
        fgb.n_unsupported + parquet.n_unsupported,
    )


def to_country_datasets(
    files: DataFrame, output: str, attributes: str = ATTRIBUTE_SCHEMA
) -> DataFrame:
    """Merge FlatGeobuf and GeoParquet files into one sorted lon/lat dataset per country.

    Returns the input files with their ``error``, if any.
    """
    decoded = read_converted(files, attributes).reporting(f"{output}/broken")
    features = stored(reproject(decoded.rows, LONLAT, "metre_key"))
    write_dataset(
        features,
        f"{output}/data",
        "country={country}",
        order=["metre_key", "file_id", "feature_no"],
    )
    return decoded.files


def compact_geoparquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the small converted files, in any format and CRS, into one dataset per country."""
    output = resolve_output_folder(spark, output)
    files = to_country_datasets(tables.load(spark, data_dir, "converted_files"), output)
    features = read_dataset(
        spark,
        f"{output}/data",
        f"country string, feature_no bigint, height double, {BBOX_SCHEMA}",
    )
    return (
        files.unionByName(features, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            F.count("file_id").alias("n_files"),
            F.count("error").alias("n_rejected"),
            F.count("feature_no").alias("n_rows"),
            F.sum(finite_or_null("height")).alias("sum_height"),
            *extent_aggregates(),
        )
    )


def _with_stem(files: DataFrame) -> DataFrame:
    return files.withColumn("stem", F.substring_index("file_name", ".", 1))


def _with_per_file_layout(
    df: DataFrame, placeholder_files: DataFrame, decoded: Decoded, *extra_cols: str
) -> DataFrame:
    """Attach each source file's CRS and column list, adding placeholders so empty files still produce output."""
    columns = F.to_json(
        F.concat("attributes", F.lit(list(extra_cols)).cast("array<string>"))
    ).alias("_columns")
    layouts = materialize_for_join(
        decoded.files.filter("error IS NULL").select("file_id", "epsg", columns)
    )
    output_keys = placeholder_files.select(
        *(key for key in ("file_id", "stem") if key in df.columns)
    )
    return join_group_values(
        with_placeholders(df.drop("file_name", "epsg"), output_keys),
        layouts,
        ["file_id"],
    )
