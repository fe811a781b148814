"""Compare file formats, partitioning schemes and sort orders by storage size and bbox query scan cost."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import tables
from plinth.functions.values import aggregate_bbox, finite_or_null
from plinth.operators.box_join import box_join
from plinth.operators.features import (
    Bounds,
    clean_geometry,
    filter_bbox,
    normalize_geometry,
    usable,
)
from plinth.operators.groups import ScanPass, group_size, position, scan_large_groups
from plinth.operators.layout import with_hilbert_key
from plinth.plans.inputs import query_windows
from plinth.plans.inventory import with_size_savings
from plinth.plans.partitioning import FOLDER_PER_COUNTRY, with_region
from plinth.plans.windows import FULL_GRID_BOUNDS
from plinth.session import (
    resolve_output_folder,
    run_concurrently,
    scoped_shuffle_partitions,
    stored,
    stored_with,
)
from plinth.sources.geopackage import read_geopackage, write_geopackage
from plinth.sources.geoparquet import Encoding, read_dataset, write_dataset

PLAIN_PARQUET = Encoding(compression="snappy", geo=False)
_CHUNK_CELL_METRES = 65536.0


def format_benchmark(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: Bounds = FULL_GRID_BOUNDS,
) -> DataFrame:
    """Write each country's buildings in four formats, and compare file sizes and query results."""
    output = resolve_output_folder(spark, output)
    buildings, metrics = stored_with(
        clean_geometry(tables.buildings(spark, data_dir)), n_rows=F.count("*")
    )
    plain_df = buildings.drop("bbox").withColumnRenamed("geometry", "geom")
    hilbert_df = with_hilbert_key(buildings, by=["country"])
    sort_keys = [F.asc_nulls_last("hilbert_key"), "fid"]
    writers = {
        "gpkg": lambda: write_geopackage(buildings, f"{output}/gpkg", "{country}.gpkg"),
        "zipped gpkg": lambda: write_geopackage(
            buildings, f"{output}/zipped", "{country}.gpkg.zip"
        ),
        "plain parquet": lambda: write_dataset(
            plain_df, f"{output}/plain", FOLDER_PER_COUNTRY, encoding=PLAIN_PARQUET
        ),
        "sorted parquet": lambda: write_dataset(
            hilbert_df, f"{output}/sorted", FOLDER_PER_COUNTRY, order=sort_keys
        ),
    }
    with scoped_shuffle_partitions(spark, metrics["n_rows"]):
        files = dict(zip(writers, run_concurrently(spark, *writers.values())))
    datasets = {
        "gpkg": read_geopackage(
            files["gpkg"].select("country", "file_name", "path"), "height double"
        ).all_rows(),
        "plain parquet": read_dataset(spark, f"{output}/plain", plain_df.schema),
        "sorted parquet": read_dataset(spark, f"{output}/sorted", hilbert_df.schema),
    }
    sizes = (
        _union_with_label("format", files)
        .groupBy("country", "format")
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )
    results = _union_with_label(
        "format",
        {
            name: _run_comparison_queries(normalize_geometry(df), window)
            for name, df in datasets.items()
        },
    )
    return with_size_savings(sizes, ["country"]).join(
        results, ["country", "format"], "left"
    )


def partitioning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partitions and rows each bbox query scans with single-file, per-country and per-region layouts."""
    buildings = usable(tables.buildings(spark, data_dir), "lonlat_centre")
    buildings = buildings.select("fid", "country", "bbox", "lonlat_centre")
    regions = with_region(
        stored(buildings), tables.boundaries(spark, data_dir)
    ).groupBy("country", "boundary_id")
    regions = regions.agg(aggregate_bbox().alias("bbox"), F.count("*").alias("n_rows"))
    scheme = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'single' END AS scheme"
    )
    partitions = regions.rollup("country", "boundary_id").agg(
        scheme, aggregate_bbox().alias("extent"), F.sum("n_rows").alias("n_rows")
    )
    return _count_scanned_chunks(
        query_windows(spark, data_dir),
        partitions,
        "scheme",
        ["single", "country", "region"],
        "n_partitions",
    )


def ordering_comparison(
    spark: SparkSession, data_dir: str, n_groups: int = 256
) -> DataFrame:
    """Count the row groups and rows each bbox query scans in source, shuffled and Hilbert order."""
    buildings = with_hilbert_key(
        stored(usable(tables.buildings(spark, data_dir)).select("fid", "bbox"))
    )
    sort_keys = {
        "source": "0L, X''",
        "shuffled": "0L, unhex(md5(string(fid)))",
        "hilbert": "hilbert_key, X''",
    }
    stack_args = ", ".join(f"'{name}', {key}" for name, key in sort_keys.items())
    orderings = buildings.selectExpr(
        "fid",
        "bbox",
        f"stack({len(sort_keys)}, {stack_args}) AS (ordering, number, digest)",
    )
    ranked = scan_large_groups(
        orderings,
        ["ordering"],
        ScanPass(["number", "digest", "fid"], {"place": position(), "n": group_size()}),
    )
    row_groups = ranked.groupBy(
        "ordering", F.expr(f"{n_groups} * place DIV n AS row_group")
    )
    row_groups = row_groups.agg(
        aggregate_bbox().alias("extent"), F.count("*").alias("n_rows")
    )
    return _count_scanned_chunks(
        query_windows(spark, data_dir),
        row_groups,
        "ordering",
        list(sort_keys),
        "n_groups",
    )


def _union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(label_col, F.lit(name)) for name, df in dfs.items()),
    )


def _run_comparison_queries(buildings: DataFrame, window: Bounds) -> DataFrame:
    """Compute the row count, height statistics and bbox match count per country."""
    heights = buildings.select(
        "country", finite_or_null("height").alias("height"), F.lit(False).alias("hit")
    )
    matches = filter_bbox(buildings, window).selectExpr("country", "NULL", "true")
    return (
        heights.union(matches)
        .groupBy("country")
        .agg(
            F.expr("count_if(NOT hit) AS n_rows"),
            F.min("height").alias("min_height"),
            F.max("height").alias("max_height"),
            F.avg("height").alias("mean_height"),
            F.count_if("hit").alias("n_in_window"),
        )
    )


def _count_scanned_chunks(
    windows: DataFrame,
    chunks: DataFrame,
    layout_col: str,
    layouts: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Count the chunks whose ``extent`` intersects each valid window and sum their ``n_rows``, per layout."""
    windows = windows.filter("window IS NOT NULL").select("window_id", "window")
    matches = box_join(
        windows,
        "window",
        stored(chunks.select(layout_col, "extent", "n_rows")),
        "extent",
        _CHUNK_CELL_METRES,
    )
    all_pairs = windows.select(
        F.explode(F.lit(list(layouts))).alias(layout_col),
        "window_id",
        F.lit(None).cast("long").alias("n_rows"),
    )
    return (
        all_pairs.unionByName(matches.select(*all_pairs.columns))
        .groupBy(layout_col, "window_id")
        .agg(
            F.count("n_rows").alias(count_col),
            F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        )
    )
