"""Streaming ingestion of downloaded files and building corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plinth import tables
from plinth.functions.names import extract_country_code
from plinth.functions.values import finite_or_null
from plinth.plans.corrections import (
    UPSERT_BUILDINGS_SQL,
    BuildingTable,
    set_aside_invalid,
)
from plinth.plans.ingest import Warehouse
from plinth.session import resolve_output_folder
from plinth.streaming import feeds


def start_conversion(
    files: DataFrame, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest incoming GeoPackages. The warehouse skips files it has already loaded, so batch replays are idempotent."""
    files = files.drop("download_link").withColumn(
        "country", extract_country_code("file_name")
    )
    return feeds.start(
        files, lambda batch_df, _: warehouse.load(batch_df), checkpoint, interval
    )


def stream_convert_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the downloads to lon/lat GeoParquet as a stream, and return a summary per country and fetch day."""
    output = resolve_output_folder(spark, output)
    warehouse = Warehouse(f"{output}/warehouse")
    files = feeds.replay_table(
        spark, data_dir, "gpkg_files", "fetched_at", f"{output}/feed"
    )
    start_conversion(files, warehouse, f"{output}/checkpoint").awaitTermination()
    return (
        warehouse.summary(spark, "country", "fetch_day")
        .withColumnRenamed("n_loaded", "n_features")
        .drop("n_quarantined")
    )


def start_corrections(
    edits: DataFrame, table: BuildingTable, output: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of edits into the table. The merge is idempotent, so a replayed batch is a no-op."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        set_aside_invalid(batch_df, f"{output}/invalid_edits", batch_id)
        table.merge(batch_df)

    return feeds.start(edits, merge_batch, f"{output}/checkpoint", interval)


EDITED_COUNTRY_FIGURES_SQL = f"""
SELECT country, count(*) AS n_buildings, count(edit_id) AS n_edited,
    min(h) AS min_height, max(h) AS max_height, avg(h) AS mean_height
FROM (SELECT *, if(isfinite(height), height, NULL) AS h FROM ({UPSERT_BUILDINGS_SQL})) GROUP BY country
"""


def stream_apply_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply a stream of corrections to the stored building table, and return statistics per country."""
    output = resolve_output_folder(spark, output)
    table = BuildingTable(spark, f"{output}/buildings").create(
        tables.load(spark, data_dir, "buildings")
    )
    edits = feeds.replay_table(
        spark, data_dir, "building_edits", "received_at", f"{output}/feed"
    )
    start_corrections(edits, table, output).awaitTermination()
    return (
        table.read()
        .withColumn("height", finite_or_null("height"))
        .groupBy("country")
        .agg(
            F.count("*").alias("n_buildings"),
            F.count("edit_id").alias("n_edited"),
            F.min("height").alias("min_height"),
            F.max("height").alias("max_height"),
            F.avg("height").alias("mean_height"),
        )
    )
