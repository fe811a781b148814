"""Incremental ingestion of downloads into a single buildings table, loading each file exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import storage, tables
from plinth.functions.values import extent_aggregates
from plinth.kernels.crs import LONLAT, SUPPORTED_EPSG_CODES
from plinth.operators.features import BBOX_SCHEMA, reproject
from plinth.operators.groups import join_group_values
from plinth.session import (
    resolve_output_folder,
    run_concurrently,
    stored,
    materialize_for_join,
)
from plinth.sources.catalogue import choose_countries, downloads_of, manifest
from plinth.sources.geopackage import read_geopackage
from plinth.sources.geoparquet import PLAIN_ENCODING, read_dataset, write_dataset
from plinth.sources.outputs import with_placeholders

_PROVENANCE_SCHEMA = (
    "country string, file_id bigint, download_link string, fetched_at timestamp_ntz"
)
_PARTITION_TEMPLATE = "country={country}"


@dataclass(frozen=True)
class Warehouse:
    """A directory of three tables, partitioned by country and always committed together.

    ``buildings`` is lon/lat GeoParquet, ``quarantine`` holds unusable features with a rejection reason, and
    ``files`` tracks every file processed so far, with an ``error`` if it was rejected.
    """

    root: str

    def load(self, files_df: DataFrame) -> None:
        """Append the GeoPackages (with ``country`` and ``fetched_at``) that have not been committed yet."""
        storage.recover(self.root)
        if storage.exists(f"{self.root}/files"):
            ingested_df = self._read(files_df.sparkSession, "files").select(
                "country", "file_id"
            )
            files_df = join_group_values(
                files_df,
                materialize_for_join(ingested_df),
                ingested_df.columns,
                "left_anti",
            )
        self._write(files_df, replaced=None)

    def follow(self, countries_df: DataFrame, downloads_df: DataFrame) -> None:
        """Sync the warehouse so it contains exactly the files from each country's ``download_link``.

        A country whose link has changed is overwritten in one commit, and one that is no longer listed is emptied.
        """
        files_df = downloads_of(countries_df, downloads_df)
        storage.recover(self.root)
        if storage.exists(f"{self.root}/files"):
            stale_df = self._read(files_df.sparkSession, "files").join(
                countries_df, countries_df.columns, "left_anti"
            )
            stale_df = materialize_for_join(stale_df.select("country").distinct())
            if not stale_df.isEmpty():
                self._write(
                    files_df.join(stale_df, "country", "left_semi"), replaced=stale_df
                )
        self.load(files_df)

    def _write(self, files_df: DataFrame, replaced: DataFrame | None) -> None:
        decoded = read_geopackage(files_df, systems=SUPPORTED_EPSG_CODES)
        features_df = reproject(
            decoded.rows.withColumn("as_delivered", F.struct("epsg", "geometry")),
            LONLAT,
        )
        features_df = stored(
            features_df.withColumn(
                "as_delivered", F.expr("if(bbox IS NULL, as_delivered, NULL)")
            )
        )
        quarantine_df = features_df.filter("bbox IS NULL").selectExpr(
            "* EXCEPT (geometry, bbox, as_delivered)",
            "as_delivered.geometry",
            "as_delivered.epsg AS source_epsg",
            "if(as_delivered.geometry IS NULL, 'no geometry', 'unusable geometry') AS reason",
        )
        with storage.staged(self.root, None if replaced is None else 2) as staging_dir:

            def write(df: DataFrame, table_name: str, **options: object) -> None:
                df = df if replaced is None else with_placeholders(df, replaced)
                write_dataset(
                    df, f"{staging_dir}/{table_name}", _PARTITION_TEMPLATE, **options
                )

            run_concurrently(
                files_df.sparkSession,
                lambda: write(
                    features_df.filter("bbox IS NOT NULL").drop("as_delivered"),
                    "buildings",
                ),
                lambda: write(quarantine_df, "quarantine", encoding=PLAIN_ENCODING),
                lambda: write(decoded.files, "files", encoding=PLAIN_ENCODING),
            )

    def summary(self, spark: SparkSession, *group_cols: str) -> DataFrame:
        """Aggregate file counts, feature counts and extent, optionally by ``country`` and/or ``fetch_day``."""
        df = self._read(spark, "files", "file_name string", "error string")
        for table_df in (
            self._read(spark, "buildings", BBOX_SCHEMA),
            self._read(spark, "quarantine", "reason string"),
        ):
            df = df.unionByName(table_df, allowMissingColumns=True)
        count_cols = {
            "n_files": "file_name",
            "n_broken": "error",
            "n_loaded": "bbox",
            "n_quarantined": "reason",
        }
        grouped = df.withColumn("fetch_day", F.to_date("fetched_at")).groupBy(
            *group_cols
        )
        return grouped.agg(
            *(F.count(column).alias(name) for name, column in count_cols.items()),
            *extent_aggregates(),
        )

    def _read(self, spark: SparkSession, table_name: str, *columns: str) -> DataFrame:
        return read_dataset(
            spark,
            f"{self.root}/{table_name}",
            ", ".join([_PROVENANCE_SCHEMA, *columns]),
        )


def ingest_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the current, openly licensed downloads and summarize loaded and rejected data per country."""
    countries_df = stored(
        choose_countries(manifest(tables.load(spark, data_dir, "catalogue")))
    )
    warehouse = Warehouse(f"{resolve_output_folder(spark, output)}/warehouse")
    warehouse.follow(countries_df, tables.load(spark, data_dir, "gpkg_files"))
    summary_df = countries_df.select("country").join(
        warehouse.summary(spark, "country"), "country", "left"
    )
    return summary_df.fillna(0, ["n_files", "n_broken", "n_loaded", "n_quarantined"])
