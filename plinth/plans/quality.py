"""Data quality checks for rows that would fail conversion or make the map inaccurate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import storage, tables
from plinth.operators import footprints
from plinth.operators.features import usable, with_measures
from plinth.operators.groups import join_group_values
from plinth.operators.regions import join_points_to_regions
from plinth.session import (
    resolve_output_folder,
    repartition_if_small,
    stored,
    materialize_for_join,
)

# SQL predicates defining the plausible values of each attribute.
PLAUSIBILITY_RULES = {
    "height": "height > 0 AND height <= 500",
    "age": "age BETWEEN 1000 AND 2026",
    "type": "type IN ('residential', 'non-residential')",
}
QUALITY_CHECKS = {
    "geom_null": "geometry IS NULL",
    "geom_unusable": "geometry IS NOT NULL AND area IS NULL",
    "zero_area": "area = 0",
    "self_crossing": "self_crossing",
    "id_null": "id IS NULL",
    "id_repeated": "fid > first_fid",
    **{f"{name}_odd": f"NOT ({rule})" for name, rule in PLAUSIBILITY_RULES.items()},
}


def with_problems(buildings: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing the names of the ``QUALITY_CHECKS`` that each building fails."""
    id_counts = (
        buildings.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("fid").alias("first_fid"), F.count("*").alias("n"))
    )
    duplicate_ids = materialize_for_join(id_counts.filter("n > 1").drop("n"))
    enriched_df = with_measures(
        join_group_values(repartition_if_small(buildings), duplicate_ids, ["id"]),
        "area",
        "self_crossing",
    )
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in QUALITY_CHECKS.items()
    )
    return enriched_df.select(
        *buildings.columns, F.expr(f"array_compact(array({checks_sql})) AS problems")
    )


def validate_buildings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the buildings into clean and quarantine tables and return one row per failed check."""
    root = f"{resolve_output_folder(spark, output)}/data"
    checked_df = with_problems(tables.buildings(spark, data_dir))
    with storage.staged(root, replace_depth=0) as staging_dir:
        target_table = F.expr("if(size(problems) = 0, 'clean', 'quarantine')")
        checked_df.withColumn("table", target_table).write.mode("append").partitionBy(
            "table"
        ).parquet(staging_dir)
    quarantine_df = (
        spark.read.schema(checked_df.withColumn("table", target_table).schema)
        .parquet(root)
        .filter("table = 'quarantine'")
    )
    return quarantine_df.select(
        "fid", F.explode("problems").alias("problem"), "country"
    )


def overlapping_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate building pairs, defined as overlapping by at least half of the smaller footprint."""
    return footprints.find_overlapping_pairs(
        tables.buildings(spark, data_dir), "id"
    ).selectExpr(
        "first.fid AS fid_a",
        "second.fid AS fid_b",
        "shared_area",
        "coalesce(first.id = second.id, false) AS same_id",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicated building to its group's canonical record, with one row per building rather than per pair."""
    return footprints.find_duplicate_groups(tables.buildings(spark, data_dir))


def border_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buildings located outside their source file's country, along with the country that contains them."""
    buildings = stored(
        usable(
            repartition_if_small(tables.buildings(spark, data_dir)), "lonlat_centre"
        ).select("fid", "country", "lonlat_centre")
    )
    countries = tables.boundaries(spark, data_dir).filter("admin_level = 'ADM0'")
    matches = join_points_to_regions(
        buildings,
        "lonlat_centre",
        countries.selectExpr("boundary_id", "country AS found", "geometry"),
        "boundary_id",
    )
    match_summary = (
        buildings.unionByName(matches, allowMissingColumns=True)
        .groupBy("fid", "country")
        .agg(
            F.expr("count_if(found = country) AS n_at_home"),
            F.min_by("found", "boundary_id").alias("found_country"),
        )
    )
    return match_summary.filter("n_at_home = 0").drop("n_at_home")
