"""Enforce feature and size budgets on building tiles. Each building is assigned to the tile containing its centre."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import tables
from plinth.functions.tiles import TILE, metres_per_tile_unit
from plinth.kernels.clip import EXTENT
from plinth.kernels.crs import MERCATOR
from plinth.operators import thinning
from plinth.operators.features import reproject, usable
from plinth.operators.thinning import MAX_TILE_BYTES, MAX_TILE_FEATURES, TINY_SIDE
from plinth.operators.tile_encoding import encode
from plinth.operators.tiling import clip_to_tile, with_tile, with_world_position
from plinth.operators.zoom_plan import BUILDINGS, explode_zooms, with_band
from plinth.plans.inputs import load_positioned_buildings, load_zoom_bands
from plinth.plans.tile_building import BUILDING_CONTENT, BUILDING_ZOOMS
from plinth.session import resolve_output_folder, repartition_if_small, stored
from plinth.sources.geoparquet import read_dataset, write_dataset
from plinth.sources.outputs import publish_table
from plinth.tables import ATTRIBUTE_COLUMNS

# The most selective key comes first to speed up Spark's sort.
COUNTRY_TILE_KEYS = ("x", "y", "z", "country")
_POSITION_COLUMNS = ("fid", "country", "metre_key", "world_x", "world_y")


def thin_tiles(
    spark: SparkSession, data_dir: str, budget: int = MAX_TILE_FEATURES
) -> DataFrame:
    """Return the buildings retained at each zoom level after thinning to at most ``budget`` per country and tile."""
    buildings = stored(
        load_positioned_buildings(spark, data_dir, "metre_key").select(
            *_POSITION_COLUMNS
        ),
        columnar=True,
    )
    thinned_df = thinning.drop_crowded(
        buildings, COUNTRY_TILE_KEYS, budget, BUILDING_ZOOMS
    )
    return thinned_df.select("z", "fid", "country", "x", "y", "n_before")


def coalesce_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: int = MAX_TILE_FEATURES,
) -> DataFrame:
    """Merge buildings that exceed a tile's budget into their neighbours and return the features at each zoom level.

    Merged geometries are written to ``output/features`` with the attributes of the building they were merged into.
    """
    root = f"{resolve_output_folder(spark, output)}/features"
    buildings = load_positioned_buildings(
        spark, data_dir, "metre_key", "n_polygons", "area"
    )
    buildings = stored(
        buildings.select(
            *_POSITION_COLUMNS, *ATTRIBUTE_COLUMNS, "n_polygons", "area", "geometry"
        ),
        columnar=True,
    )
    feature_parts = thinning.coalesce_crowded(
        buildings, COUNTRY_TILE_KEYS, ATTRIBUTE_COLUMNS, budget, BUILDING_ZOOMS
    )
    write_dataset(
        feature_parts.withMetadata("geometry", buildings.schema["geometry"].metadata),
        root,
    )
    return (
        read_dataset(spark, root, feature_parts.schema)
        .groupBy("z", "fid", "country", "x", "y")
        .agg(
            F.first("height").alias("height"),
            *(F.sum(name).alias(name) for name in ("n_merged", "n_polygons", "area")),
        )
    )


def fit_tile_bytes(
    spark: SparkSession, data_dir: str, budget: int = MAX_TILE_BYTES
) -> DataFrame:
    """Encode and gzip each non-empty tile, dropping buildings from its densest areas until it fits ``budget`` bytes."""
    tile_config = replace(
        BUILDING_CONTENT, max_features=None, max_bytes=budget, merge=False
    )
    buildings = reproject(
        repartition_if_small(tables.buildings(spark, data_dir)),
        MERCATOR,
        "lonlat_centre",
        "metre_key",
    )
    buildings = with_world_position(usable(buildings))
    buildings = stored(
        buildings.select(*_POSITION_COLUMNS, *ATTRIBUTE_COLUMNS, "geometry")
    ).withColumn("layer", F.lit(BUILDINGS))
    tiled_df = with_tile(explode_zooms(buildings, *BUILDING_ZOOMS))
    tiles = encode(
        clip_to_tile(tiled_df, keep_invisible=True), tiled_df, [], tile_config
    )
    return tiles.selectExpr(
        *TILE, "n_input", "full_bytes", "n_features AS n_kept", "gzipped AS data"
    )


def reduce_tiny_polygons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace footprints too small to render with a few squares of the same total area, so that towns stay visible.

    The squares are written to ``output/squares`` as tile features, each with the attributes of the building
    it is centred on. Return per-tile statistics on the replaced footprints.
    """
    root = f"{resolve_output_folder(spark, output)}/squares"
    buildings = load_positioned_buildings(
        spark, data_dir, "metre_key", "area", "mercator_area"
    ).filter("area > 0")
    buildings = explode_zooms(
        with_band(buildings, F.lit(BUILDINGS), load_zoom_bands(spark, data_dir))
    )
    tiny_polygons = buildings.withColumn(
        "_share", thinning.tiny_share("mercator_area")
    ).filter("_share IS NOT NULL")
    unit_area = F.expr(
        f"mercator_area * pow(4, z) / {metres_per_tile_unit(0) ** 2}d AS unit_area"
    )
    tiny_polygons = stored(
        with_tile(tiny_polygons).select(
            *_POSITION_COLUMNS, *TILE, *ATTRIBUTE_COLUMNS, "_share", unit_area
        )
    )

    squares = thinning.standing_in(tiny_polygons, COUNTRY_TILE_KEYS)
    for axis in "xy":
        centre = F.expr(
            f"int(round((world_{axis} * shiftleft(1, z) - {axis}) * {EXTENT}))"
        )
        squares = squares.withColumns(
            {f"{axis}0": centre - TINY_SIDE // 2, f"{axis}1": centre + TINY_SIDE // 2}
        )
    square_wkt = F.format_string(
        "POLYGON ((%1$d %2$d, %3$d %2$d, %3$d %4$d, %1$d %4$d, %1$d %2$d))",
        "x0",
        "y0",
        "x1",
        "y1",
    )
    squares = squares.select(
        *COUNTRY_TILE_KEYS, "fid", *ATTRIBUTE_COLUMNS, square_wkt.alias("wkt")
    )
    publish_table(squares, root)

    written_squares = (
        spark.read.schema(squares.schema)
        .parquet(root)
        .selectExpr(*COUNTRY_TILE_KEYS, "NULL AS unit_area")
    )
    return (
        tiny_polygons.select(*written_squares.columns)
        .union(written_squares)
        .groupBy("country", *TILE)
        .agg(
            F.count("unit_area").alias("n_tiny"),
            F.sum("unit_area").alias("tiny_area"),
            F.expr("count_if(unit_area IS NULL) AS n_squares"),
        )
    )
