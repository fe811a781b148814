"""Batch queries for web map events: clicks, views and searches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth import tables
from plinth.functions.geometry import transform_point
from plinth.functions.names import search_key
from plinth.functions.tiles import TILE, display_zoom, tile_index, world_x, world_y
from plinth.functions.values import box, all_finite
from plinth.kernels.crs import EUROPE, LONLAT
from plinth.operators import picking
from plinth.operators.features import usable
from plinth.operators.groups import join_group_values
from plinth.operators.regions import join_points_to_regions
from plinth.operators.window_totals import aggregate_in_windows
from plinth.operators.zoom_plan import BUILDINGS
from plinth.session import stored, materialize_for_join
from plinth.sources.pmtiles import read_tiles

IN_MAP_BOUNDS = "lon BETWEEN -180 AND 180 AND lat BETWEEN -85 AND 85"
CLICK = f"kind = 'click' AND {IN_MAP_BOUNDS}"
_MAX_VIEW_LATITUDE = 85.05
_INDEXED_PREFIX_LENGTH = 24


def clicks(events: DataFrame) -> DataFrame:
    """Return the click events within the map bounds, deduplicated by ``event_id``."""
    return (
        events.filter(CLICK)
        .select("event_id", "session_id", "lon", "lat")
        .dropDuplicates(["event_id"])
    )


def with_metre_point(events: DataFrame) -> DataFrame:
    """Replace ``lon`` and ``lat`` with a ``point`` in EPSG:3035 and materialize the result."""
    return stored(
        events.withColumn("point", transform_point("lon", "lat", LONLAT, EUROPE)).drop(
            "lon", "lat"
        )
    )


def pick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected building and the hit count for each click that intersects a building."""
    attributes = ("height", "age", "type")
    points = with_metre_point(clicks(tables.load(spark, data_dir, "map_events")))
    return picking.pick_buildings(
        points, tables.buildings(spark, data_dir), attributes
    ).select("event_id", "fid", *attributes, "n_hits")


def nearest_building(
    spark: SparkSession, data_dir: str, within_metres: float = 50.0
) -> DataFrame:
    """Find the nearest building up to ``within_metres`` from each click, so that a near miss still selects one."""
    points = with_metre_point(clicks(tables.load(spark, data_dir, "map_events")))
    matched = picking.with_nearest_building(
        points, tables.buildings(spark, data_dir), within_metres
    )
    return matched.selectExpr("event_id", "fid", "distance AS distance_m")


def pick_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the administrative unit containing each click at every admin level, with its popup labels."""
    points = clicks(tables.load(spark, data_dir, "map_events")).selectExpr(
        "event_id", "struct(lon AS x, lat AS y) AS point"
    )
    hits = join_points_to_regions(
        points,
        "point",
        tables.boundaries(spark, data_dir).drop("country"),
        "boundary_id",
    )
    return hits.groupBy("event_id", "admin_level").agg(
        F.min("boundary_id").alias("boundary_id"),
        F.min_by("shape_name", "boundary_id").alias("name"),
        F.min_by("shape_iso", "boundary_id").alias("iso_code"),
        F.count("*").alias("n_hits"),
    )


def tiles_in_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each map view, count the requested tiles, those published with buildings, and their building features."""
    views = stored(_tile_ranges(tables.load(spark, data_dir, "map_events")))
    tiles = read_tiles(tables.load(spark, data_dir, "tile_archives"), "layers").rows
    published = (
        tiles.select(*TILE, F.inline("layers"))
        .filter(f"layer = '{BUILDINGS}' AND n_features > 0")
        .groupBy(*TILE)
        .agg(F.sum("n_features").alias("n_features"))
        .select(
            "z",
            box("x", "y", "x", "y").alias("bbox"),
            F.lit(1).cast("long").alias("n_found"),
            "n_features",
        )
    )
    view_totals = aggregate_in_windows(
        views, published, {"n_found": F.sum, "n_features": F.sum}, cell=8, keys=["z"]
    )
    return view_totals.fillna(0, ["n_found", "n_features"]).select(
        "event_id", "z", "n_wanted", "n_found", "n_features"
    )


def city_search(spark: SparkSession, data_dir: str, suggestions: int = 5) -> DataFrame:
    """Return the top administrative units whose name starts with each search query, with their bounding boxes.

    Exact matches rank first, then by ascending admin level and id. Queries are deduplicated before the lookup.
    """
    searches = (
        tables.load(spark, data_dir, "map_events")
        .filter("kind = 'search'")
        .select("event_id", "search_text")
    )
    searches = stored(
        searches.distinct().select("event_id", search_key("search_text").alias("text"))
    )
    queries = (
        searches.filter("text != ''")
        .selectExpr("text", f"left(text, {_INDEXED_PREFIX_LENGTH}) AS prefix")
        .distinct()
    )

    units = (
        usable(tables.boundaries(spark, data_dir))
        .drop("geometry")
        .withColumn("name", search_key("shape_name"))
    )
    prefix_lengths = f"explode(sequence(1, greatest(1, least(length(name), {_INDEXED_PREFIX_LENGTH})))) AS prefix_length"
    rank_window = Window.partitionBy("text").orderBy(
        F.expr("name != text"), "admin_level", "boundary_id"
    )
    matches = (
        units.selectExpr("*", prefix_lengths)
        .withColumn("prefix", F.left("name", "prefix_length"))
        .join(materialize_for_join(queries), "prefix")
        .filter("startswith(name, text)")
        .withColumn("match_no", F.row_number().over(rank_window))
        .filter(F.col("match_no") <= suggestions)
        .select("text", "match_no", "boundary_id", "shape_name", "bbox.*")
    )
    return join_group_values(searches, matches, ["text"], "inner").drop("text")


def _tile_ranges(events: DataFrame) -> DataFrame:
    """Return distinct valid views with their zoom ``z``, their ``window`` in tile coordinates, and their tile count."""
    sides = ("west", "north", "east", "south")
    world_coords = {side: world_x(side) for side in ("west", "east")}
    for side in ("north", "south"):
        world_coords[side] = world_y(
            f"greatest(-{_MAX_VIEW_LATITUDE}d, least({_MAX_VIEW_LATITUDE}d, {side}))"
        )
    tile_count = F.expr("bigint(east - west + 1) * (south - north + 1) AS n_wanted")
    return (
        events.filter("kind = 'view' AND west <= east AND south <= north")
        .filter(all_finite("zoom", *sides))
        .withColumns({"z": display_zoom("zoom"), **world_coords})
        .withColumns({side: tile_index(side, "z") for side in sides})
        .select("event_id", "z", box(*sides).alias("window"), tile_count)
        .distinct()
    )
