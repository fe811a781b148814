"""Streaming analytics on the web map's view and click events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plinth import tables
from plinth.functions.tiles import TILE, display_zoom
from plinth.functions.values import all_finite
from plinth.operators.picking import (
    partition_by_district,
    prune_by_district,
    pick_buildings,
)
from plinth.operators.tiling import with_tile, with_world_position
from plinth.plans.viewer import CLICK, IN_MAP_BOUNDS, with_metre_point
from plinth.session import resolve_output_folder
from plinth.sources.geoparquet import read_dataset
from plinth.sources.outputs import publish_batch
from plinth.streaming import feeds

LATE_THRESHOLD_SECONDS = 600
_HOUR_TILE_KEYS = ("view_day", "view_hour", *TILE)
_DEMAND_SCHEMA = "view_day date, view_hour int, z int, x int, y int, session_id bigint, n_views bigint, n_late bigint"
_PICKS_SCHEMA = "event_id bigint, session_id bigint, fid bigint, country string"


def start_tile_demand(
    events: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count each micro-batch's new views per hour, tile and session, and append the counts to ``output/demand``.

    Including the session in the grouping key lets counts be aggregated across batches, so a late view never
    requires rewriting an earlier hour.
    """
    views = events.filter(
        f"kind = 'view' AND event_time IS NOT NULL AND {IN_MAP_BOUNDS}"
    ).filter(all_finite("zoom"))
    views = with_tile(
        with_world_position(views, "lon", "lat").withColumn("z", display_zoom("zoom"))
    ).selectExpr(
        "event_id",
        "event_time",
        "session_id",
        "date(event_time) AS view_day",
        "hour(event_time) AS view_hour",
        *TILE,
        f"received_at > event_time + INTERVAL {LATE_THRESHOLD_SECONDS} SECONDS AS late",
    )

    def count_views(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            feeds.deduplicate_events(batch_df, f"{output}/seen", batch_id)
            .groupBy(*_HOUR_TILE_KEYS, "session_id")
            .agg(F.count("*").alias("n_views"), F.count_if("late").alias("n_late"))
        )
        publish_batch(counts, f"{output}/demand", batch_id)

    return feeds.start(views, count_views, f"{output}/checkpoint", interval)


def read_tile_demand(spark: SparkSession, output: str) -> DataFrame:
    return (
        read_dataset(spark, [f"{output}/demand"], _DEMAND_SCHEMA)
        .groupBy(*_HOUR_TILE_KEYS)
        .agg(
            F.sum("n_views").alias("n_views"),
            F.countDistinct("session_id").alias("n_sessions"),
            F.sum("n_late").alias("n_late"),
        )
    )


TILE_DEMAND_SQL = """
WITH views AS (
    SELECT DISTINCT *, least(greatest(floor(zoom), 0), 17)::INT AS z FROM map_events
    WHERE kind = 'view' AND abs(lon) <= 180 AND abs(lat) <= 85 AND isfinite(zoom) AND event_time IS NOT NULL
)
SELECT event_time::DATE AS view_day, hour(event_time)::INT AS view_hour, z,
    least(floor((lon + 180) / 360 * 2 ** z), 2 ** z - 1)::INT AS x,
    floor((1 - ln(tan(pi() / 4 + radians(lat) / 2)) / pi()) / 2 * 2 ** z)::INT AS y,
    count(*) AS n_views, count(DISTINCT session_id) AS n_sessions,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 600000000) AS n_late
FROM views GROUP BY ALL
"""


def stream_tile_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count views, distinct sessions and late views per hour and tile, to identify tiles worth caching."""
    output = resolve_output_folder(spark, output)
    events = feeds.replay_table(
        spark, data_dir, "map_events", "received_at", f"{output}/feed"
    )
    start_tile_demand(events, output).awaitTermination()
    return read_tile_demand(spark, output)


def start_building_picks(
    events: DataFrame, buildings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Match each deduplicated click to the building at its location, and append the result to ``output/picks``."""
    partitioned_buildings = partition_by_district(
        buildings.select("fid", "country", "geometry")
    )

    def match_clicks(batch_df: DataFrame, batch_id: int) -> None:
        points = with_metre_point(
            feeds.deduplicate_events(batch_df, f"{output}/seen", batch_id)
        )
        picks = pick_buildings(
            points, prune_by_district(points, partitioned_buildings), ["country"]
        )
        publish_batch(
            picks.select("event_id", "session_id", "fid", "country"),
            f"{output}/picks",
            batch_id,
        )

    clicks = events.filter(CLICK).select(
        "event_id", "event_time", "session_id", "lon", "lat"
    )
    return feeds.start(clicks, match_clicks, f"{output}/checkpoint", interval)


def read_building_picks(spark: SparkSession, output: str) -> DataFrame:
    picks = read_dataset(spark, [f"{output}/picks"], _PICKS_SCHEMA).groupBy(
        "fid", "country"
    )
    return picks.agg(
        F.count("*").alias("n_clicks"),
        F.countDistinct("session_id").alias("n_sessions"),
    )


def stream_building_picks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count clicks and distinct sessions per building."""
    output = resolve_output_folder(spark, output)
    events = feeds.replay_table(
        spark, data_dir, "map_events", "received_at", f"{output}/feed"
    )
    start_building_picks(
        events, tables.buildings(spark, data_dir), output
    ).awaitTermination()
    return read_building_picks(spark, output)
