"""Compute the zoom range of each map layer per country.

Each admin level is displayed until the next finer level is legible, and buildings are displayed after
the last level. Areas are measured in Web Mercator, because that determines their size on screen.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.tiles import MAX_ZOOM, TILE, metres_per_tile_unit
from plinth.functions.values import clamp
from plinth.operators.features import with_measures
from plinth.operators.groups import ScanPass, last_before, scan_groups
from plinth.operators.tiling import explode_to_tiles
from plinth.session import stored, materialize_for_join

BUILDINGS = "buildings"
# Admin units with a mean area of LEGIBLE_AREA (square metres) are legible at LEGIBLE_ZOOM.
# Buildings start no later than LAST_BOUNDARY_ZOOM + 1.
LEGIBLE_AREA = 20_000_000
LEGIBLE_ZOOM = 9
LAST_BOUNDARY_ZOOM = 10
DEEPEST_ZOOM = 22
# Neighbouring buildings should be at least this many tile units apart at the maximum zoom.
UNITS_BETWEEN_NEIGHBOURS = 8


def min_legible_zoom(area_col: str) -> Column:
    """Return the minimum zoom at which admin units of the given mean area are legible.

    Rounding before ``ceil`` prevents floating-point error from adding a zoom level.
    """
    fractional_zoom = (
        f"{LEGIBLE_ZOOM} + 0.5d * log2(try_divide({LEGIBLE_AREA}, {area_col}))"
    )
    return F.expr(f"try_cast(ceil(round({fractional_zoom}, 9)) AS int)")


def compute_mean_areas(boundaries: DataFrame) -> DataFrame:
    """Compute ``n_units``, ``mean_area`` and the minimum legible ``zoom`` per country and admin level.

    Null geometries are ignored, and unusable geometries count as zero area.
    """
    area = F.expr("if(geometry IS NULL, NULL, coalesce(mercator_area, 0))")
    by_level = with_measures(boundaries, "mercator_area").groupBy(
        "country", "admin_level"
    )
    mean_areas = by_level.agg(
        F.count(area).alias("n_units"), F.avg(area).alias("mean_area")
    )
    return mean_areas.withColumn("zoom", min_legible_zoom("mean_area"))


def compute_zoom_bands(
    boundaries: DataFrame, countries: DataFrame | None = None, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Compute the inclusive ``min_zoom`` and ``max_zoom`` per ``country`` and ``layer``.

    Entries in ``countries`` are included even if they have no boundaries.
    """
    zooms = compute_mean_areas(boundaries).select("country", "admin_level", "zoom")
    if countries is not None:
        zooms = zooms.unionByName(countries.select("country"), allowMissingColumns=True)
    legible_zoom_exprs = (
        F.expr(
            f"max(if(admin_level = '{level}' AND zoom <= {LAST_BOUNDARY_ZOOM}, greatest(zoom, 0), NULL)) AS {level}"
        )
        for level in ("ADM1", "ADM2")
    )
    cutoffs = (
        zooms.groupBy("country")
        .agg(*legible_zoom_exprs)
        .selectExpr(
            "country",
            f"coalesce(ADM1, ADM2, {LAST_BOUNDARY_ZOOM}) AS first_cut",
            f"coalesce(greatest(ADM1, ADM2), {LAST_BOUNDARY_ZOOM}) AS last_cut",
        )
    )
    bands = f"'ADM0', 0, first_cut, 'ADM1', first_cut + 1, last_cut, '{BUILDINGS}', last_cut + 1, {max_zoom}"
    bands = cutoffs.selectExpr(
        "country", f"stack(3, {bands}) AS (layer, min_zoom, max_zoom)"
    )
    return stored(bands.filter("min_zoom <= max_zoom"))


def estimate_max_zooms(features: DataFrame) -> DataFrame:
    """Estimate each country's maximum zoom from the spacing of points along the space-filling curve.

    Returns ``country``, ``n_points``, ``spacing_m`` (geometric mean) and ``max_zoom``.
    ``features`` must be usable and have ``metre_key`` and ``metre_cell`` columns.
    """
    points = stored(features.select("country", "metre_key", "metre_cell.*").distinct())
    lagged = scan_groups(
        points,
        ["country"],
        ScanPass(["metre_key"], {"previous": last_before(F.struct("x", "y"))}),
    )
    spacings = lagged.groupBy("country").agg(
        F.count("*").alias("n_points"),
        F.expr("exp(avg(ln(hypot(x - previous.x, y - previous.y)))) AS spacing_m"),
    )
    required_zoom = F.ceil(
        F.log2(UNITS_BETWEEN_NEIGHBOURS * metres_per_tile_unit(0) / F.col("spacing_m"))
    )
    return spacings.withColumn(
        "max_zoom", clamp(required_zoom, 0, DEEPEST_ZOOM).cast("int")
    )


def fit_max_zooms_to_budget(
    features: DataFrame, min_zoom: int, budget: int
) -> DataFrame:
    """Find each country's lowest zoom, at or above its estimate, where no tile exceeds ``budget`` features.

    Returns ``country``, ``guessed_zoom`` and ``max_zoom``. ``features`` must be materialized,
    meet the requirements of ``estimate_max_zooms``, and have a Web Mercator ``bbox``.
    """
    estimates = estimate_max_zooms(features).selectExpr(
        "country", f"greatest(max_zoom, {min_zoom}) AS guessed_zoom"
    )
    zooms = explode_zooms(
        features.select("country", "bbox").join(
            materialize_for_join(estimates), "country"
        ),
        "guessed_zoom",
        DEEPEST_ZOOM,
    )
    tile_counts = (
        explode_to_tiles(zooms).groupBy("country", "guessed_zoom", *TILE).count()
    )
    max_counts = tile_counts.groupBy("country", "guessed_zoom", "z").agg(
        F.max("count").alias("fullest")
    )
    min_zoom_within_budget = F.expr(
        f"min(if(fullest <= {budget}, z, {DEEPEST_ZOOM})) AS max_zoom"
    )
    return stored(
        max_counts.groupBy("country", "guessed_zoom").agg(min_zoom_within_budget)
    )


def with_band(features: DataFrame, layer: Column, bands: DataFrame) -> DataFrame:
    """Add ``layer``, ``min_zoom`` and ``max_zoom``, dropping features whose layer has no zoom band."""
    return features.withColumn("layer", layer).join(
        materialize_for_join(bands), ["country", "layer"]
    )


def explode_zooms(
    features: DataFrame,
    min_zoom: str | int = "min_zoom",
    max_zoom: str | int = "max_zoom",
) -> DataFrame:
    """Explode each feature into one row per zoom level ``z``, using its zoom band by default."""
    return features.selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS z")
