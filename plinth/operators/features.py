"""Feature tables: arbitrary attributes, a WKB ``geometry`` column and, once computed, its ``bbox``.

A table with a single CRS stores it in the geometry column's metadata. A mixed-CRS table has an
``epsg`` column instead. ``bbox`` is null if and only if the geometry is unusable.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import unpack
from plinth.functions.geometry import Batch, h3_cell, compute_measures, meets_box
from plinth.functions.values import BBOX_FIELDS, quoted
from plinth.kernels.crs import validate_epsg

BBOX_SCHEMA = "bbox struct<xmin: double, ymin: double, xmax: double, ymax: double>"

Bounds = tuple[float, float, float, float]


def normalize_geometry(df: DataFrame, epsg: int | None = None) -> DataFrame:
    """Move the geometry column (``geometry``, falling back to ``geom``) to the end and name it ``geometry``."""
    geometry_col = "geometry" if "geometry" in df.columns else "geom"
    geometry = F.col(geometry_col).alias(
        "geometry",
        metadata={"epsg": epsg} if epsg else df.schema[geometry_col].metadata,
    )
    return df.select(
        *(quoted(column) for column in df.columns if column != geometry_col), geometry
    )


def table_epsg(features: DataFrame) -> int | None:
    """Return the table-level EPSG code, or None if it is not set."""
    return features.schema["geometry"].metadata.get("epsg")


def row_epsg(features: DataFrame) -> Column:
    """Return a column expression for each row's EPSG code."""
    epsg = table_epsg(features)
    return (
        F.col("epsg")
        if epsg is None and "epsg" in features.columns
        else F.lit(epsg).cast("int")
    )


def attribute_names(features: DataFrame, *excluded: str) -> list[str]:
    return [
        name
        for name in features.columns
        if name not in ("geometry", "bbox", "epsg", *excluded)
    ]


def with_measures(features: DataFrame, *measures: str) -> DataFrame:
    """Add the requested measures (see ``functions.geometry.MEASURES``) that are not already present."""
    missing = [name for name in measures if name not in features.columns]
    return (
        features.select(
            "*", unpack(compute_measures("geometry", row_epsg(features), missing))
        )
        if missing
        else features
    )


def usable(features: DataFrame, *measures: str) -> DataFrame:
    """Filter to features with usable geometry, adding ``bbox`` and the requested measures."""
    return with_measures(features, "bbox", *measures).filter("bbox IS NOT NULL")


def clean_geometry(features: DataFrame) -> DataFrame:
    """Add ``bbox`` and set unusable geometries to null, leaving all other WKB unchanged."""
    metadata = features.schema["geometry"].metadata
    cleaned = with_measures(features, "bbox").withColumn(
        "geometry", F.expr("if(bbox IS NULL, NULL, geometry)")
    )
    return cleaned.withMetadata("geometry", metadata)


def reproject(features: DataFrame, target: int, *measures: str) -> DataFrame:
    """Reproject to ``target`` and compute ``bbox`` and ``measures`` in that CRS. Unusable geometry becomes null."""
    source = table_epsg(features)
    validate_epsg(target)
    if source == target:
        return clean_geometry(with_measures(features, "bbox", *measures))
    if "epsg" not in features.columns:
        validate_epsg(source)
    reprojected = _transform_geometry(
        features, lambda batch: batch.converted(target), measures
    )
    return reprojected.drop("epsg").withMetadata("geometry", {"epsg": target})


def flip_coordinates(features: DataFrame) -> DataFrame:
    """Swap x and y. The result has no CRS metadata, since its axes are no longer in x, y order."""
    return _transform_geometry(features, Batch.flipped, ())


def _transform_geometry(
    features: DataFrame, transform: Callable[[Batch], Batch], measures: tuple[str, ...]
) -> DataFrame:
    computed_cols = ("geometry", "bbox", *measures)
    passthrough_cols = [
        quoted(name) for name in features.columns if name not in computed_cols
    ]
    return features.select(
        *passthrough_cols,
        unpack(
            compute_measures("geometry", row_epsg(features), computed_cols, transform)
        ),
    )


def with_h3(
    features: DataFrame, resolution: int, output_col: str = "h3_cell"
) -> DataFrame:
    """Add ``lonlat_centroid`` and the H3 cell that contains it."""
    with_centroid = with_measures(features, "lonlat_centroid")
    return with_centroid.withColumn(
        output_col, h3_cell("lonlat_centroid.x", "lonlat_centroid.y", resolution)
    )


def filter_bbox(features: DataFrame, query_bbox: Bounds) -> DataFrame:
    """Filter to features whose exact geometry intersects ``query_bbox``, boundary included.

    If the table stores ``bbox``, the bbox predicate is pushed down to the Parquet scan to skip row groups.
    """
    xmin, ymin, xmax, ymax = bounds = [float(bound) for bound in query_bbox]
    if "bbox" in features.columns:
        features = features.filter(
            f"bbox.xmin <= {xmax}d AND bbox.xmax >= {xmin}d AND bbox.ymin <= {ymax}d AND bbox.ymax >= {ymin}d"
        )
    return features.filter(
        meets_box(
            "geometry",
            F.struct(*(F.lit(v).alias(k) for k, v in zip(BBOX_FIELDS, bounds))),
        )
    )


def deduplicate_geometries(
    features: DataFrame, *aggregates: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate to one row per distinct usable geometry, so that duplicates add no cost to a spatial join."""
    geometry_cols = [name for name in ("geometry", "bbox") if name in features.columns]
    return usable(
        features.filter("geometry IS NOT NULL")
        .groupBy(*by, *geometry_cols)
        .agg(*aggregates)
    )
