"""Spatial joins of points and footprints with large polygons, such as administrative units, in lon/lat.

A polygon is never replicated in full to its join candidates. It is split into horizontal strips of a
few edges each, and each point is joined to the strip that contains it for a ray-casting test.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import (
    batch_udf,
    group_into_lists,
    make_struct_array,
    unpack,
)
from plinth.functions.geometry import BBOX_TYPE, POINT_TYPE, to_bbox_array, meets
from plinth.kernels.ragged import counts_to_offsets, parent_indices, runs, concat_ranges
from plinth.kernels.shapes import Shapes
from plinth.kernels.wkb import from_wkb, to_wkb
from plinth.operators.box_join import box_join, prefilter_by_boxes, point_join
from plinth.operators.features import attribute_names, usable
from plinth.session import broadcast_if_small, repartition_if_small, stored, stored_with

_REGION_CELL_DEGREES = 0.25
_FOOTPRINT_CELL_DEGREES = 1 / 64
_STRIP_HEIGHT_IN_EDGES = 4
_EDGE_BYTES = 56
_EDGES_PER_CHUNK = 8

_EDGE_TYPE = pa.struct([(name, pa.float64()) for name in ("x1", "y1", "x2", "y2")])
_STRIP_TYPE = pa.struct(
    {
        "_strip": pa.int64(),
        "_west": pa.float64(),
        "_east": pa.float64(),
        "_edges": pa.list_(_EDGE_TYPE),
    }
)


def join_points_to_regions(
    points: DataFrame,
    point_col: str,
    regions: DataFrame,
    region_id: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each point to the attributes of every region that it intersects and that matches on ``keys``."""
    indexed, metrics = stored_with(
        repartition_if_small(regions).select(
            *attribute_names(regions), unpack(_strips("geometry"))
        ),
        size_bytes=F.sum("_n_edges") * _EDGE_BYTES,
    )
    region_bboxes = indexed.filter("_outline IS NOT NULL").drop("_strips", "_n_edges")
    strips = broadcast_if_small(
        indexed.select(region_id, F.inline("_strips")), metrics["size_bytes"]
    )
    return (
        point_join(
            points, point_col, region_bboxes, "_outline", _REGION_CELL_DEGREES, keys
        )
        .withColumn(
            "_strip", F.expr(f"floor(({point_col}.y - _outline.ymin) / _strip_height)")
        )
        .join(strips, [region_id, "_strip"])
        .filter(_point_in_polygon(f"{point_col}.x", f"{point_col}.y"))
        .drop("_outline", "_strip_height", *_STRIP_TYPE.names)
    )


def filter_intersecting_regions(
    features: DataFrame, feature_id: str, regions: DataFrame, region_id: str
) -> DataFrame:
    """Filter to features that intersect at least one region. ``features`` must have a ``bbox`` column.

    A feature matches if one of its rings starts inside a region, or if it intersects the region's boundary.
    """
    regions = regions.select(region_id, "geometry")
    features = stored(
        prefilter_by_boxes(
            features,
            "bbox",
            usable(regions).select("bbox"),
            "bbox",
            _REGION_CELL_DEGREES,
        )
    )
    ring_starts = features.select(
        feature_id, F.explode(_ring_starts("geometry")).alias("start")
    )
    boundary_chunks = stored(regions.select(F.inline(_stretches("geometry"))))
    boundary_candidates = box_join(
        features, "bbox", boundary_chunks, "_stretch_box", _FOOTPRINT_CELL_DEGREES
    )
    interior_matches = join_points_to_regions(
        ring_starts, "start", regions, region_id
    ).select(feature_id)
    boundary_matches = boundary_candidates.filter(meets("geometry", "_stretch")).select(
        feature_id
    )
    return features.join(
        interior_matches.union(boundary_matches), feature_id, "left_semi"
    )


def _point_in_polygon(x: str, y: str) -> Column:
    """Test whether the point is on one of ``_edges`` (all oriented upwards) or has an odd number of them to its right."""
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    return F.expr(
        f"""{x} >= _west AND {x} <= _east AND aggregate(_edges, 0, (state, e) -> CASE
        WHEN {y} < e.y1 OR {y} > e.y2 THEN state
        WHEN {cross_product} > 0 THEN if({y} < e.y2, state ^ 1, state)
        WHEN {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) AND {cross_product} = 0 THEN state | 2
        ELSE state END) > 0"""
    )


@batch_udf(
    pa.struct(
        [
            ("_outline", BBOX_TYPE),
            ("_strip_height", pa.float64()),
            ("_n_edges", pa.int64()),
            ("_strips", pa.list_(_STRIP_TYPE)),
        ]
    )
)
def _strips(geometry: pa.Array) -> pa.Array:
    """Index edges by horizontal strip. Strips are a few mean edge heights tall, so the edge count at most roughly doubles."""
    shapes = from_wkb(geometry)
    row_idx, x1, y1, x2, y2 = shapes.edges
    x1, y1, x2, y2 = np.where(y1 <= y2, (x1, y1, x2, y2), (x2, y2, x1, y1))
    _, ymin, _, ymax = shapes.box
    mean_edge_height = np.bincount(row_idx, y2 - y1, len(shapes)) / np.maximum(
        shapes.n_points, 1
    )
    strip_height = np.maximum(
        _STRIP_HEIGHT_IN_EDGES * mean_edge_height, (ymax - ymin) / 2**24 + 1e-12
    )
    first_strip, last_strip = (
        np.floor((y - ymin[row_idx]) / strip_height[row_idx]).astype(np.int64)
        for y in (y1, y2)
    )
    edge_idx = parent_indices(last_strip - first_strip + 1)
    strip_key = row_idx[edge_idx] << 32 | concat_ranges(
        first_strip, last_strip - first_strip + 1
    )
    order = np.argsort(strip_key)
    edge_idx = edge_idx[order]
    strip_key = strip_key[order]
    starts, counts = runs(strip_key)
    edges = make_struct_array(
        x1=x1[edge_idx], y1=y1[edge_idx], x2=x2[edge_idx], y2=y2[edge_idx]
    )
    strips = make_struct_array(
        _strip=strip_key[starts] & 0xFFFFFFFF,
        _west=np.minimum.reduceat(np.minimum(x1, x2)[edge_idx], starts),
        _east=np.maximum.reduceat(np.maximum(x1, x2)[edge_idx], starts),
        _edges=group_into_lists(edges, parent_indices(counts), len(counts)),
    )
    return make_struct_array(
        _outline=to_bbox_array(shapes),
        _strip_height=strip_height,
        _n_edges=np.bincount(row_idx[edge_idx], minlength=len(shapes)),
        _strips=group_into_lists(strips, strip_key[starts] >> 32, len(shapes)),
    )


@batch_udf(pa.list_(POINT_TYPE))
def _ring_starts(geometry: pa.Array) -> pa.Array:
    shapes = from_wkb(geometry)
    start_idx = shapes.ring_starts
    return group_into_lists(
        make_struct_array(x=shapes.x[start_idx], y=shapes.y[start_idx]),
        shapes.ring_row,
        len(shapes),
    )


@batch_udf(
    pa.list_(pa.struct([("_stretch", pa.binary()), ("_stretch_box", BBOX_TYPE)]))
)
def _stretches(geometry: pa.Array) -> pa.Array:
    """Split the boundary into short chunks, each encoded as a zero-area ring traced forwards and then backwards."""
    shapes = from_wkb(geometry)
    chunks_per_ring = -(-(shapes.ring_sizes - 1) // _EDGES_PER_CHUNK)
    ring_idx = parent_indices(chunks_per_ring)
    start_idx = concat_ranges(shapes.ring_starts, chunks_per_ring, _EDGES_PER_CHUNK)
    n_edges = np.minimum(
        _EDGES_PER_CHUNK,
        counts_to_offsets(shapes.ring_sizes)[ring_idx + 1] - 1 - start_idx,
    )
    sizes, n_chunks = 2 * n_edges + 1, len(ring_idx)
    point_idx = np.repeat(start_idx + n_edges, sizes) - np.abs(
        concat_ranges(-n_edges, sizes)
    )
    chunks = Shapes(
        shapes.x[point_idx],
        shapes.y[point_idx],
        sizes,
        np.arange(n_chunks),
        np.ones(n_chunks, bool),
        np.zeros(n_chunks, bool),
    )
    chunks = chunks.with_corners(np.arange(len(point_idx)))
    return group_into_lists(
        make_struct_array(_stretch=to_wkb(chunks), _stretch_box=to_bbox_array(chunks)),
        shapes.ring_row[ring_idx],
        len(shapes),
    )
