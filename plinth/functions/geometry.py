"""Column functions over WKB polygons. Unusable geometries produce null, or false in intersection tests.

A geometry is usable if it is a complete, non-empty 2-D Polygon or MultiPolygon with finite
coordinates whose rings are closed and have at least four points.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plinth.functions.batch import batch_udf, numbers, make_struct_array
from plinth.functions.values import BBOX_FIELDS
from plinth.kernels import crs, h3, hilbert, predicates
from plinth.kernels.ragged import counts_to_offsets
from plinth.kernels.shapes import Shapes
from plinth.kernels.simplify import simplify
from plinth.kernels.wkb import from_wkb, to_wkb, to_wkt

BBOX_TYPE = pa.struct([(name, pa.float64()) for name in BBOX_FIELDS])
POINT_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])
# Bits per axis needed to represent EPSG:3035 coordinates on a one-metre grid.
METRE_GRID_BITS = 23


class Batch(NamedTuple):
    """Parsed geometries and their EPSG codes. Centres are always computed before reprojection."""

    shapes: Shapes
    epsg: np.ndarray
    unconverted: "Batch | None" = None

    def converted(self, target: int) -> "Batch":
        x, y = crs.transform_points(
            self.shapes.x, self.shapes.y, self.epsg[self.shapes.point_row], target
        )
        return Batch(self.shapes.moved(x, y), np.full_like(self.epsg, target), self)

    def flipped(self) -> "Batch":
        return self._replace(shapes=self.shapes.moved(self.shapes.y, self.shapes.x))

    def centre(self, target: int) -> crs.Points:
        shapes, epsg, _ = self.unconverted or self
        return crs.transform_points(
            *shapes.centre, np.where(shapes.usable, epsg, target), target
        )

    def lonlat_centroid(self) -> np.ndarray:
        has_zero_area = (self.unconverted or self).shapes.area == 0
        return np.where(
            has_zero_area,
            self.centre(crs.LONLAT),
            self.converted(crs.LONLAT).shapes.centroid,
        )

    def first_point(self) -> list[np.ndarray]:
        start_offsets = counts_to_offsets(self.shapes.n_points)[:-1]
        return [
            np.append(coords, 0)[start_offsets]
            for coords in (self.shapes.x, self.shapes.y)
        ]

    def metre_cell(self) -> np.ndarray:
        return np.floor(np.clip(self.centre(crs.EUROPE), 0, 2**METRE_GRID_BITS - 1))

    def metre_key(self) -> np.ndarray:
        return hilbert.hilbert_encode(*self.metre_cell(), METRE_GRID_BITS)


MEASURES: dict[str, tuple[pa.DataType, Callable[[Batch], object]]] = {
    "geometry": (pa.binary(), lambda batch: to_wkb(batch.shapes)),
    "wkt": (pa.string(), lambda batch: to_wkt(batch.shapes)),
    "bbox": (BBOX_TYPE, lambda batch: batch.shapes.box),
    "area": (pa.float64(), lambda batch: batch.shapes.area),
    "perimeter": (pa.float64(), lambda batch: batch.shapes.perimeter),
    "n_points": (pa.int32(), lambda batch: batch.shapes.n_points),
    "n_polygons": (pa.int32(), lambda batch: batch.shapes.n_polygons),
    "n_holes": (
        pa.int32(),
        lambda batch: batch.shapes.n_rings - batch.shapes.n_polygons,
    ),
    "self_crossing": (pa.bool_(), lambda batch: predicates.self_crossing(batch.shapes)),
    "first_point": (POINT_TYPE, Batch.first_point),
    "lonlat_centre": (POINT_TYPE, lambda batch: batch.centre(crs.LONLAT)),
    "lonlat_centroid": (POINT_TYPE, Batch.lonlat_centroid),
    "mercator_bbox": (
        BBOX_TYPE,
        lambda batch: batch.converted(crs.MERCATOR).shapes.box,
    ),
    "mercator_area": (
        pa.float64(),
        lambda batch: batch.converted(crs.MERCATOR).shapes.area,
    ),
    "source_area": (
        pa.float64(),
        lambda batch: (batch.unconverted or batch).shapes.area,
    ),
    "metre_cell": (POINT_TYPE, Batch.metre_cell),
    "metre_key": (pa.int64(), Batch.metre_key),
}


def to_bbox_array(shapes: Shapes) -> pa.Array:
    return make_struct_array(shapes.usable, **dict(zip(BBOX_FIELDS, shapes.box)))


def _compute_measure(batch: Batch, name: str) -> pa.Array:
    dtype, compute = MEASURES[name]
    values = compute(batch)
    usable = batch.shapes.usable
    if isinstance(values, pa.Array):
        return values
    if pa.types.is_struct(dtype):
        return make_struct_array(usable, **dict(zip(dtype.names, values)))
    return pa.array(values, mask=~usable)


def compute_measures(
    geometry: Column | str,
    epsg: Column,
    names: Sequence[str],
    transform: Callable[[Batch], Batch] | None = None,
) -> Column:
    """Return a struct of the named ``MEASURES``, parsing the geometry once and applying any ``transform`` first."""

    @batch_udf(pa.struct([(name, MEASURES[name][0]) for name in names]))
    def measure_geometry(geometries: pa.Array, epsg_codes: pa.Array) -> pa.Array:
        batch = Batch(from_wkb(geometries), numbers(epsg_codes.fill_null(0)))
        batch = transform(batch) if transform else batch
        return make_struct_array(
            **{name: _compute_measure(batch, name) for name in names}
        )

    return measure_geometry(geometry, epsg)


@batch_udf(
    pa.struct(
        [("n_before", pa.int32()), ("n_after", pa.int32()), ("geometry", pa.binary())]
    )
)
def simplified(geometry: pa.Array, tolerance: pa.Array) -> pa.Array:
    """Return the geometry simplified to the given tolerance, with its vertex counts before and after."""
    before = from_wkb(geometry)
    after = simplify(before, numbers(tolerance))
    return make_struct_array(
        before.usable,
        n_before=before.n_points,
        n_after=after.n_points,
        geometry=to_wkb(after),
    )


@batch_udf(pa.bool_())
def meets_box(geometry: pa.Array, window: pa.Array) -> pa.Array:
    """Return whether the geometry intersects a bounding box, including its boundary."""
    return pa.array(
        predicates.intersects_bbox(
            from_wkb(geometry), *(numbers(window.field(name)) for name in BBOX_FIELDS)
        )
    )


@batch_udf(pa.bool_())
def meets(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return whether two geometries intersect."""
    return pa.array(predicates.intersects(from_wkb(first), from_wkb(second)))


@batch_udf(pa.float64())
def distance_to_point(geometry: pa.Array, point: pa.Array) -> pa.Array:
    """Return the planar distance from a point to the geometry, or zero if the geometry covers the point."""
    shapes = from_wkb(geometry)
    return pa.array(
        predicates.distance_to_point(shapes, *map(numbers, point.flatten())),
        mask=~shapes.usable,
    )


@batch_udf(pa.struct([("smaller_area", pa.float64()), ("shared_area", pa.float64())]))
def overlap(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the smaller geometry's area and the intersection area, using the even-odd rule."""
    first_area, second_area, intersection_area = predicates.overlay_areas(
        from_wkb(first), from_wkb(second)
    )
    return make_struct_array(
        smaller_area=np.minimum(first_area, second_area), shared_area=intersection_area
    )


def transform_point(
    x: Column | str, y: Column | str, source: int, target: int
) -> Column:
    """Reproject a point from the source CRS to the target CRS, returning a struct of x and y."""
    source, target = crs.validate_epsg(source), crs.validate_epsg(target)

    @batch_udf(POINT_TYPE)
    def converted_point(xs: pa.Array, ys: pa.Array) -> pa.Array:
        target_x, target_y = crs.transform_points(
            numbers(xs), numbers(ys), np.full(len(xs), source), target
        )
        return make_struct_array(
            np.isfinite(target_x + target_y), x=target_x, y=target_y
        )

    return converted_point(x, y)


def hilbert_index(x: Column, y: Column, bits: int) -> Column:
    """Return a grid cell's index along the Hilbert curve from (0, 0) to (2^bits - 1, 0)."""

    @batch_udf(pa.int64())
    def curve_index(xs: pa.Array, ys: pa.Array) -> pa.Array:
        index = hilbert.hilbert_encode(
            numbers(xs.fill_null(0)), numbers(ys.fill_null(0)), bits
        )
        return pa.array(index, mask=numbers(xs.is_null()) | numbers(ys.is_null()))

    return curve_index(x, y)


def h3_cell(lon: Column | str, lat: Column | str, resolution: int) -> Column:
    """Return a point's H3 cell index as a 15-digit lowercase hex string."""
    if not 0 <= resolution <= h3.MAX_RESOLUTION:
        raise ValueError(
            f"H3 resolutions run from 0 to {h3.MAX_RESOLUTION}, not {resolution}"
        )

    @batch_udf(pa.int64())
    def h3_index(lons: pa.Array, lats: pa.Array) -> pa.Array:
        points = np.array([numbers(lons), numbers(lats)])
        is_finite = np.isfinite(points).all(axis=0)
        return pa.array(
            h3.cells(*np.where(is_finite, points, 0), resolution), mask=~is_finite
        )

    # translate() is equivalent to lower() here and avoids loading the Unicode case tables.
    return F.translate(F.hex(h3_index(lon, lat)), "ABCDEF", "abcdef")


def register_sql(spark: SparkSession) -> None:
    """Register the geometry UDFs with Spark SQL: ``geo_<measure>(geometry, epsg)``, ``geo_meets`` and so on."""

    def make_udf(
        name: str, transform: Callable[[Batch], Batch] = lambda batch: batch
    ) -> Callable[..., Column]:
        @batch_udf(MEASURES[name][0])
        def measure_geometry(geometry: pa.Array, *epsg: pa.Array) -> pa.Array:
            epsg_codes = (
                numbers(epsg[0].fill_null(0)) if epsg else np.zeros(len(geometry), int)
            )
            return _compute_measure(
                transform(Batch(from_wkb(geometry), epsg_codes)), name
            )

        return measure_geometry

    udfs = {name: make_udf(name) for name in MEASURES}
    for target in crs.COMMON:
        udfs[f"to_{target}"] = make_udf(
            "geometry", lambda batch, target=target: batch.converted(target)
        )
    udfs.update(
        flip=make_udf("geometry", Batch.flipped), meets=meets, meets_box=meets_box
    )
    udfs.update(
        distance_to_point=distance_to_point, overlap=overlap, simplified=simplified
    )
    for name, udf in udfs.items():
        spark.udf.register(f"geo_{name}", udf)
