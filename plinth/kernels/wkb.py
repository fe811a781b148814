"""WKB, WKT and GeoJSON conversion for batches of polygons."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plinth.kernels.binary import unaligned_view, to_buffers, from_buffers
from plinth.kernels.ragged import counts_to_offsets, concat_ranges
from plinth.kernels.shapes import Shapes

POLYGON, MULTIPOLYGON = 3, 6
HEADER_BYTES, COUNT_BYTES, POINT_BYTES = 9, 4, 16
MIN_RING_POINTS = 4


def from_wkb(column: pa.Array) -> Shapes:
    """Parse a WKB column in either byte order. Null or invalid rows have no rings."""
    data, offsets = to_buffers(column)
    data = np.concatenate([data, np.zeros(2 * POINT_BYTES, np.uint8)])
    not_null = column.is_valid().to_numpy(zero_copy_only=False)
    (row, start, sizes, outer, big_endian), multi = _find_rings(data, offsets, not_null)
    doubles = unaligned_view(data, "<f8")
    positions = concat_ranges(start, sizes, POINT_BYTES)
    x, y = doubles[positions], doubles[positions + 8]
    swapped = np.flatnonzero(np.repeat(big_endian, sizes))
    x[swapped], y[swapped] = x[swapped].byteswap(), y[swapped].byteswap()
    return clear_invalid_shapes(Shapes(x, y, sizes, row, outer, multi))


def _find_rings(
    data: np.ndarray, offsets: np.ndarray, valid: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Locate rings with a vectorized header scan that reads one ring per row in each iteration."""
    words = unaligned_view(data, "<u4")

    def read_uint32(pos: np.ndarray, swap: np.ndarray) -> np.ndarray:
        values = words[pos]
        return np.where(swap, values.byteswap(), values).astype(np.int64)

    start, end = offsets[:-1], offsets[1:]
    big_endian = data[start] == 0
    multi = read_uint32(start + 1, big_endian) == MULTIPOLYGON
    polygons_left = np.where(multi, read_uint32(start + 5, big_endian), 1)
    rings_left = np.zeros(len(start), np.int64)
    cursor = start + HEADER_BYTES * multi
    valid = valid & (data[start] <= 1) & (polygons_left > 0)
    rows, ring_batches = np.flatnonzero(valid), []
    while len(rows) or not ring_batches:
        outer = rings_left[rows] == 0
        outer_rows = rows[outer]
        pos = cursor[outer_rows]
        big_endian[outer_rows] = swap = data[pos] == 0
        rings_left[outer_rows] = read_uint32(pos + 5, swap)
        valid[outer_rows] = (
            (data[pos] <= 1)
            & (read_uint32(pos + 1, swap) == POLYGON)
            & (rings_left[outer_rows] > 0)
        )
        polygons_left[outer_rows] -= 1
        first_point = cursor[rows] + HEADER_BYTES * outer + COUNT_BYTES
        sizes = read_uint32(first_point - COUNT_BYTES, big_endian[rows])
        ring_batches.append((rows, first_point, sizes, outer, big_endian[rows]))
        cursor[rows] = first_point + POINT_BYTES * sizes
        rings_left[rows] -= 1
        valid[rows] &= (sizes >= MIN_RING_POINTS) & (cursor[rows] <= end[rows])
        rows = rows[valid[rows] & (rings_left[rows] + polygons_left[rows] > 0)]
    rings = [np.concatenate(column) for column in zip(*ring_batches)]
    order = np.argsort(rings[0], kind="stable")
    order = order[(valid & (cursor == end))[rings[0][order]]]
    return [column[order] for column in rings], multi


def clear_invalid_shapes(shapes: Shapes) -> Shapes:
    """Remove all rings from rows that have an unclosed ring or a non-finite coordinate."""
    x = shapes.x
    y = shapes.y
    first = shapes.ring_starts
    last = first + shapes.ring_sizes - 1
    finite = np.logical_and.reduceat(np.isfinite(x) & np.isfinite(y), first)
    invalid_rows = shapes.ring_row[
        ~(finite & (x[first] == x[last]) & (y[first] == y[last]))
    ]
    return (
        shapes.take_rings(~np.isin(shapes.ring_row, invalid_rows))
        if len(invalid_rows)
        else shapes
    )


def from_coordinates(polygons: pa.Array, multi: np.ndarray) -> Shapes:
    """Build shapes from lists nested as polygons, rings, points and x/y coordinates."""
    level, row = polygons, np.arange(len(polygons))
    invalid = np.zeros(len(polygons), bool)
    counts = []
    rows = []
    for min_size, max_size in (
        (1, np.inf),
        (1, np.inf),
        (MIN_RING_POINTS, np.inf),
        (2, 2),
    ):
        sizes = pc.list_value_length(level).fill_null(0).to_numpy().astype(np.int64)
        invalid[row[(sizes < min_size) | (sizes > max_size)]] = True
        level = level.flatten()
        row = np.repeat(row, sizes)
        counts.append(sizes)
        rows.append(row)
    coords = level.to_numpy(zero_copy_only=False)[~invalid[row]]
    valid = ~invalid[rows[1]]
    outer = concat_ranges(0, counts[1]) == 0
    return clear_invalid_shapes(
        Shapes(
            coords[0::2],
            coords[1::2],
            counts[2][valid],
            rows[1][valid],
            outer[valid],
            multi,
        )
    )


def to_wkb(shapes: Shapes) -> pa.Array:
    """Serialize shapes to little-endian WKB. Rows without rings become null."""
    starts_multi = (concat_ranges(0, shapes.n_rings) == 0) & shapes.multi[
        shapes.ring_row
    ]
    prefix_bytes = (
        HEADER_BYTES * starts_multi + HEADER_BYTES * shapes.outer + COUNT_BYTES
    )
    ring_offsets = counts_to_offsets(prefix_bytes + POINT_BYTES * shapes.ring_sizes)
    first_point = ring_offsets[:-1] + prefix_bytes
    data = np.empty(ring_offsets[-1], np.uint8)
    words = unaligned_view(data, "<u4")
    doubles = unaligned_view(data, "<f8")
    for pos, geometry_type, count in (
        (
            ring_offsets[:-1][starts_multi],
            MULTIPOLYGON,
            shapes.n_polygons[shapes.ring_row[starts_multi]],
        ),
        (
            first_point[shapes.outer] - COUNT_BYTES - HEADER_BYTES,
            POLYGON,
            rings_per_polygon(shapes),
        ),
    ):
        data[pos], words[pos + 1], words[pos + 5] = 1, geometry_type, count
    words[first_point - COUNT_BYTES] = shapes.ring_sizes
    pos = concat_ranges(first_point, shapes.ring_sizes, POINT_BYTES)
    doubles[pos], doubles[pos + 8] = shapes.x, shapes.y
    return from_buffers(
        data, ring_offsets[counts_to_offsets(shapes.n_rings)], shapes.usable
    )


def rings_per_polygon(shapes: Shapes) -> np.ndarray:
    return np.diff(np.flatnonzero(shapes.outer), append=len(shapes.outer))


def decimal_text(numbers: pa.Array) -> pa.Array:
    """Format each number as its shortest round-trip decimal, without an exponent or trailing ``.0``."""
    text = numbers.cast(pa.string())
    if pa.types.is_integer(numbers.type):
        return text
    scientific = pc.match_substring(text, "e").fill_null(False)
    positional = [
        np.format_float_positional(value, trim="-")
        for value in numbers.filter(scientific).to_pylist()
    ]
    return (
        pc.replace_with_mask(text, scientific, pa.array(positional, pa.string()))
        if positional
        else text
    )


def to_wkt(shapes: Shapes) -> pa.Array:
    """Serialize shapes to WKT. Rows without rings become null."""
    return _to_text(
        shapes,
        (" ", ", ", "), (", ")), (("),
        ("POLYGON ((", "))"),
        ("MULTIPOLYGON (((", ")))"),
    )


def to_geojson(shapes: Shapes) -> pa.Array:
    """Serialize to GeoJSON with counter-clockwise outer rings and clockwise holes. Rows without rings become null."""
    needs_reversal = np.repeat(
        (shapes.ring_areas < 0) == shapes.outer, shapes.ring_sizes
    )
    reversed_order = concat_ranges(
        shapes.ring_starts + shapes.ring_sizes - 1, shapes.ring_sizes, -1
    )
    order = np.where(needs_reversal, reversed_order, np.arange(len(shapes.x)))
    single = ('{"type":"Polygon","coordinates":[[[', "]]]}")
    multi = ('{"type":"MultiPolygon","coordinates":[[[[', "]]]]}")
    return _to_text(
        shapes.moved(shapes.x[order], shapes.y[order]),
        (",", "],[", "]],[[", "]]],[[["),
        single,
        multi,
    )


def _to_text(
    shapes: Shapes,
    separators: tuple[str, ...],
    single: tuple[str, str],
    multi: tuple[str, str],
) -> pa.Array:
    """Join coordinates, points, rings and polygons with their separators, then add each type's prefix and suffix."""
    text = pc.binary_join_element_wise(
        decimal_text(pa.array(shapes.x)),
        decimal_text(pa.array(shapes.y)),
        separators[0],
    )
    for counts, separator in zip(
        (shapes.ring_sizes, rings_per_polygon(shapes), shapes.n_polygons),
        separators[1:],
    ):
        text = pc.binary_join(
            pa.LargeListArray.from_arrays(counts_to_offsets(counts), text), separator
        )
    prefix, suffix = (
        pc.if_else(pa.array(shapes.multi, mask=~shapes.usable), *forms)
        for forms in zip(multi, single)
    )
    return pc.binary_join_element_wise(prefix, text, suffix, "")
