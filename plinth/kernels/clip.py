"""Clip geometries to tile boundaries and snap them to the tile grid."""

from functools import reduce
from typing import NamedTuple

import numpy as np

from plinth.kernels.crs import WORLD_METRES
from plinth.kernels.ragged import parent_indices, runs, concat_ranges
from plinth.kernels.repair import make_valid
from plinth.kernels.shapes import Shapes
from plinth.kernels.simplify import simplify

# Tiles have an extent of 4096 units and an 80-unit buffer on each side.
EXTENT, BUFFER = 4096, 80
TOLERANCE_UNITS = 1.0
# Rings with fewer points are only snapped, which preserves the right angles of small buildings.
SIMPLIFY_MIN_POINTS = 14
# A sliver of at least this area, in square tile units, becomes a unit square if snapping collapses it.
MIN_VISIBLE_AREA = 16.0


class Pieces(NamedTuple):
    """Geometries with their source row indices and tile ranges (columns x0, y0, x1, y1)."""

    shapes: Shapes
    source: np.ndarray
    tiles: np.ndarray

    def take(self, rows: np.ndarray) -> "Pieces":
        return Pieces(self.shapes.take(rows), self.source[rows], self.tiles[rows])

    def clipped(self, side: int) -> "Pieces":
        """Clip the geometries against one side of their buffered tile ranges."""
        return self._replace(
            shapes=_clip_to_half_plane(
                self.shapes, side % 2, self.limit(side), keep_above=side < 2
            )
        )

    def limit(self, side: int) -> np.ndarray:
        return self.tiles[:, side] * float(EXTENT) + (
            -BUFFER if side < 2 else EXTENT + BUFFER
        )


def to_tile_units(shapes: Shapes, z: np.ndarray) -> Shapes:
    """Convert Web Mercator geometries to tile units at each row's zoom, relative to the map's north-west corner."""
    scale = (EXTENT * 2.0**z)[shapes.point_row]
    return shapes.moved(
        (0.5 + shapes.x / WORLD_METRES) * scale, (0.5 - shapes.y / WORLD_METRES) * scale
    )


def find_covered_tiles(
    shapes: Shapes, min_tile: np.ndarray, max_tile: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and (x, y) of each buffered tile in the inclusive range that intersects a row's bbox."""
    bbox = np.column_stack(shapes.box)
    min_tile = np.maximum(
        min_tile, np.ceil((bbox[:, :2] - BUFFER) / EXTENT) - 1
    ).astype(np.int64)
    max_tile = np.minimum(max_tile, np.floor((bbox[:, 2:] + BUFFER) / EXTENT)).astype(
        np.int64
    )
    width, height = np.maximum(max_tile - min_tile + 1, 0).T
    row_idx = parent_indices(width * height)
    return row_idx, min_tile[row_idx] + np.column_stack(
        np.divmod(concat_ranges(0, width * height), height[row_idx])
    )


def cut(shapes: Shapes, tile_ranges: np.ndarray) -> Pieces:
    """Clip each geometry to every tile in its range, with coordinates relative to that tile's north-west corner.

    Ranges are bisected down to single tiles to avoid traversing a long boundary once per tile.
    """
    pieces = Pieces(shapes, np.arange(len(shapes)), tile_ranges)
    within_tile = (tile_ranges[:, :2] == tile_ranges[:, 2:]).all(axis=1)
    for side, bound in enumerate(shapes.box):
        within_tile &= (
            bound >= pieces.limit(side) if side < 2 else bound <= pieces.limit(side)
        )
    clipped = reduce(Pieces.clipped, range(4), pieces.take(~within_tile))
    pieces = _concat_pieces(
        [
            pieces.take(within_tile),
            _bisect_pieces(_bisect_pieces(clipped, axis=0), axis=1),
        ]
    )
    shapes = pieces.shapes
    origin = pieces.tiles.T * EXTENT
    row_idx = shapes.point_row
    return pieces._replace(
        shapes=shapes.moved(
            shapes.x - origin[0][row_idx], shapes.y - origin[1][row_idx]
        )
    )


def _bisect_pieces(pieces: Pieces, axis: int) -> Pieces:
    completed = []
    while (
        needs_split := (pieces.tiles[:, axis] < pieces.tiles[:, axis + 2])
        & pieces.shapes.usable
    ).any():
        completed.append(pieces.take(~needs_split & pieces.shapes.usable))
        low = pieces.take(needs_split)
        high = low._replace(tiles=low.tiles.copy())
        middle = (low.tiles[:, axis] + low.tiles[:, axis + 2]) // 2
        low.tiles[:, axis + 2], high.tiles[:, axis] = middle, middle + 1
        pieces = _concat_pieces([low.clipped(axis + 2), high.clipped(axis)])
    return _concat_pieces([*completed, pieces])


def _concat_pieces(batches: list[Pieces]) -> Pieces:
    shapes, sources, tiles = zip(*batches)
    return Pieces(Shapes.concat(shapes), np.concatenate(sources), np.concatenate(tiles))


def _clip_to_half_plane(
    shapes: Shapes, axis: int, limit: np.ndarray, keep_above: bool
) -> Shapes:
    """Run one Sutherland-Hodgman pass: emit each edge's start vertex if inside, and any clip line intersection."""
    row_idx, x1, y1, x2, y2 = shapes.edges
    u1, v1, u2, v2 = (y1, x1, y2, x2) if axis else (x1, y1, x2, y2)
    limit = limit[row_idx]
    is_inside = np.greater_equal if keep_above else np.less_equal
    starts_inside = is_inside(u1, limit)
    slots = np.flatnonzero(
        np.column_stack([starts_inside, starts_inside != is_inside(u2, limit)])
    )
    edge_idx = slots >> 1
    intersections = np.flatnonzero(slots & 1)
    u = u1[edge_idx]
    v = v1[edge_idx]
    crossing = edge_idx[intersections]
    u[intersections] = limit[crossing]
    v[intersections] += (
        (limit[crossing] - u1[crossing])
        / (u2[crossing] - u1[crossing])
        * (v2[crossing] - v1[crossing])
    )
    return shapes.redrawn(
        *((v, u) if axis else (u, v)), shapes.point_ring[shapes.corners[edge_idx]]
    )


def snap_to_grid(pieces: Pieces) -> tuple[Pieces, np.ndarray]:
    """Simplify, snap and repair pieces. Return the non-empty ones in source order and a mask of topology repairs."""
    xmin, ymin, xmax, ymax = pieces.shapes.box
    is_pending = xmax - xmin + ymax - ymin >= 1
    quads, quad_rows = _snap_convex_quads(pieces.shapes, is_pending)
    is_pending[quad_rows] = False
    pending_idx = np.flatnonzero(is_pending)
    other_shapes, other_rows, repaired = _snap_and_repair(
        pieces.shapes.take(pending_idx)
    )
    shapes = Shapes.concat([quads, other_shapes])
    piece_idx = np.append(quad_rows, pending_idx[other_rows])
    order = np.flatnonzero(shapes.usable)
    order = order[np.argsort(pieces.source[piece_idx[order]], kind="stable")]
    repaired = np.append(np.zeros(len(quads), bool), repaired[other_rows])
    return (
        Pieces(
            shapes.take(order),
            pieces.source[piece_idx[order]],
            pieces.tiles[piece_idx[order]],
        ),
        repaired[order],
    )


def _snap_convex_quads(
    shapes: Shapes, is_candidate: np.ndarray
) -> tuple[Shapes, np.ndarray]:
    """Snap quads that are convex after rounding. Most footprints qualify and need only their winding order fixed."""
    rings = np.flatnonzero((is_candidate & (shapes.n_points == 5))[shapes.ring_row])
    vertex_idx = shapes.ring_starts[rings] + np.arange(6)[:, None] % 4
    x, y = np.rint(shapes.x[vertex_idx]).astype(np.int64), np.rint(
        shapes.y[vertex_idx]
    ).astype(np.int64)
    dx, dy = np.diff(x, axis=0), np.diff(y, axis=0)
    orientation_sum = np.sign(dx[:-1] * dy[1:] - dy[:-1] * dx[1:]).sum(axis=0)
    is_convex = np.abs(orientation_sum) == 4
    x, y = (
        np.where(orientation_sum > 0, coords[:5], coords[4::-1]).T[is_convex]
        for coords in (x, y)
    )
    return _make_single_ring_shapes(x, y), shapes.ring_row[rings[is_convex]]


def _snap_and_repair(shapes: Shapes) -> tuple[Shapes, np.ndarray, np.ndarray]:
    """Return valid snapped geometries, their input row indices, and a mask of input rows needing topology repair."""
    # Preserve vertices on the clip boundary so that duplicate edges created by clipping cancel exactly.
    n_borders = sum(
        (coords == -BUFFER) | (coords == EXTENT + BUFFER)
        for coords in (shapes.x, shapes.y)
    )
    is_pinned = (n_borders > 0) | (shapes.ring_sizes < SIMPLIFY_MIN_POINTS)[
        shapes.point_ring
    ]
    simplified = simplify(shapes, np.full(len(shapes), TOLERANCE_UNITS), is_pinned)
    valid, repaired = make_valid(
        simplified.moved(
            np.rint(simplified.x).astype(np.int64),
            np.rint(simplified.y).astype(np.int64),
        )
    )
    collapsed = np.flatnonzero(
        (~valid.usable & (shapes.area >= MIN_VISIBLE_AREA))[shapes.point_row]
        & (n_borders < 2)
    )
    marker_idx = collapsed[runs(shapes.point_row[collapsed])[0]]
    result = Shapes.concat(
        [valid, _make_unit_squares(shapes.x[marker_idx], shapes.y[marker_idx])]
    )
    return (
        result,
        np.append(np.arange(len(valid)), shapes.point_row[marker_idx]),
        repaired,
    )


def make_centred_squares(x: np.ndarray, y: np.ndarray, side: int) -> Shapes:
    """Build squares centred on the nearest grid points. The ``side`` length must be even."""
    west, north = (
        np.rint(coords).astype(np.int64)[:, None] - side // 2 for coords in (x, y)
    )
    return _make_single_ring_shapes(
        west + [0, side, side, 0, 0], north + [0, 0, side, side, 0]
    )


def _make_unit_squares(x: np.ndarray, y: np.ndarray) -> Shapes:
    west, north = (
        np.clip(np.floor(coords), -BUFFER, EXTENT + BUFFER - 1).astype(np.int64)
        for coords in (x, y)
    )
    return _make_single_ring_shapes(
        west[:, None] + [0, 1, 1, 0, 0], north[:, None] + [0, 0, 1, 1, 0]
    )


def _make_single_ring_shapes(x: np.ndarray, y: np.ndarray) -> Shapes:
    n, ring_size = x.shape
    return Shapes(
        x.ravel(),
        y.ravel(),
        np.full(n, ring_size),
        np.arange(n),
        np.ones(n, bool),
        np.zeros(n, bool),
    )
