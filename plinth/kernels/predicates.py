"""Exact row-wise predicates that refine the candidate pairs of a spatial join.

Touching boundaries count as intersecting, and containment follows the even-odd rule.
"""

import numpy as np

from plinth.kernels.ragged import (
    counts_to_offsets,
    overlapping_pairs,
    parent_indices,
    reduce_lists,
    iter_range_chunks,
    concat_ranges,
)
from plinth.kernels.shapes import Edges, Shapes


def intersects_bbox(
    shapes: Shapes,
    xmin: np.ndarray,
    ymin: np.ndarray,
    xmax: np.ndarray,
    ymax: np.ndarray,
) -> np.ndarray:
    """Return whether each shape contains the given box or has an edge that intersects it, boundary included."""
    row, x1, y1, x2, y2 = shapes.edges
    dx, dy = x2 - x1, y2 - y1
    left = xmin[row]
    bottom = ymin[row]
    right = xmax[row]
    top = ymax[row]
    hit = (np.maximum(x1, x2) >= left) & (np.minimum(x1, x2) <= right)
    hit &= (np.maximum(y1, y2) >= bottom) & (np.minimum(y1, y2) <= top)
    y_terms = (dx * (bottom - y1), dx * (top - y1))
    x_terms = (dy * (left - x1), dy * (right - x1))
    hit &= (np.minimum(*y_terms) <= np.maximum(*x_terms)) & (
        np.maximum(*y_terms) >= np.minimum(*x_terms)
    )
    return (np.bincount(row[hit], minlength=len(shapes)) > 0) | _contains_point(
        shapes, xmin, ymin
    )


def distance_to_point(shapes: Shapes, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the distance from each point to its shape's boundary, or zero if it is on or inside the shape."""
    edges = shapes.edges
    dist_sq = squared_distance(edges, x[edges.row], y[edges.row])
    min_dist_sq = reduce_lists(np.minimum, dist_sq, shapes.n_points - shapes.n_rings)
    return np.where(_contains_point(shapes, x, y), 0.0, np.sqrt(min_dist_sq))


def squared_distance(edges: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    dx = edges.x2 - edges.x1
    dy = edges.y2 - edges.y1
    px = x - edges.x1
    py = y - edges.y1
    fraction = np.clip(
        (px * dx + py * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1
    )
    return (px - fraction * dx) ** 2 + (py - fraction * dy) ** 2


def intersects(left: Shapes, right: Shapes) -> np.ndarray:
    """Return, for each row, whether the boundaries intersect or one shape contains a ring of the other."""
    edges, is_right = _concat_edges(left, right)
    result = _contains_ring(left, right) | _contains_ring(right, left)
    for i, j in overlapping_pairs(edges.row, edges.x1, edges.x2):
        different_shapes = is_right[i] != is_right[j]
        edges_a = edges.take(i[different_shapes])
        edges_b = edges.take(j[different_shapes])
        result[edges_a.row[touch(edges_a, edges_b)]] = True
    return result


def self_crossing(shapes: Shapes) -> np.ndarray:
    """Flag self-intersecting shapes, where two edges of the same ring cross at a point interior to both."""
    edges = shapes.edges
    result = np.zeros(len(shapes), bool)
    for i, j in overlapping_pairs(
        shapes.point_ring[shapes.corners], edges.x1, edges.x2
    ):
        non_consecutive = np.abs(i - j) > 1
        edges_a = edges.take(i[non_consecutive])
        edges_b = edges.take(j[non_consecutive])
        result[edges_a.row[edges_cross(edges_a, edges_b)]] = True
    return result


def overlay_areas(left: Shapes, right: Shapes) -> list[np.ndarray]:
    """Return the areas of ``left``, ``right`` and their intersection for each row.

    Uses slab decomposition: vertical lines through all vertices and edge crossings split both shapes
    into trapezoids, each entirely inside or outside either shape.
    """
    edges, is_right = _concat_edges(left, right)
    x0 = left.box[0][edges.row]
    y0 = left.box[1][edges.row]
    row, x1, y1, x2, y2 = edges = Edges(
        edges.row, edges.x1 - x0, edges.y1 - y0, edges.x2 - x0, edges.y2 - y0
    )
    splits = [row + 1j * np.minimum(x1, x2), row + 1j * np.maximum(x1, x2)]
    for crossed, numerator, denominator in iter_crossings(edges):
        splits.append(
            crossed.row
            + 1j * (crossed.x1 + (crossed.x2 - crossed.x1) * numerator / denominator)
        )
    lines, line_idx = np.unique(np.concatenate(splits), return_inverse=True)
    start_line = line_idx[: len(row)]
    end_line = line_idx[len(row) : 2 * len(row)]
    edge_idx, slab_idx = parent_indices(end_line - start_line), concat_ranges(
        start_line, end_line - start_line
    )
    width = np.diff(lines.imag)[slab_idx]
    mid_y = (
        y1[edge_idx]
        + (lines.imag[slab_idx] + width / 2 - x1[edge_idx])
        / (x2 - x1)[edge_idx]
        * (y2 - y1)[edge_idx]
    )
    order = np.argsort(slab_idx + 1j * mid_y, kind="stable")
    edge_idx, trapezoid_areas = (
        edge_idx[order],
        np.diff(mid_y[order], append=0) * width[order],
    )
    in_left = np.cumsum(~is_right[edge_idx]) & 1
    in_right = np.cumsum(is_right[edge_idx]) & 1
    region_masks = (in_left, in_right, in_left & in_right)
    return [
        np.bincount(row[edge_idx], trapezoid_areas * mask, len(left))
        for mask in region_masks
    ]


def iter_crossings(edges: Edges):
    """Yield ``(edges, numerator, denominator)`` for edges crossed by another edge of the same row.

    ``numerator / denominator`` is the fractional position of the crossing along the edge.
    """
    for i, j in overlapping_pairs(edges.row, edges.x1, edges.x2):
        edges_a, edges_b = edges.take(i), edges.take(j)
        crossing_idx = np.flatnonzero(edges_cross(edges_a, edges_b))
        edges_a = edges_a.take(crossing_idx)
        edges_b = edges_b.take(crossing_idx)
        start_cross = np.abs(edges_b.side(edges_a.x1, edges_a.y1))
        end_cross = np.abs(edges_b.side(edges_a.x2, edges_a.y2))
        yield edges_a, start_cross, start_cross + end_cross


def edges_cross(edges_a: Edges, edges_b: Edges) -> np.ndarray:
    return (_side_product(edges_a, edges_b) < 0) & (_side_product(edges_b, edges_a) < 0)


def touch(edges_a: Edges, edges_b: Edges) -> np.ndarray:
    result = (_side_product(edges_a, edges_b) <= 0) & (
        _side_product(edges_b, edges_a) <= 0
    )
    for a1, a2, b1, b2 in (
        (edges_a.x1, edges_a.x2, edges_b.x1, edges_b.x2),
        (edges_a.y1, edges_a.y2, edges_b.y1, edges_b.y2),
    ):
        result &= (np.maximum(a1, a2) >= np.minimum(b1, b2)) & (
            np.maximum(b1, b2) >= np.minimum(a1, a2)
        )
    return result


def _side_product(line: Edges, edges: Edges) -> np.ndarray:
    return np.sign(line.side(edges.x1, edges.y1)) * np.sign(
        line.side(edges.x2, edges.y2)
    )


def _concat_edges(left: Shapes, right: Shapes) -> tuple[Edges, np.ndarray]:
    edges = Edges(*map(np.concatenate, zip(left.edges, right.edges)))
    return edges, np.arange(len(edges.row)) >= len(left.edges.row)


def _crosses_ray(edges: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((edges.y1 > y) != (edges.y2 > y)) & (
        (edges.side(x, y) > 0) == (edges.y2 > y)
    )


def _contains_point(shapes: Shapes, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    row = shapes.edges.row
    return (
        np.bincount(
            row[_crosses_ray(shapes.edges, x[row], y[row])], minlength=len(shapes)
        )
        % 2
        == 1
    )


def _contains_ring(shapes: Shapes, others: Shapes) -> np.ndarray:
    n_edges = shapes.n_points - shapes.n_rings
    row = others.ring_row
    x = others.x[others.ring_starts]
    y = others.y[others.ring_starts]
    n_crossings = np.zeros(len(row), np.int64)
    for ring_idx, edge_idx in iter_range_chunks(
        counts_to_offsets(n_edges)[row], n_edges[row]
    ):
        n_crossings += np.bincount(
            ring_idx[
                _crosses_ray(shapes.edges.take(edge_idx), x[ring_idx], y[ring_idx])
            ],
            minlength=len(row),
        )
    return np.bincount(row[n_crossings % 2 == 1], minlength=len(shapes)) > 0
