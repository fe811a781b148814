"""Polygon batches stored as flat coordinate arrays, with planar measurements."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from plinth.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    reduce_lists,
    concat_ranges,
)


class Edges(NamedTuple):
    """Line segments, each with the index of its source row."""

    row: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray

    def take(self, index: np.ndarray) -> Edges:
        return Edges(*(column[index] for column in self))

    def side(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the cross product: positive if the point is left of the edge, zero if it is collinear."""
        return (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)


@dataclass(frozen=True)
class Shapes:
    """Geometries stored as closed rings in row order. A row without rings represents an unusable geometry.

    ``x`` and ``y`` have one entry per point; ``ring_sizes``, ``ring_row`` and ``outer`` (true for the exterior
    ring that starts a polygon) one per ring; ``multi`` (true for MultiPolygons) one per row.
    """

    x: np.ndarray
    y: np.ndarray
    ring_sizes: np.ndarray
    ring_row: np.ndarray
    outer: np.ndarray
    multi: np.ndarray

    def __len__(self) -> int:
        return len(self.multi)

    @staticmethod
    def concat(batches: Sequence[Shapes]) -> Shapes:
        row_offsets = counts_to_offsets([len(batch) for batch in batches])
        columns = [
            (
                batch.x,
                batch.y,
                batch.ring_sizes,
                batch.ring_row + offset,
                batch.outer,
                batch.multi,
            )
            for batch, offset in zip(batches, row_offsets)
        ]
        return Shapes(*map(np.concatenate, zip(*columns)))

    @cached_property
    def ring_starts(self) -> np.ndarray:
        return counts_to_offsets(self.ring_sizes)[:-1]

    @cached_property
    def point_ring(self) -> np.ndarray:
        return parent_indices(self.ring_sizes)

    @cached_property
    def point_row(self) -> np.ndarray:
        return np.repeat(self.ring_row, self.ring_sizes)

    @cached_property
    def corners(self) -> np.ndarray:
        """Vertex indices, excluding closing points. Edge ``k`` runs from ``corners[k]`` to the next point."""
        return concat_ranges(self.ring_starts, self.ring_sizes - 1)

    @cached_property
    def edges(self) -> Edges:
        starts = self.corners
        return Edges(
            self.point_row[starts],
            self.x[starts],
            self.y[starts],
            self.x[starts + 1],
            self.y[starts + 1],
        )

    @cached_property
    def n_rings(self) -> np.ndarray:
        return np.bincount(self.ring_row, minlength=len(self))

    @cached_property
    def n_polygons(self) -> np.ndarray:
        return np.bincount(self.ring_row[self.outer], minlength=len(self))

    @cached_property
    def n_points(self) -> np.ndarray:
        return self.sum_rings(self.ring_sizes)

    @cached_property
    def usable(self) -> np.ndarray:
        return self.n_rings > 0

    @cached_property
    def box(self) -> list[np.ndarray]:
        """Bounding box of each row, as xmin, ymin, xmax and ymax arrays."""
        reducers = (np.minimum, np.maximum)
        return [
            reduce_lists(reducer, coords, self.n_points)
            for reducer in reducers
            for coords in (self.x, self.y)
        ]

    @cached_property
    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        xmin, ymin, xmax, ymax = self.box
        return (xmin + xmax) / 2, (ymin + ymax) / 2

    @cached_property
    def ring_areas(self) -> np.ndarray:
        """Signed area of each ring, computed with the shoelace formula."""
        return reduce_lists(np.add, self._fan[2], self.ring_sizes) / 2

    @cached_property
    def area(self) -> np.ndarray:
        """Area of each row's exterior rings minus its holes, regardless of winding order."""
        return self.sum_rings(np.abs(self.ring_areas) * np.where(self.outer, 1, -1))

    @cached_property
    def perimeter(self) -> np.ndarray:
        row, x1, y1, x2, y2 = self.edges
        return np.bincount(row, np.hypot(x2 - x1, y2 - y1), len(self))

    @cached_property
    def centroid(self) -> tuple[np.ndarray, np.ndarray]:
        """Area-weighted centroid of each row, falling back to the bounding box centre if the area is zero."""
        dx, dy, cross = self._fan
        sign = np.sign(self.ring_areas) * np.where(self.outer, 1, -1)
        area = np.where(self.area == 0, np.inf, self.area)

        def compute_axis_centroid(
            coords: np.ndarray, delta: np.ndarray, bbox_centre: np.ndarray
        ) -> np.ndarray:
            moment = (
                reduce_lists(
                    np.add, (delta + np.roll(delta, -1)) * cross, self.ring_sizes
                )
                / 6
            )
            moment += (
                coords[self.ring_starts] - bbox_centre[self.ring_row]
            ) * self.ring_areas
            return bbox_centre + self.sum_rings(sign * moment) / area

        return compute_axis_centroid(self.x, dx, self.centre[0]), compute_axis_centroid(
            self.y, dy, self.centre[1]
        )

    @cached_property
    def _fan(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Coordinates relative to each ring's first point, and the cross products of consecutive points.

        Relative coordinates avoid precision loss for shapes far from the origin.
        """
        dx = self.x - np.repeat(self.x[self.ring_starts], self.ring_sizes)
        dy = self.y - np.repeat(self.y[self.ring_starts], self.ring_sizes)
        return dx, dy, dx * np.roll(dy, -1) - np.roll(dx, -1) * dy

    def sum_rings(self, values: np.ndarray) -> np.ndarray:
        return reduce_lists(np.add, values, self.n_rings)

    def moved(self, x: np.ndarray, y: np.ndarray) -> Shapes:
        return replace(self, x=x, y=y)

    def with_outer(self, outer: np.ndarray) -> Shapes:
        """Regroup rings using new exterior ring flags; rows with multiple polygons become MultiPolygons."""
        return replace(
            self,
            outer=outer,
            multi=np.bincount(self.ring_row[outer], minlength=len(self)) > 1,
        )

    def take_rings(self, rings: np.ndarray) -> Shapes:
        """Select rings by boolean mask or indices, keeping all rows."""
        sizes = self.ring_sizes[rings]
        point_idx = concat_ranges(self.ring_starts[rings], sizes)
        return Shapes(
            self.x[point_idx],
            self.y[point_idx],
            sizes,
            self.ring_row[rings],
            self.outer[rings],
            self.multi,
        )

    def take(self, rows: np.ndarray) -> Shapes:
        """Select rows by boolean mask or indices."""
        ring_counts = self.n_rings[rows]
        selected = self.take_rings(
            concat_ranges(counts_to_offsets(self.n_rings)[:-1][rows], ring_counts)
        )
        return replace(
            selected, ring_row=parent_indices(ring_counts), multi=self.multi[rows]
        )

    def joined(self, group_sizes: np.ndarray) -> Shapes:
        """Collect each group of ``group_sizes[k]`` consecutive rows into one MultiPolygon."""
        return replace(
            self,
            ring_row=parent_indices(group_sizes)[self.ring_row],
            multi=np.ones(len(group_sizes), bool),
        )

    def redrawn(self, x: np.ndarray, y: np.ndarray, ring_idx: np.ndarray) -> Shapes:
        """Rebuild closed rings from new vertices, dropping rings with fewer than three vertices."""
        n_vertices = np.bincount(ring_idx, minlength=len(self.ring_sizes))
        is_valid = n_vertices >= 3
        starts = counts_to_offsets(n_vertices)[:-1][is_valid]
        sizes = n_vertices[is_valid] + 1
        point_idx = concat_ranges(starts, sizes)
        point_idx[np.cumsum(sizes) - 1] = starts
        return Shapes(
            x[point_idx],
            y[point_idx],
            sizes,
            self.ring_row[is_valid],
            self.outer[is_valid],
            self.multi,
        )

    def with_corners(self, points: np.ndarray) -> Shapes:
        return self.redrawn(self.x[points], self.y[points], self.point_ring[points])
