"""Naive reference implementations of the library's geometry operations, sharing no code with it.

A shape is a list of polygons, a polygon a list of closed rings, and a ring a list of (x, y).
"""

import json
import math
import re
import struct
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np

A, E = 6378137.0, math.sqrt(0.0066943800229007876)
LAT0, LON0 = math.radians(52), math.radians(10)
EARTH_CIRCUMFERENCE = 2 * math.pi * A


def wkb(*polygons, multi=False, order="<"):
    def encode_header(geometry_type, count):
        return struct.pack(f"{order}BII", order == "<", geometry_type, count)

    def encode_ring(ring):
        return struct.pack(
            f"{order}I{2 * len(ring)}d",
            len(ring),
            *(value for point in ring for value in point),
        )

    parts = [
        encode_header(3, len(rings)) + b"".join(map(encode_ring, rings))
        for rings in polygons
    ]
    return (
        encode_header(6, len(parts)) + b"".join(parts)
        if multi or len(parts) != 1
        else parts[0]
    )


def rectangle(xmin, ymin, xmax, ymax):
    return [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]


def parse(data):
    """Parse WKB into a shape, or return None if it is invalid or unsupported."""
    offset = 0

    def unpack(fmt):
        nonlocal offset
        values = struct.unpack_from(fmt, data, offset)
        offset += struct.calcsize(fmt)
        return values

    def read_polygons(allowed_types):
        order = {0: ">", 1: "<"}[unpack("B")[0]]
        geometry_type, count = unpack(order + "II")
        if geometry_type not in allowed_types or not count:
            raise KeyError(geometry_type)
        if geometry_type == 6:
            return [read_polygons([3])[0] for _ in range(count)]
        return [
            [
                [unpack(order + "dd") for _ in range(unpack(order + "I")[0])]
                for _ in range(count)
            ]
        ]

    try:
        return validate_shape(read_polygons([3, 6]))
    except (KeyError, TypeError, struct.error):
        return None


def validate_shape(shape):
    is_closed = (
        shape
        and all(shape)
        and all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings(shape))
    )
    return (
        shape
        if is_closed
        and all(len(p) == 2 and all(map(math.isfinite, p)) for p in points(shape))
        else None
    )


def is_multi(data):
    return 6 in (data[1], data[4])


def rings(shape):
    return [ring for polygon in shape for ring in polygon]


def points(shape):
    return [point for ring in rings(shape) for point in ring]


def edges(shape):
    return [edge for ring in rings(shape) for edge in pairwise(ring)]


def moved(shape, transform):
    return [
        [[transform(*point) for point in ring] for ring in polygon] for polygon in shape
    ]


def box(shape):
    xs, ys = zip(*points(shape))
    return min(xs), min(ys), max(xs), max(ys)


def extent(boxes):
    return (
        tuple(agg(coords) for agg, coords in zip((min, min, max, max), zip(*boxes)))
        or (None,) * 4
    )


def centre(shape):
    xmin, ymin, xmax, ymax = box(shape)
    return (xmin + xmax) / 2, (ymin + ymax) / 2


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def ring_area(ring):
    return sum(turn(ring[0], a, b) for a, b in pairwise(ring)) / 2


def area(shape):
    return sum(
        abs(ring_area(ring)) * (-1 if i else 1)
        for polygon in shape
        for i, ring in enumerate(polygon)
    )


def centroid(shape):
    origin, weighted_sum = complex(*shape[0][0][0]), 0
    for polygon in shape:
        for i, ring in enumerate(polygon):
            sign = np.sign(ring_area(ring)) * (-1 if i else 1)
            for a, b in pairwise(ring):
                weighted_sum += (
                    sign
                    * turn(ring[0], a, b)
                    / 2
                    * sum(complex(*p) - origin for p in (ring[0], a, b))
                    / 3
                )
    result = origin + weighted_sum / area(shape)
    return result.real, result.imag


def self_crossing(shape):
    pairs = (pair for ring in rings(shape) for pair in combinations(pairwise(ring), 2))
    return any(
        turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0
        for (a, b), (c, d) in pairs
    )


def boxes_intersect(one, other):
    return (
        one[0] <= other[2]
        and other[0] <= one[2]
        and one[1] <= other[3]
        and other[1] <= one[3]
    )


def contains(shape, point):
    (x, y), inside = point, False
    for a, b in edges(shape):
        if min(a[1], b[1]) <= y <= max(a[1], b[1]):
            if turn(a, b, point) == 0 and min(a[0], b[0]) <= x <= max(a[0], b[0]):
                return True
            if (a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) / (b[1] - a[1]) * (
                b[0] - a[0]
            ):
                inside = not inside
    return inside


def meets(one, other):
    bbox = box(one)
    candidate_edges = [
        edge for edge in edges(other) if boxes_intersect(bbox, box([[edge]]))
    ]
    for a, b in edges(one):
        for c, d in candidate_edges:
            if (
                turn(a, b, c) * turn(a, b, d) <= 0
                and turn(c, d, a) * turn(c, d, b) <= 0
            ):
                if boxes_intersect(box([[(a, b)]]), box([[(c, d)]])):
                    return True
    return any(
        contains(outer, ring[0])
        for outer, inner in ((one, other), (other, one))
        for ring in rings(inner)
    )


def segment_distance(point, a, b):
    p = complex(*point) - complex(*a)
    d = complex(*b) - complex(*a)
    return abs(p - d * min(1, max(0, (p / d).real))) if d else abs(p)


def distance(shape, point):
    return (
        0.0
        if contains(shape, point)
        else min(segment_distance(point, *edge) for edge in edges(shape))
    )


def clip_ring(ring, low, high):
    for axis, bound, sign in ((0, low, 1), (0, high, -1), (1, low, 1), (1, high, -1)):
        vertices = []
        for a, b in pairwise(ring):
            da, db = sign * (a[axis] - bound), sign * (b[axis] - bound)
            vertices += [a] * (da >= 0)
            if da * db < 0:
                vertices.append(
                    tuple(u + (v - u) * da / (da - db) for u, v in zip(a, b))
                )
        ring = vertices + vertices[:1]
    return ring


def clipped(shape, low=-80, high=4176):
    return [[clip_ring(ring, low, high) for ring in polygon] for polygon in shape]


def perimeter(shape):
    return sum(math.dist(a, b) for a, b in edges(shape))


def _authalic_q(lat):
    s = math.sin(lat)
    return (1 - E * E) * (
        s / (1 - (E * s) ** 2) - math.log((1 - E * s) / (1 + E * s)) / (2 * E)
    )


QP = _authalic_q(math.pi / 2)
RQ, BETA0 = A * math.sqrt(QP / 2), math.asin(_authalic_q(LAT0) / QP)
D = (
    A
    * math.cos(LAT0)
    / math.sqrt(1 - (E * math.sin(LAT0)) ** 2)
    / (RQ * math.cos(BETA0))
)


def to_laea_europe(lon, lat):
    beta = math.asin(_authalic_q(math.radians(lat)) / QP)
    delta_lon = math.radians(lon) - LON0
    cos_product = math.cos(beta) * math.cos(delta_lon)
    b = RQ * math.sqrt(
        2 / (1 + math.sin(BETA0) * math.sin(beta) + math.cos(BETA0) * cos_product)
    )
    northing_term = math.cos(BETA0) * math.sin(beta) - math.sin(BETA0) * cos_product
    return (
        4321000 + b * D * math.cos(beta) * math.sin(delta_lon),
        3210000 + b / D * northing_term,
    )


def to_lonlat(x, y):
    x, y = (x - 4321000) / D, (y - 3210000) * D
    rho = math.hypot(x, y) or 1e-12
    c = 2 * math.asin(rho / (2 * RQ))
    q = QP * (math.cos(c) * math.sin(BETA0) + y * math.sin(c) * math.cos(BETA0) / rho)
    lon = LON0 + math.atan2(
        x * math.sin(c),
        rho * math.cos(BETA0) * math.cos(c) - y * math.sin(BETA0) * math.sin(c),
    )
    lat = math.asin(q / 2)
    for _ in range(4):
        lat += (
            (q - _authalic_q(lat))
            * (1 - (E * math.sin(lat)) ** 2) ** 2
            / (2 * math.cos(lat) * (1 - E * E))
        )
    return math.degrees(lon), math.degrees(lat)


def to_mercator(lon, lat):
    return A * math.radians(lon), A * math.log(
        math.tan(math.pi / 4 + math.radians(lat) / 2)
    )


def to_tile_coords(mercator_shape, z, x=0, y=0):
    size = 4096 * 2**z
    return moved(
        mercator_shape,
        lambda u, v: (
            (u / EARTH_CIRCUMFERENCE + 0.5) * size - 4096 * x,
            (0.5 - v / EARTH_CIRCUMFERENCE) * size - 4096 * y,
        ),
    )


def lonlat_to_tile(lon, lat, z):
    u, v = to_mercator(lon, lat)
    return z, *(
        min(2**z - 1, max(0, math.floor(fraction * 2**z)))
        for fraction in (u / EARTH_CIRCUMFERENCE + 0.5, 0.5 - v / EARTH_CIRCUMFERENCE)
    )


def candidate_tiles(mercator_shape, z, margin=80):
    xmin, ymin, xmax, ymax = box(to_tile_coords([[rectangle(*box(mercator_shape))]], z))
    xs, ys = (
        range(
            max(0, math.ceil((low - margin) / 4096) - 1),
            min(2**z, math.floor((high + margin) / 4096) + 1),
        )
        for low, high in ((xmin, xmax), (ymin, ymax))
    )
    return [(z, x, y) for x in xs for y in ys]


def hilbert(x, y, bits):
    if bits == 0:
        return 0
    half = 1 << bits - 1
    if y >= half:
        return half * half * (1 + x // half) + hilbert(x % half, y - half, bits - 1)
    return (
        hilbert(y, x, bits - 1)
        if x < half
        else 3 * half * half + hilbert(half - 1 - y, 2 * half - 1 - x, bits - 1)
    )


def hilbert_key(point, bounds):
    spans = zip(point, bounds[:2], bounds[2:])
    return hilbert(
        *(
            (
                min(65535, math.floor(65536 * (v - low) / (high - low)))
                if high > low
                else 0
            )
            for v, low, high in spans
        ),
        16,
    )


def tile_id(z, x, y):
    return (4**z - 1) // 3 + hilbert(x, y, z)


def filter_finite(values):
    return [value for value in values if value is not None and math.isfinite(value)]


def total(values):
    return sum(finite) if (finite := filter_finite(values)) else None


def min_max_mean(values):
    finite = filter_finite(values)
    return (
        (min(finite), max(finite), sum(finite) / len(finite))
        if finite
        else (None, None, None)
    )


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def find_connected_components(nodes, graph_edges):
    """Return the connected components of an undirected graph as lists of nodes."""
    component_by_node = {node: [node] for node in nodes}
    for a, b in graph_edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger += smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


class BruteForceIndex:
    """Spatial lookup that scans all items for those whose ``box`` intersects the query bounding box."""

    def __init__(self, items):
        self.items = items
        self.boxes = np.array([item.box for item in items]).reshape(-1, 4).T.copy()

    def __call__(self, xmin, ymin, xmax, ymax):
        left, bottom, right, top = self.boxes
        return [
            self.items[k]
            for k in np.flatnonzero(
                (left <= xmax) & (right >= xmin) & (bottom <= ymax) & (top >= ymin)
            )
        ]


def tile_id_to_zxy(wanted):
    """Convert a PMTiles tile ID to (z, x, y) by descending into the child tile whose Hilbert range contains it."""
    zoom = next(z for z in range(32) if wanted < tile_id(z + 1, 0, 0))
    index, x, y = wanted - tile_id(zoom, 0, 0), 0, 0
    for z in range(1, zoom + 1):
        children = ((2 * x + dx, 2 * y + dy) for dx in (0, 1) for dy in (0, 1))
        x, y = next(
            child
            for child in children
            if hilbert(*child, z) == index // 4 ** (zoom - z)
        )
    return zoom, x, y


def from_wkt(text):
    geometry_type, _, body = text.partition(" ")
    coords = json.loads(
        re.sub(r"(-?[\d.]+) (-?[\d.]+)", r"[\1, \2]", body)
        .replace("(", "[")
        .replace(")", "]")
    )
    return coords if geometry_type == "MULTIPOLYGON" else [coords]


def distance_to_clipped_shape(shape, point, low=-80, high=4176):
    """Return the distance from a point in the buffered tile to the shape clipped to that tile."""
    clipped_edges = (clip_ring([a, b, a], low, high) for a, b in edges(shape))
    return (
        0
        if contains(shape, point)
        else min(
            segment_distance(point, *edge)
            for ring in clipped_edges
            for edge in pairwise(ring)
        )
    )
