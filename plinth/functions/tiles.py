"""Web Mercator tile arithmetic as built-in expressions. Arguments are column names or SQL expressions.

World coordinates range from 0 to 1, eastwards from the antimeridian and southwards from the top of the map.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plinth.functions.values import box
from plinth.kernels.clip import BUFFER, EXTENT
from plinth.kernels.crs import RADIUS, WORLD_METRES

TILE = ("z", "x", "y")
# Maximum zoom level of the published map.
MAX_ZOOM = 17


def metres_per_tile_unit(z: int) -> float:
    """Return the length of one tile unit in Web Mercator metres."""
    return WORLD_METRES / (EXTENT * 2**z)


def world_x(lon: str) -> Column:
    return F.expr(f"({lon} + 180) / 360")


def world_y(lat: str) -> Column:
    return F.expr(f"(1 - asinh(tan(radians({lat}))) / pi()) / 2")


def tile_index(world_coord: str, z: str | int) -> Column:
    """Return the x or y index of the tile containing a world coordinate, clamped to the map bounds."""
    return F.expr(
        f"int(greatest(0, least(shiftleft(1L, {z}) - 1, floor({world_coord} * shiftleft(1L, {z})))))"
    )


def display_zoom(zoom: str) -> Column:
    """Return the tile zoom level to load for a fractional viewport zoom."""
    return F.expr(f"int(greatest(0, least({MAX_ZOOM}, {zoom})))")


def tile_range(bbox: str, z: str) -> Column:
    """Return the inclusive range (x0, y0, x1, y1) of buffered tiles intersecting a Web Mercator bounding box."""
    n = f"shiftleft(1L, {z})"
    margin = f"{BUFFER / EXTENT}d"
    west, east = (
        f"(0.5d + {bbox}.{field} / {WORLD_METRES}d) * {n}" for field in ("xmin", "xmax")
    )
    north, south = (
        f"(0.5d - {bbox}.{field} / {WORLD_METRES}d) * {n}" for field in ("ymax", "ymin")
    )
    x0, y0 = (
        f"int(ceil(least({n}, greatest(0, {edge} - {margin} - 1))))"
        for edge in (west, north)
    )
    x1, y1 = (
        f"int(floor(greatest(-1, least({n} - 1, {edge} + {margin}))))"
        for edge in (east, south)
    )
    return F.expr(f"named_struct('x0', {x0}, 'y0', {y0}, 'x1', {x1}, 'y1', {y1})")


def buffered_tile_bbox() -> Column:
    """Return the Web Mercator bounding box of the buffered tile given by columns ``z``, ``x`` and ``y``."""
    tile_size = f"({WORLD_METRES}d / shiftleft(1L, z))"
    margin = f"{BUFFER / EXTENT}d"
    half_world = f"{WORLD_METRES / 2}d"
    west, east = (
        f"(x + {edge}) * {tile_size} - {half_world}"
        for edge in (f"-{margin}", f"1 + {margin}")
    )
    north, south = (
        f"{half_world} - (y + {edge}) * {tile_size}"
        for edge in (f"-{margin}", f"1 + {margin}")
    )
    return box(west, south, east, north)


def mercator_to_lon(x: str) -> Column:
    return F.expr(f"degrees({x} / {RADIUS}d)")


def mercator_to_lat(y: str) -> Column:
    return F.expr(f"degrees(atan(sinh({y} / {RADIUS}d)))")
