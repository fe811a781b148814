"""Coordinate transformations between lon/lat (EPSG:4326), Web Mercator (3857), European grids and UTM zones.

The equal-area and conic formulas follow Snyder, "Map Projections: A Working Manual" (1987), chapters
24 and 15, and the transverse Mercator uses the Krüger series. No datum shift is applied: ETRS89 and
WGS 84 are treated as equivalent, and their ellipsoids differ by a tenth of a millimetre.
"""

from typing import NamedTuple

import numpy as np

LONLAT, MERCATOR, EUROPE = COMMON = 4326, 3857, 3035

# GRS80 ellipsoid, and the origin and false origin of EPSG:3035.
RADIUS, FLATTENING = 6378137.0, 1 / 298.257222101
ORIGIN_LON, ORIGIN_LAT = 10.0, 52.0
FALSE_EASTING = 4321000.0
FALSE_NORTHING = 3210000.0

WORLD_METRES = 2 * np.pi * RADIUS

Points = tuple[np.ndarray, np.ndarray]

_E2 = FLATTENING * (2 - FLATTENING)


def _authalic_q(sin_lat: np.ndarray | float) -> np.ndarray:
    return (1 - _E2) * (
        sin_lat / (1 - _E2 * sin_lat**2) + np.arctanh(_E2**0.5 * sin_lat) / _E2**0.5
    )


_Q_POLE = _authalic_q(1.0)
_AUTHALIC_RADIUS = RADIUS * np.sqrt(_Q_POLE / 2)
_SIN_LAT0 = np.sin(np.radians(ORIGIN_LAT))
_SIN0 = _authalic_q(_SIN_LAT0) / _Q_POLE
_COS0 = np.sqrt(1 - _SIN0**2)
_LAEA_SCALE = (
    RADIUS
    * np.sqrt((1 - _SIN_LAT0**2) / (1 - _E2 * _SIN_LAT0**2))
    / (_AUTHALIC_RADIUS * _COS0)
)
# Series from authalic to geodetic latitude: the coefficients of sin 2b, sin 4b and sin 6b.
_AUTHALIC_COEFFICIENTS = (
    _E2 / 3 + 31 * _E2**2 / 180 + 517 * _E2**3 / 5040 + 120389 * _E2**4 / 1814400,
    23 * _E2**2 / 360 + 251 * _E2**3 / 3780 + 102287 * _E2**4 / 1814400,
    761 * _E2**3 / 45360 + 47561 * _E2**4 / 1814400,
)


def _to_laea_europe(lon: np.ndarray, lat: np.ndarray) -> Points:
    sin_b = np.clip(_authalic_q(np.sin(np.radians(lat))) / _Q_POLE, -1, 1)
    cos_b = np.sqrt(1 - sin_b**2)
    delta_lon = np.radians(lon - ORIGIN_LON)
    cos_product = cos_b * np.cos(delta_lon)
    scale = _AUTHALIC_RADIUS * np.sqrt(
        2 / np.maximum(1 + _SIN0 * sin_b + _COS0 * cos_product, 1e-16)
    )
    return (
        FALSE_EASTING + scale * _LAEA_SCALE * cos_b * np.sin(delta_lon),
        FALSE_NORTHING + scale / _LAEA_SCALE * (_COS0 * sin_b - _SIN0 * cos_product),
    )


def _from_laea_europe(x: np.ndarray, y: np.ndarray) -> Points:
    east = (x - FALSE_EASTING) / (_LAEA_SCALE * _AUTHALIC_RADIUS)
    north = (y - FALSE_NORTHING) * (_LAEA_SCALE / _AUTHALIC_RADIUS)
    chord_sq = np.minimum(east**2 + north**2, 4)
    cos_c = 1 - chord_sq / 2
    cos_half_c = np.sqrt(1 - chord_sq / 4)
    sin_b = np.clip(cos_c * _SIN0 + north * cos_half_c * _COS0, -1, 1)
    sin_2b = 2 * sin_b * np.sqrt(1 - sin_b**2)
    cos_2b = 1 - 2 * sin_b**2
    lat = np.arcsin(sin_b) + sin_2b * (
        _AUTHALIC_COEFFICIENTS[0]
        + 2 * _AUTHALIC_COEFFICIENTS[1] * cos_2b
        + _AUTHALIC_COEFFICIENTS[2] * (4 * cos_2b**2 - 1)
    )
    delta_lon = np.arctan2(
        east * cos_half_c, cos_c * _COS0 - north * cos_half_c * _SIN0
    )
    lon = ORIGIN_LON + np.degrees(delta_lon)
    return np.where(lon > 180, lon - 360, lon), np.degrees(lat)


def _to_mercator(lon: np.ndarray, lat: np.ndarray) -> Points:
    return RADIUS * np.radians(lon), RADIUS * np.arcsinh(np.tan(np.radians(lat)))


def _from_mercator(x: np.ndarray, y: np.ndarray) -> Points:
    return np.degrees(x / RADIUS), np.degrees(np.arctan(np.sinh(y / RADIUS)))


def _identity(x: np.ndarray, y: np.ndarray) -> Points:
    return x, y


_N = FLATTENING / (2 - FLATTENING)
UTM_SCALE, UTM_FALSE_EASTING = 0.9996, 500000.0
_UTM_RADIUS = UTM_SCALE * RADIUS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
# Krüger series coefficients of sin 2z, sin 4z and sin 6z for the forward and inverse projections.
_UTM_FORWARD_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16,
    13 * _N**2 / 48 - 3 * _N**3 / 5,
    61 * _N**3 / 240,
)
_UTM_INVERSE_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96,
    _N**2 / 48 + _N**3 / 15,
    17 * _N**3 / 480,
)


def _to_isometric_latitude(lat: np.ndarray | float) -> np.ndarray:
    return np.arcsinh(np.tan(np.radians(lat))) - _E2**0.5 * np.arctanh(
        _E2**0.5 * np.sin(np.radians(lat))
    )


def _from_isometric_latitude(isometric_lat: np.ndarray) -> np.ndarray:
    spherical_isometric_lat = isometric_lat
    for _ in range(5):
        spherical_isometric_lat = isometric_lat + _E2**0.5 * np.arctanh(
            _E2**0.5 * np.tanh(spherical_isometric_lat)
        )
    return np.degrees(np.arctan(np.sinh(spherical_isometric_lat)))


def _sine_series(coefficients: tuple[float, ...], angle: np.ndarray) -> np.ndarray:
    return sum(
        coefficient * np.sin(2 * k * angle)
        for k, coefficient in enumerate(coefficients, 1)
    )


class UtmZone(NamedTuple):
    """Transverse Mercator projection for a six-degree UTM zone."""

    number: int
    false_northing: float

    @property
    def origin_lon(self) -> int:
        return 6 * self.number - 183

    def from_lonlat(self, lon: np.ndarray, lat: np.ndarray) -> Points:
        delta_lon = np.radians(lon - self.origin_lon)
        isometric_lat = _to_isometric_latitude(lat)
        point = np.arctan2(np.sinh(isometric_lat), np.cos(delta_lon)) + 1j * np.arctanh(
            np.sin(delta_lon) / np.cosh(isometric_lat)
        )
        point = _UTM_RADIUS * (point + _sine_series(_UTM_FORWARD_COEFFICIENTS, point))
        return UTM_FALSE_EASTING + point.imag, self.false_northing + point.real

    def to_lonlat(self, x: np.ndarray, y: np.ndarray) -> Points:
        point = (y - self.false_northing + 1j * (x - UTM_FALSE_EASTING)) / _UTM_RADIUS
        point = point - _sine_series(_UTM_INVERSE_COEFFICIENTS, point)
        lon = self.origin_lon + np.degrees(
            np.arctan2(np.sinh(point.imag), np.cos(point.real))
        )
        return lon - 360 * np.round(lon / 360), _from_isometric_latitude(
            np.arctanh(np.sin(point.real) / np.cosh(point.imag))
        )


class ConformalConic(NamedTuple):
    """Lambert conformal conic projection with two standard parallels north of the equator."""

    origin_lat: float
    origin_lon: float
    first_parallel: float
    second_parallel: float
    false_easting: float
    false_northing: float

    def from_lonlat(self, lon: np.ndarray, lat: np.ndarray) -> Points:
        cone_constant, scale, apex_northing = self._constants()
        radius = scale * np.exp(-cone_constant * _to_isometric_latitude(lat))
        theta = cone_constant * np.radians(lon - self.origin_lon)
        return self.false_easting + radius * np.sin(
            theta
        ), apex_northing - radius * np.cos(theta)

    def to_lonlat(self, x: np.ndarray, y: np.ndarray) -> Points:
        cone_constant, scale, apex_northing = self._constants()
        east = x - self.false_easting
        south = apex_northing - y
        lon = self.origin_lon + np.degrees(np.arctan2(east, south)) / cone_constant
        return lon, _from_isometric_latitude(
            -np.log(np.hypot(east, south) / scale) / cone_constant
        )

    def _constants(self) -> tuple[float, float, float]:
        parallels = np.array([self.first_parallel, self.second_parallel], float)
        radii = (
            RADIUS
            * np.cos(np.radians(parallels))
            / np.sqrt(1 - _E2 * np.sin(np.radians(parallels)) ** 2)
        )
        isometric_lat1, isometric_lat2 = _to_isometric_latitude(parallels)
        cone_constant = np.log(radii[0] / radii[1]) / (isometric_lat2 - isometric_lat1)
        scale = radii[0] / cone_constant * np.exp(cone_constant * isometric_lat1)
        return (
            cone_constant,
            scale,
            self.false_northing
            + scale * np.exp(-cone_constant * _to_isometric_latitude(self.origin_lat)),
        )


# EPSG codes: the UTM zones on WGS 84 (north, south) and on ETRS89, and the European and French conic grids.
GRID_PROJECTIONS = {
    **{32600 + zone: UtmZone(zone, 0.0) for zone in range(1, 61)},
    **{32700 + zone: UtmZone(zone, 10_000_000.0) for zone in range(1, 61)},
    **{25800 + zone: UtmZone(zone, 0.0) for zone in range(28, 38)},
    3034: ConformalConic(52, 10, 35, 65, 4_000_000, 2_800_000),
    2154: ConformalConic(46.5, 3, 49, 44, 700_000, 6_600_000),
}
_TO_LONLAT = {
    LONLAT: _identity,
    4258: _identity,
    MERCATOR: _from_mercator,
    EUROPE: _from_laea_europe,
}
_TO_LONLAT |= {
    epsg: projection.to_lonlat for epsg, projection in GRID_PROJECTIONS.items()
}
_FROM_LONLAT = {
    LONLAT: _identity,
    4258: _identity,
    MERCATOR: _to_mercator,
    EUROPE: _to_laea_europe,
}
_FROM_LONLAT |= {
    epsg: projection.from_lonlat for epsg, projection in GRID_PROJECTIONS.items()
}
SUPPORTED_EPSG_CODES = tuple(_TO_LONLAT)


def validate_epsg(epsg: int) -> int:
    if epsg not in SUPPORTED_EPSG_CODES:
        raise ValueError(f"unknown coordinate system EPSG:{epsg}")
    return epsg


def transform_points(
    x: np.ndarray, y: np.ndarray, source: np.ndarray, target: int
) -> Points:
    """Reproject points to the ``target`` CRS; ``source`` holds the EPSG code of each point."""
    x, y = np.array(x, float), np.array(y, float)
    pending = source != target
    while pending.any():
        epsg = validate_epsg(source[pending.argmax()])
        epsg_mask = source == epsg
        selection = slice(None) if epsg_mask.all() else epsg_mask
        x[selection], y[selection] = _FROM_LONLAT[target](
            *_TO_LONLAT[epsg](x[selection], y[selection])
        )
        pending &= ~epsg_mask
    return x, y
