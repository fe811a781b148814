"""The EPSG definitions of the supported coordinate reference systems (CRS), as WKT and as PROJJSON."""

from typing import NamedTuple

from plinth.kernels import crs


class _GeographicCRS(NamedTuple):
    name: str
    datum: str
    ellipsoid: str
    inverse_flattening: float


class _ProjectionMethod(NamedTuple):
    name: str
    wkt_name: str
    parameters: tuple[tuple[str, str, str], ...]


class _ProjectedCRS(NamedTuple):
    name: str
    base: int
    method: _ProjectionMethod
    values: tuple[float, ...]


# Names and parameters follow the EPSG registry. Each parameter is a (name, WKT name, unit) tuple.
_GEOGRAPHIC_CRS = {
    4171: _GeographicCRS(
        "RGF93 v1", "Reseau Geodesique Francais 1993 v1", "GRS 1980", 298.257222101
    ),
    4258: _GeographicCRS(
        "ETRS89",
        "European Terrestrial Reference System 1989",
        "GRS 1980",
        298.257222101,
    ),
    4326: _GeographicCRS(
        "WGS 84", "World Geodetic System 1984", "WGS 84", 298.257223563
    ),
}
_FALSE_ORIGIN_PARAMETERS = (
    ("False easting", "false_easting", "metre"),
    ("False northing", "false_northing", "metre"),
)
_CENTRED_PARAMETERS = (
    ("Latitude of natural origin", "latitude_of_center", "degree"),
    ("Longitude of natural origin", "longitude_of_center", "degree"),
    *_FALSE_ORIGIN_PARAMETERS,
)
_EQUAL_AREA = _ProjectionMethod(
    "Lambert Azimuthal Equal Area", "Lambert_Azimuthal_Equal_Area", _CENTRED_PARAMETERS
)
_PSEUDO_MERCATOR = _ProjectionMethod(
    "Popular Visualisation Pseudo Mercator",
    "Popular_Visualisation_Pseudo_Mercator",
    _CENTRED_PARAMETERS,
)
_TRANSVERSE_MERCATOR = _ProjectionMethod(
    "Transverse Mercator",
    "Transverse_Mercator",
    (
        ("Latitude of natural origin", "latitude_of_origin", "degree"),
        ("Longitude of natural origin", "central_meridian", "degree"),
        ("Scale factor at natural origin", "scale_factor", "unity"),
        *_FALSE_ORIGIN_PARAMETERS,
    ),
)
_CONIC = _ProjectionMethod(
    "Lambert Conic Conformal (2SP)",
    "Lambert_Conformal_Conic_2SP",
    (
        ("Latitude of false origin", "latitude_of_origin", "degree"),
        ("Longitude of false origin", "central_meridian", "degree"),
        ("Latitude of 1st standard parallel", "standard_parallel_1", "degree"),
        ("Latitude of 2nd standard parallel", "standard_parallel_2", "degree"),
        ("Easting at false origin", "false_easting", "metre"),
        ("Northing at false origin", "false_northing", "metre"),
    ),
)


def _utm_zone(epsg: int, zone: crs.UtmZone) -> _ProjectedCRS:
    base_epsg = 4258 if epsg < 32600 else 4326
    crs_name = f"{_GEOGRAPHIC_CRS[base_epsg].name} / UTM zone {zone.number}{'S' if zone.false_northing else 'N'}"
    values = (
        0,
        zone.origin_lon,
        crs.UTM_SCALE,
        crs.UTM_FALSE_EASTING,
        zone.false_northing,
    )
    return _ProjectedCRS(crs_name, base_epsg, _TRANSVERSE_MERCATOR, values)


_PROJECTED_CRS = {
    2154: _ProjectedCRS(
        "RGF93 v1 / Lambert-93", 4171, _CONIC, crs.GRID_PROJECTIONS[2154]
    ),
    3034: _ProjectedCRS(
        "ETRS89-extended / LCC Europe", 4258, _CONIC, crs.GRID_PROJECTIONS[3034]
    ),
    3035: _ProjectedCRS(
        "ETRS89-extended / LAEA Europe",
        4258,
        _EQUAL_AREA,
        (crs.ORIGIN_LAT, crs.ORIGIN_LON, crs.FALSE_EASTING, crs.FALSE_NORTHING),
    ),
    3857: _ProjectedCRS(
        "WGS 84 / Pseudo-Mercator", 4326, _PSEUDO_MERCATOR, (0, 0, 0, 0)
    ),
    **{
        epsg: _utm_zone(epsg, grid)
        for epsg, grid in crs.GRID_PROJECTIONS.items()
        if isinstance(grid, crs.UtmZone)
    },
}
_EAST_NORTH_AXES = (
    ("Easting", "X", "east", "metre"),
    ("Northing", "Y", "north", "metre"),
)
_AXES = {
    epsg: _EAST_NORTH_AXES[::-1] if epsg in (3034, 3035) else _EAST_NORTH_AXES
    for epsg in _PROJECTED_CRS
}
_GEOGRAPHIC_AXES = (
    ("Geodetic latitude", "Lat", "north", "degree"),
    ("Geodetic longitude", "Lon", "east", "degree"),
)


def name(epsg: int) -> str:
    crs_info = _GEOGRAPHIC_CRS.get(epsg) or _PROJECTED_CRS.get(epsg)
    return crs_info.name if crs_info else f"EPSG:{epsg}"


def wkt(epsg: int) -> str:
    authority = f'AUTHORITY["EPSG","{epsg}"]'
    if crs_info := _GEOGRAPHIC_CRS.get(epsg):
        datum = f'DATUM["{crs_info.datum}",SPHEROID["{crs_info.ellipsoid}",{crs.RADIUS},{crs_info.inverse_flattening}]]'
        return f'GEOGCS["{crs_info.name}",{datum},PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],{authority}]'
    if crs_info := _PROJECTED_CRS.get(epsg):
        parameters = (
            f'PARAMETER["{key}",{value}]'
            for (_, key, _), value in zip(crs_info.method.parameters, crs_info.values)
        )
        projection = f'PROJECTION["{crs_info.method.wkt_name}"],{",".join(parameters)}'
        return f'PROJCS["{crs_info.name}",{wkt(crs_info.base)},{projection},UNIT["metre",1],{authority}]'
    return "undefined"


def projjson(epsg: int) -> dict:
    """Return the full PROJJSON definition of a supported CRS, or only the name and ID of an unsupported one."""
    definition = {"name": name(epsg), "id": {"authority": "EPSG", "code": epsg}}
    axes = [
        dict(zip(("name", "abbreviation", "direction", "unit"), axis))
        for axis in _AXES.get(epsg, _GEOGRAPHIC_AXES)
    ]
    if crs_info := _GEOGRAPHIC_CRS.get(epsg):
        ellipsoid = {
            "name": crs_info.ellipsoid,
            "semi_major_axis": crs.RADIUS,
            "inverse_flattening": crs_info.inverse_flattening,
        }
        return definition | {
            "type": "GeographicCRS",
            "datum": {
                "type": "GeodeticReferenceFrame",
                "name": crs_info.datum,
                "ellipsoid": ellipsoid,
            },
            "coordinate_system": {"subtype": "ellipsoidal", "axis": axes},
        }
    if crs_info := _PROJECTED_CRS.get(epsg):
        parameters = [
            {"name": key, "value": value, "unit": unit}
            for (key, _, unit), value in zip(
                crs_info.method.parameters, crs_info.values
            )
        ]
        return definition | {
            "type": "ProjectedCRS",
            "base_crs": projjson(crs_info.base),
            "conversion": {
                "name": crs_info.name,
                "method": {"name": crs_info.method.name},
                "parameters": parameters,
            },
            "coordinate_system": {"subtype": "Cartesian", "axis": axes},
        }
    return definition
