"""Generate a small dataset of edge cases. All data, including the corrupted values, is synthetic.

The data is skewed: a third of the buildings share one footprint, and a third of the clicks fall inside it.
"""

import datetime
import json
import math
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq

from tests import plain, plain_files
from tests.plain import rectangle, wkb

NAN, INF = math.nan, math.inf
TOWNS = {
    "XME": (4150000, 2700000),
    "XAL": (4221500, 2700500),
    "XBR": (4300000, 2700000),
    "QÉ n/2": (4600000, 4200000),
}
HOTSPOT_LOCATION = (4150100, 2700100)
START_TIME = datetime.datetime(2026, 3, 1)
HEIGHTS = [None, NAN, INF, 0.0, -1.0, 999.0, 5.0, 6.0, 12.5, 25.0, 7.3, 33.3, 40.0]
AGES = [None, 0, 9999, 1900, 1945, 1955, 1987, 2025]
TYPES = (
    ["residential"] * 8
    + ["non-residential"] * 3
    + [None, "", " residential ", 'a;"b"\nc', "dépôt\r\n", "\r", "\\", '""']
)


def write(output_dir, samples_dir):
    """Write all tables. File tables build on those in ``samples_dir``, which were written by other tools."""
    rng = random.Random(7)
    buildings = _make_buildings(rng)
    generated_rows = {
        "buildings": buildings,
        "boundaries": _make_boundaries(),
        "query_windows": _windows(rng),
        "map_events": _make_events(
            rng, pq.read_table(samples_dir / "tile_archives.parquet").to_pylist()
        ),
        "building_edits": _make_edits(rng, buildings),
        "boundary_files": _make_boundary_files(),
    }
    for name in [
        *generated_rows,
        "catalogue",
        "gpkg_files",
        "converted_files",
        "tile_archives",
        "stored_files",
    ]:
        sample = pq.read_table(samples_dir / f"{name}.parquet")
        rows = [tuple(row.values()) for row in sample.to_pylist()]
        rows = generated_rows.get(name) or rows + _make_extra_rows(
            name, rows, buildings
        )
        pq.write_table(
            pa.table(list(zip(*rows)), schema=sample.schema),
            output_dir / f"{name}.parquet",
            row_group_size=100,
        )


def _make_footprints():
    x, y = TOWNS["XME"]

    def make_ring(*corners):
        return [(x + dx, y + dy) for dx, dy in (*corners, corners[0])]

    def make_rect(xmin, ymin, xmax, ymax):
        return rectangle(x + xmin, y + ymin, x + xmax, y + ymax)

    circle = make_ring(
        *(
            (
                900 + round(4000 * math.cos(k / 16)) / 64,
                round(4000 * math.sin(k / 16)) / 64,
            )
            for k in range(100)
        )
    )
    return [
        wkb([make_rect(-400, 0, -100, 300), make_rect(-380, 20, -120, 280)]),
        wkb([make_rect(-260, 140, -240, 160)]),
        wkb([make_rect(-380, 100, -370, 110)[::-1]], order=">"),
        wkb([make_rect(0, -60, 10, -50)], [make_rect(30, -60, 40, -50)], order=">"),
        wkb([make_rect(-40, -40, -20, -20)], multi=True),
        wkb([make_ring((-60, -60), (-10, -60), (-60, -10))]),
        wkb([make_ring((500, 0), (520, 20), (520, 0), (500, 20))]),
        wkb([make_ring((500, 1), (520, 21), (520, 1), (500, 21))]),
        wkb([make_ring((550, 0), (560, 5), (570, 10))]),
        wkb([make_ring((550, 0), (560, 5), (570, 10))]),
        wkb([make_ring((600, 0), (600, 0), (610, 0), (610, 10), (610, 10), (600, 10))]),
        wkb(
            [
                make_ring(
                    (0, 500),
                    (450, 500),
                    (450, 950),
                    (440, 950),
                    (440, 510),
                    (10, 510),
                    (10, 950),
                    (0, 950),
                )
            ]
        ),
        wkb([make_rect(0, 1200, 900, 1200.125)]),
        wkb([make_rect(700, 0, 700.015625, 0.015625)]),
        wkb([circle]),
        *(
            wkb(
                [
                    make_rect(
                        10 * k, -200 - 10 * (k % 2), 10 * k + 10, -190 - 10 * (k % 2)
                    )
                ]
            )
            for k in range(60)
        ),
        *(
            wkb([make_rect(-1000 - 190 * k, 190 * k, -992 - 190 * k, 190 * k + 8)])
            for k in range(40)
        ),
        *(
            wkb([make_rect(2000 + k / 8, k % 5 / 4, 2012 + k / 8, 9 + k % 5 / 4)])
            for k in (*range(12), *range(107, 115))
        ),
        None,
        b"",
        wkb([]),
        wkb(multi=True),
        wkb([make_rect(0, 0, 5, 5)], []),
        wkb([make_rect(0, 0, 5, 5)])[:-3],
        wkb([make_rect(0, 0, 5, 5)[:-1]]),
        wkb([make_ring((0, 0), (5, 5))]),
        wkb([make_ring((0, 0), (NAN, 0), (5, 5))]),
        struct.pack("<BIdd", 1, 1, x, y),
        struct.pack("<BIII", 1, 3, 2**32 - 1, 2**32 - 1),
    ]


def _make_house_footprint(rng, country):
    x, y = (round(centre + rng.gauss(0, 90)) for centre in TOWNS[country])
    a = rng.randint(2, 16)
    b = rng.randint(0, 6)
    depth = rng.choice([0.5, 1, 1.5])
    return wkb(
        [
            [
                (x, y),
                (x + a, y + b),
                (x + a - b * depth, y + b + a * depth),
                (x - b * depth, y + a * depth),
                (x, y),
            ]
        ]
    )


def _make_attributes(rng, country, index):
    source = f"v0_1-{country}{rng.choice(['', '', '', '-OTHER-LICENSE', '-other-license'])}.gpkg.zip"
    building_id = rng.choice([f"{country}-{index}"] * 6 + [None, "twin", ""])
    id_source = (
        rng.randbytes(5000).hex()
        if index == 140
        else rng.choice([f"reg-{rng.getrandbits(64)}", None])
    )
    return (
        country,
        source,
        building_id,
        id_source,
        rng.choice(HEIGHTS),
        rng.choice(AGES),
        rng.choice(TYPES),
    )


def _make_buildings(rng):
    shapes = [("XME", shape) for shape in _make_footprints()]
    shapes += [
        (country, _make_house_footprint(rng, country))
        for country in [*TOWNS, "XME"]
        for _ in range(30)
    ]
    shapes += [
        (
            "XME" if k else "XAL",
            wkb(
                [
                    rectangle(
                        *HOTSPOT_LOCATION,
                        HOTSPOT_LOCATION[0] + 12,
                        HOTSPOT_LOCATION[1] + 9,
                    )
                ]
            ),
        )
        for k in range(140)
    ]
    shapes += [
        ("QNO", None),
        ("QON", wkb([rectangle(3000000, 2000000, 3000010, 2000010)])),
    ]
    fids = rng.sample(range(-20, 900), len(shapes))
    return [
        (fid, *_make_attributes(rng, country, i), shape)
        for i, (fid, (country, shape)) in enumerate(zip(fids, shapes))
    ]


def _make_admin_units():
    """Return (country, level, name, shape) tuples. The XME and XAL towns span borders, and XME has an enclave."""
    (lon, lat), (border_lon, _) = (
        plain.to_lonlat(*TOWNS[country]) for country in ("XME", "XAL")
    )
    zigzag = [(lon + 0.0007 * (-1) ** k, lat + 0.0005 * k) for k in range(-40, 40)]
    west = [(7.0, 47.0), (lon, 47.0), *zigzag, (lon, 48.0), (7.0, 48.0), (7.0, 47.0)]
    east = [
        (border_lon, 47.0),
        (border_lon, 48.0),
        (lon, 48.0),
        *zigzag[::-1],
        (lon, 47.0),
        (border_lon, 47.0),
    ]
    enclave = rectangle(lon + 0.001, lat - 0.003, lon + 0.004, lat - 0.001)
    return [
        ("XME", "ADM0", "Mérida", [[rectangle(7.0, 47.0, border_lon, 48.0), enclave]]),
        ("XME", "ADM1", "  Mérida West ", [[west]]),
        ("XME", "ADM1", "Me\u0301rida", [[west]]),
        ("XOR", "ADM1", "MÉRIDA EAST", [[east]]),
        *(
            (
                "XME",
                "ADM2",
                f"Mérida {k}",
                [[rectangle(7.5 + k / 8, 47.25, 7.625 + k / 8, 47.5)]],
            )
            for k in range(6)
        ),
        (
            "XAL",
            "ADM0",
            "Al%_" + "a" * 60,
            [[rectangle(border_lon, 47.0, 9.5, 48.0)], [enclave]],
        ),
        (
            "XAL",
            "ADM1",
            None,
            [[rectangle(border_lon + 0.0003, lat, border_lon + 0.02, lat + 0.02)]],
        ),
        (
            "XAL",
            "ADM1",
            "Islet",
            [
                [
                    rectangle(
                        *plain.to_lonlat(4150899, 2699999),
                        *plain.to_lonlat(4150901, 2700001),
                    )
                ]
            ],
        ),
        ("XAL", "ADM2", "", [[rectangle(border_lon, 47.0, 9.5, 48.0)]]),
        ("XOR", "ADM0", "Mérida nowhere", [[]]),
        ("XOR", "ADM2", "Nowhere", None),
    ]


def _make_boundaries():
    return [
        (
            100 - i,
            country,
            level,
            name,
            name and f"{country}-{i}",
            shape and wkb(*shape),
        )
        for i, (country, level, name, shape) in enumerate(_make_admin_units())
    ]


def _make_boundary_files():
    def make_feature(name, shape):
        geometry = shape and {"type": "MultiPolygon", "coordinates": shape}
        if shape and len(shape) == 1:
            geometry = {"coordinates": shape[0], "type": "Polygon"}
        return {
            "type": "Feature",
            "properties": name and {"shapeName": name, "x": 1, "a.b": None} or None,
            "geometry": geometry,
        }

    invalid_features = [
        make_feature("3-D", [[[(0, 0, 0), (1, 0, 0), (1, 1, 0), (0, 0, 0)]]]),
        make_feature("open", [[rectangle(0, 0, 1, 1)[:-1]]]),
    ]
    invalid_features.append(
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [1, 2]}}
    )
    groups = plain.group_by(_make_admin_units(), lambda unit: f"{unit[0]}-{unit[1]}")
    collections = {
        name: [make_feature(*unit[2:]) for unit in units]
        for name, units in groups.items()
    }
    collections |= {"XFA-ADM1": invalid_features, "XFA-ADM2": []}
    documents = {
        name: json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
        for name, features in collections.items()
    }
    valid_json = documents["XME-ADM0"]
    malformed = [
        None,
        "",
        valid_json[:-1],
        valid_json[:-40],
        valid_json + "}",
        '{"error": "no such level"}',
        "[]",
    ]
    documents |= {f"Q{i}-ADM0": text for i, text in enumerate(malformed)}
    return [(f"{name}.geojson", text) for name, text in documents.items()]


def _windows(rng):
    x, y = TOWNS["XME"]
    boxes = [(x - 370 + k, y + 30, x - 300, y + 90) for k in (-10, 0, 0)]
    boxes += [
        (x + 12, y - 58, x + 28, y - 52),
        (x + 40, y - 50, x + 40, y - 50),
        (*HOTSPOT_LOCATION, *HOTSPOT_LOCATION),
    ]
    boxes += [(0, 0, 9e6, 9e6), (-1e300, -1e300, 1e300, 1e300), (0, 0, 1, 1)]
    boxes += [(x + 5, y, x, y + 5), (None, y, x, y), (x, NAN, x, y), (x, y, INF, y)]
    for size in (2, 50, 500, 5000) * 6:
        left, bottom = (
            centre + rng.uniform(-size - 100, 100)
            for centre in rng.choice(list(TOWNS.values()))
        )
        boxes.append((left, bottom, left + size, bottom + size))
    return [
        (window_id, rng.choice([None, 2, 500]), *bounds)
        for window_id, bounds in enumerate(boxes)
    ]


def _make_events(rng, archives):
    x, y = TOWNS["XME"]
    projected_points = [(HOTSPOT_LOCATION[0] + 3, HOTSPOT_LOCATION[1] + 3)] * 40 + [
        (x - 300, y + 60),
        (x - 390, y + 10),
        (x + 20, y - 55),
        (x + 503, y + 10),
    ]
    projected_points += [
        tuple(centre + rng.gauss(0, 90) for centre in TOWNS[country])
        for country in TOWNS
        for _ in range(18)
    ]
    lonlats = [plain.to_lonlat(*point) for point in projected_points] + [
        (7.0, 47.5),
        (7.625, 47.5),
        (0, 0),
        (181, 0),
        (NAN, 5),
        (None, 5),
    ]
    events = [("click", *lonlat, 12.0, *[None] * 6) for lonlat in lonlats] + [
        ("CLICK", *lonlats[0], 12.0, *[None] * 6)
    ]
    west, south, east, north = plain_files.read_pmtiles(archives[0]["content"]).bounds
    for zoom in (-3.0, 0.0, 12.9, 14.0, 17.0, 17.2, 1e30, NAN, None):
        for bounds in (
            (west, south, east, north),
            (-200, -90, 200, 90),
            (east, south, west, north),
            (west, south, 180, INF),
        ):
            events.append(
                (
                    "view",
                    *rng.choice([*lonlats[:50], (180, -85)]),
                    zoom,
                    *bounds,
                    "Height",
                    None,
                )
            )
    queries = [
        "mérida",
        " MÉRIDA w ",
        "merida",
        "m",
        "",
        "  ",
        None,
        "al%",
        "a_",
        "al%_" + "a" * 40,
        "al%_" + "a" * 40 + "b",
    ]
    events += [("search", *[None] * 8, query) for query in queries]
    rows = []
    for event_id, event in enumerate(events):
        event_time = START_TIME + datetime.timedelta(minutes=rng.randint(0, 150))
        received_at = event_time + datetime.timedelta(
            seconds=rng.choice([1, 600, 600.000001, 200_000])
        )
        rows.append(
            (
                event_id,
                rng.choice([None, 1, 1, 2, 3]),
                event_time if event_id % 11 else None,
                received_at,
                *event,
            )
        )
    return rows + rows[::7]


def _make_edits(rng, buildings):
    fids = [row[0] for row in rng.sample(buildings, 12)] + [
        buildings[-1][0],
        5000,
        5001,
    ]
    rows = []
    for edit_id in rng.sample(range(60), 60):
        country = rng.choice([*TOWNS, "NEW"])
        operation = rng.choice(["upsert"] * 5 + ["delete"] * 3 + ["DELETE", None])
        edit_time = rng.choice(
            [None, *(START_TIME + datetime.timedelta(days=day) for day in range(4))]
        )
        shape = rng.choice(
            [_make_house_footprint(rng, "XME"), _make_house_footprint(rng, "XBR"), None]
        )
        received_at = START_TIME + datetime.timedelta(hours=rng.randint(0, 300))
        rows.append(
            (
                edit_id,
                rng.choice(fids),
                operation,
                edit_time,
                received_at,
                *_make_attributes(rng, country, edit_id),
                shape,
            )
        )
    latest_edit_time = START_TIME + datetime.timedelta(days=9)
    return (
        rows
        + rows[::5]
        + [
            (
                99,
                buildings[-1][0],
                "delete",
                latest_edit_time,
                START_TIME,
                "XME",
                *[None] * 7,
            )
        ]
    )


def _make_extra_rows(table_name, rows, buildings):
    base_url = "https://files.example/made-up"
    if table_name == "catalogue":
        entries = [
            json.dumps(
                {
                    "gpkg": {
                        "name": f"v0_1-{code}.gpkg",
                        "download_link": base_url + code,
                    }
                }
            )
            for code in TOWNS
        ]
        entries += [
            '{"gpkg": {"name": -5}}',
            '{"gpkg": {"name": "v-A"}} x',
            "{'gpkg': {'name': 'v-B'}}",
            "[]",
            '{"gpkg": 3}',
        ]
        return list(enumerate([*entries, '{"gpkg": {"name": "v-.gpkg"}}'], 1000))
    if table_name == "gpkg_files":
        features = [(row[0], row[-1], *row[3:-1]) for row in buildings]
        full_gpkg = plain_files.geopackage({"all": features})
        half_gpkg = plain_files.geopackage({"all": features[::2]})
        lonlat_features = [
            (
                1,
                wkb([rectangle(9.0, 47.5, 9.0002, 47.5001)]),
                "a",
                None,
                3.5,
                None,
                "",
                2,
                "x",
            )
        ]
        extra_columns = plain_files.ATTRIBUTE_COLUMN_TYPES | {
            "floors": "MEDIUMINT",
            "roof.kind": "TEXT(9)",
        }
        files = [
            ("XME", "gpkg", full_gpkg),
            ("XME", "gpkg", full_gpkg[:-100]),
            ("XME", "gpkg", full_gpkg[:-8192] + bytes(8192)),
            ("XME", "gpkg", None),
            ("XME", "gpkg.zip", full_gpkg),
            (
                "XME",
                "gpkg.zip",
                plain_files.zipped({"a.gpkg": full_gpkg, "b.gpkg": b"<html>"}),
            ),
            (
                "XAL",
                "gpkg",
                plain_files.geopackage(
                    {'a "b"': lonlat_features, "B": []}, 4326, "geometry", extra_columns
                ),
            ),
            ("XAL", "gpkg", plain_files.geopackage({"empty": []})),
            (
                "XBR",
                "gpkg",
                plain_files.geopackage({"unusable": [(1, None, *[None] * 5)]}),
            ),
            (
                "QÉ n/2",
                "gpkg.zip",
                plain_files.zipped(
                    {"b.gpkg": full_gpkg, "x.txt": b"", "a/c.gpkg": half_gpkg}
                ),
            ),
        ]
        return [
            (9000 + i, f"v0_1-{code}.{suffix}", base_url + code, START_TIME, data)
            for i, (code, suffix, data) in enumerate(files)
        ]
    if table_name == "stored_files":
        files = [
            ("a.gpkg", 0, True),
            ("a.gpkg.zip", None, True),
            ("a.fgb", 5, None),
            ("..a.fgb", 5, True),
            ("a-é²\n.x", 1, False),
        ]
        return [(10**9 + i, 77, *file, START_TIME) for i, file in enumerate(files)]
    content_variants = [
        (*row[1:-1], content)
        for row in rows[:3]
        if row[-1]
        for content in (row[-1], row[-1][:-1], b"", None, b"<html>" * 30)
    ]
    return [(9000 + i, *row) for i, row in enumerate(content_variants)]
