"""Naive reference readers and writers for the file formats, sharing no code with the library."""

import gzip
import io
import json
import sqlite3
import struct
import zipfile
from types import SimpleNamespace

from tests import plain

ATTRIBUTE_COLUMN_TYPES = {
    "id": "TEXT",
    "id_source": "TEXT",
    "height": "REAL",
    "age": "MEDIUMINT",
    "type": "TEXT",
}


def geopackage(
    layers, epsg=3035, geometry_column="geom", columns=ATTRIBUTE_COLUMN_TYPES
):
    """Serialize ``{layer: [(fid, wkb, *attributes)]}`` to GeoPackage bytes."""
    conn = sqlite3.connect(":memory:")
    conn.executescript("""
        CREATE TABLE gpkg_spatial_ref_sys (srs_id, organization, organization_coordsys_id);
        CREATE TABLE gpkg_contents (table_name, data_type);
        CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id);
    """)
    conn.execute("INSERT INTO gpkg_spatial_ref_sys VALUES (?, 'EPSG', ?)", (epsg, epsg))
    header = b"GP\0\3" + struct.pack("<i4d", epsg, 0, 0, 0, 0)
    for name, rows in layers.items():
        column_defs = "".join(
            f", [{column}] {sql_type}" for column, sql_type in columns.items()
        )
        conn.execute(
            f"CREATE TABLE [{name}] (fid INTEGER PRIMARY KEY, {geometry_column} GEOMETRY{column_defs})"
        )
        conn.execute("INSERT INTO gpkg_contents VALUES (?, 'features')", (name,))
        conn.execute(
            "INSERT INTO gpkg_geometry_columns VALUES (?, ?, ?)",
            (name, geometry_column, epsg),
        )
        values = [
            (fid, None if data is None else header + data, *attributes)
            for fid, data, *attributes in rows
        ]
        conn.executemany(
            f"INSERT INTO [{name}] VALUES (?, ?{', ?' * len(columns)})", values
        )
    conn.commit()
    return conn.serialize()


def zipped(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def read_geopackage(file_name, content):
    """Return the member count, layers and features of a plain or zipped GeoPackage, or None if it is corrupt."""
    try:
        members = {"": content}
        if file_name.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = {
                member: archive.read(member)
                for member in archive.namelist()
                if member.endswith(".gpkg")
            }
        layers, features = [], []
        for member, data in sorted(members.items()):
            conn = sqlite3.connect(":memory:")
            conn.deserialize(data or b"?")
            if (
                conn.execute("PRAGMA integrity_check").fetchone() != ("ok",)
                or len(data) % 512
            ):
                return None
            layers_query = "SELECT table_name, column_name, srs_id FROM gpkg_geometry_columns ORDER BY 1"
            for layer, column, epsg in conn.execute(layers_query).fetchall():
                cursor = conn.execute(f"SELECT * FROM [{layer}] ORDER BY fid")
                names = [description[0] for description in cursor.description]
                layers.append(
                    SimpleNamespace(
                        column=column,
                        epsg=epsg,
                        names=[n for n in names if n not in ("fid", column)],
                    )
                )
                features += [
                    _parse_feature(dict(zip(names, row)), member, layer, column, epsg)
                    for row in cursor
                ]
        return SimpleNamespace(n_members=len(members), layers=layers, features=features)
    except (sqlite3.Error, zipfile.BadZipFile):
        return None


def _parse_feature(values, member, layer, geometry_column, epsg):
    blob = values.pop(geometry_column)
    wkb = blob and blob[8 + (0, 32, 48, 48, 64)[blob[3] >> 1 & 7] :]
    shape = plain.parse(wkb)
    lonlat = shape and (shape if epsg == 4326 else plain.moved(shape, plain.to_lonlat))
    values = {"floors": None, **values}
    return SimpleNamespace(
        **values,
        member=member,
        layer=layer,
        epsg=epsg,
        wkb=wkb,
        shape=shape,
        lonlat=lonlat,
    )


def read_flatgeobuf(content, flatbuffers, check_index=False):
    """Decode ``(CRS code, [(attributes, shape, is_multi)])`` with the FlatBuffers runtime. Return None if corrupt."""
    types = flatbuffers.number_types

    def read_table(pointer):
        return flatbuffers.table.Table(
            content, pointer + struct.unpack_from("<I", content, pointer)[0]
        )

    def read_scalar(table, slot, type_flags, default=0):
        return table.GetSlot(4 + 2 * slot, default, type_flags)

    def read_vector(table, slot, type_flags=types.Uint8Flags):
        return (
            table.GetVectorAsNumpy(type_flags, offset).tolist()
            if (offset := table.Offset(4 + 2 * slot))
            else []
        )

    def read_child(table, slot):
        return (
            read_table(table.Pos + offset)
            if (offset := table.Offset(4 + 2 * slot))
            else None
        )

    def read_children(table, slot):
        offset = table.Offset(4 + 2 * slot)
        return (
            [
                read_table(table.Vector(offset) + 4 * k)
                for k in range(table.VectorLen(offset))
            ]
            if offset
            else []
        )

    def read_polygon(table):
        xy = read_vector(table, 1, types.Float64Flags)
        ends = read_vector(table, 0, types.Uint32Flags) or [len(xy) // 2]
        return [
            list(zip(xy[2 * a : 2 * b : 2], xy[2 * a + 1 : 2 * b : 2]))
            for a, b in zip([0, *ends], ends)
        ]

    def read_properties(stream):
        while index_bytes := stream.read(2):
            name, column_type = columns[int.from_bytes(index_bytes, "little")]
            fmt = {2: "<?", 5: "<i", 7: "<q", 10: "<d"}.get(column_type, "<I")
            (value,) = struct.unpack(fmt, stream.read(struct.calcsize(fmt)))
            yield name, stream.read(value).decode() if column_type == 11 else value

    if not (content or b"").startswith(b"fgb\3"):
        return None
    try:
        header, offset, features = (
            read_table(12),
            12 + struct.unpack_from("<I", content, 8)[0],
            [],
        )
        columns = [
            (
                bytes(read_vector(column, 0)).decode(),
                read_scalar(column, 1, types.Uint8Flags),
            )
            for column in read_children(header, 7)
        ]
        n_features = read_scalar(header, 8, types.Uint64Flags)
        node_size = read_scalar(header, 9, types.Uint16Flags, 16)
        level_sizes = [n_features] if n_features and node_size else []
        while level_sizes and (len(level_sizes) == 1 or level_sizes[-1] > 1):
            level_sizes.append(-(-level_sizes[-1] // node_size))
        nodes = [
            struct.unpack_from("<4dQ", content, offset + 40 * i)
            for i in range(sum(level_sizes))
        ]
        offset, feature_offsets = offset + 40 * len(nodes), []
        for _ in range(n_features):
            feature_offsets.append(offset)
            geometry = read_child(feature := read_table(offset + 4), 0)
            geometry_type = geometry and read_scalar(geometry, 6, types.Uint8Flags)
            shape = list(
                map(
                    read_polygon,
                    (
                        read_children(geometry, 7)
                        if geometry_type == 6
                        else [geometry] * (geometry_type == 3)
                    ),
                )
            )
            features.append(
                (
                    dict(read_properties(io.BytesIO(bytes(read_vector(feature, 1))))),
                    plain.validate_shape(shape),
                    geometry_type == 6,
                )
            )
            offset += 4 + struct.unpack_from("<I", content, offset)[0]
        if nodes and check_index:
            leaves = [
                (*plain.box(shape), start - feature_offsets[0])
                for (_, shape, _), start in zip(features, feature_offsets)
            ]
            assert nodes == _build_packed_rtree(leaves, len(nodes), node_size)
        return (
            (read_scalar(read_child(header, 10), 1, types.Int32Flags), features)
            if offset == len(content)
            else None
        )
    except (struct.error, ValueError):
        return None


def _build_packed_rtree(level, end, node_size):
    """Return the packed R-tree nodes from the root down to ``level``, which ends at node index ``end``."""
    start = end - len(level)
    child_offsets = range(0, len(level), node_size)
    parents = [
        (
            *plain.extent(node[:4] for node in level[offset : offset + node_size]),
            start + offset,
        )
        for offset in child_offsets
    ]
    return (_build_packed_rtree(parents, start, node_size) if start else []) + level


def _read_varint(stream):
    value = shift = 0
    while (byte := stream.read(1)[0]) & 128:
        value = value | (byte & 127) << shift
        shift = shift + 7
    return value | byte << shift


def _decode_varints(data):
    stream, values = io.BytesIO(data), []
    while stream.tell() < len(data):
        values.append(_read_varint(stream))
    return values


def read_pmtiles(content):
    """Return a PMTiles archive's header values, metadata and ``{tile ID: (stored size, tile)}``, or None if corrupt."""
    if not (content or b"").startswith(b"PMTiles\3") or len(content) < 127:
        return None
    (
        root_offset,
        root_bytes,
        meta_offset,
        meta_bytes,
        leaf_offset,
        _,
        data_offset,
        data_bytes,
        n_tiles,
    ) = struct.unpack_from("<9Q", content, 8)
    if data_offset + data_bytes > len(content):
        return None
    assert root_offset + root_bytes <= 16384
    tiles = {}

    def read_section(start, length, compression):
        return (
            gzip.decompress(content[start : start + length])
            if compression == 2
            else content[start : start + length]
        )

    def walk_directory(start, length):
        n, *varints = _decode_varints(read_section(start, length, content[97]))
        tile_id = end = 0
        for id_delta, run_length, size, offset in zip(
            *(varints[k * n : (k + 1) * n] for k in range(4))
        ):
            tile_id = tile_id + id_delta
            offset = offset - 1 if offset else end
            end = offset + size
            if not run_length:
                walk_directory(leaf_offset + offset, size)
            for i in range(run_length):
                tiles[tile_id + i] = size, read_section(
                    data_offset + offset, size, content[98]
                )

    walk_directory(root_offset, root_bytes)
    assert list(tiles) == sorted(tiles) and len(tiles) == n_tiles
    bounds = tuple(value / 1e7 for value in struct.unpack_from("<4i", content, 102))
    metadata = json.loads(read_section(meta_offset, meta_bytes, content[97]))
    return SimpleNamespace(
        tiles=tiles, zooms=tuple(content[100:102]), bounds=bounds, metadata=metadata
    )


def _decode_message(data):
    stream, fields = io.BytesIO(data), []
    while stream.tell() < len(data):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        value = _read_varint(stream) if wire_type in (0, 2) else {1: 8, 5: 4}[wire_type]
        fields.append((field_number, stream.read(value) if wire_type else value))
    return fields


def _decode_zigzag(number):
    return -(number + 1) // 2 if number % 2 else number // 2


def _decode_value(data):
    ((value_type, value),) = _decode_message(data)
    if value_type in (2, 3):
        return struct.unpack("<f" if value_type == 2 else "<d", value)[0]
    return {
        1: bytes.decode,
        4: lambda n: n - 2**64 * (n >= 2**63),
        5: int,
        6: _decode_zigzag,
        7: bool,
    }[value_type](value)


def _decode_rings(data):
    varints = iter(_decode_varints(data))
    rings = []
    x = 0
    y = 0
    for command_integer in varints:
        count, command = divmod(command_integer, 8)
        rings += [[]] * (command == 1)
        for _ in range(count * (command != 7)):
            x = x + _decode_zigzag(next(varints))
            y = y + _decode_zigzag(next(varints))
            rings[-1].append((x, y))
        rings[-1] += rings[-1][:1] * (command == 7)
    return rings


def read_tile(data):
    """Decode a vector tile into ``{layer: [(properties, rings)]}``."""
    layers = {}
    for _, layer in _decode_message(data):
        fields = plain.group_by(_decode_message(layer), lambda field: field[0])
        keys, values = [key.decode() for _, key in fields[3]], [
            _decode_value(value) for _, value in fields[4]
        ]
        name, features = fields[1][0][1].decode(), []
        for _, feature in fields[2]:
            feature_fields = dict(_decode_message(feature))
            tags = _decode_varints(feature_fields.get(2, b""))
            features.append(
                (
                    {keys[k]: values[v] for k, v in zip(tags[::2], tags[1::2])},
                    _decode_rings(feature_fields[4]),
                )
            )
        assert (
            name not in layers and fields[15] == [(15, 2)] and fields[5] == [(5, 4096)]
        )
        layers[name] = features
    return layers
