"""Read and write GeoPackages, plain or zipped. Inputs may have any number of archive members and feature layers."""

import datetime
import posixpath
import sqlite3
import struct
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plinth import storage
from plinth.functions.batch import (
    Batches,
    compute_extent,
    numbers,
    to_typed_array,
    merge_extents,
)
from plinth.functions.geometry import to_bbox_array
from plinth.functions.names import parse_template_keys
from plinth.kernels.binary import join
from plinth.kernels.crs import LONLAT
from plinth.kernels.wkb import from_wkb
from plinth.operators.features import BBOX_SCHEMA, Bounds, attribute_names, row_epsg
from plinth.session import database_folder, task_count
from plinth.sources import crs_definitions
from plinth.sources.assembly import Block, Piece, write_files
from plinth.sources.decoding import (
    CorruptFileError,
    Decoded,
    FileFormat,
    Source,
    attribute_columns,
    decode,
    parsing,
)
from plinth.sources.zip_archive import deflated, zip_layout

SUFFIXES = (".gpkg", ".gpkg.zip")

# From the GeoPackage standard: file signature, application id and version, column types, envelope
# sizes by flag, and the metadata tables that register a layer.
_SIGNATURE = b"SQLite format 3\0"
_APPLICATION_ID = 0x47504B47
_VERSION = 10300
_ARROW_TYPES = {
    "BOOLEAN": pa.bool_(),
    "TINYINT": pa.int8(),
    "SMALLINT": pa.int16(),
    "MEDIUMINT": pa.int32(),
    "INT": pa.int64(),
    "INTEGER": pa.int64(),
    "FLOAT": pa.float64(),
    "DOUBLE": pa.float64(),
    "REAL": pa.float64(),
    "TEXT": pa.string(),
    "BLOB": pa.binary(),
}
_ENVELOPE_BYTES = (0, 32, 48, 48, 64)
_METADATA_TABLES_SQL = """
CREATE TABLE gpkg_spatial_ref_sys (
    srs_name TEXT NOT NULL, srs_id INTEGER PRIMARY KEY, organization TEXT NOT NULL,
    organization_coordsys_id INTEGER NOT NULL, definition TEXT NOT NULL, description TEXT);
CREATE TABLE gpkg_contents (
    table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL, identifier TEXT UNIQUE,
    description TEXT DEFAULT '', last_change DATETIME NOT NULL DEFAULT (strftime('%Y-%m-%dT%H:%M:%fZ','now')),
    min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE, srs_id INTEGER REFERENCES gpkg_spatial_ref_sys);
CREATE TABLE gpkg_geometry_columns (
    table_name TEXT NOT NULL UNIQUE REFERENCES gpkg_contents, column_name TEXT NOT NULL,
    geometry_type_name TEXT NOT NULL, srs_id INTEGER NOT NULL REFERENCES gpkg_spatial_ref_sys,
    z TINYINT NOT NULL, m TINYINT NOT NULL, PRIMARY KEY (table_name, column_name));
CREATE TABLE gpkg_extensions (
    table_name TEXT, column_name TEXT, extension_name TEXT NOT NULL, definition TEXT NOT NULL, scope TEXT NOT NULL,
    CONSTRAINT ge_tce UNIQUE (table_name, column_name, extension_name));
INSERT INTO gpkg_spatial_ref_sys VALUES
    ('Undefined Cartesian SRS', -1, 'NONE', -1, 'undefined', NULL),
    ('Undefined geographic SRS', 0, 'NONE', 0, 'undefined', NULL);
"""
_SQL_TYPES = {dtype: name for name, dtype in _ARROW_TYPES.items()} | {
    pa.float32(): "FLOAT"
}
_FEATURE_LAYERS_SQL = """
SELECT c.table_name, g.column_name, CASE upper(s.organization) WHEN 'EPSG' THEN s.organization_coordsys_id END
FROM gpkg_contents c JOIN gpkg_geometry_columns g USING (table_name)
LEFT JOIN gpkg_spatial_ref_sys s ON s.srs_id = g.srs_id
WHERE c.data_type = 'features' ORDER BY 1
"""
# The standard's R-tree spatial index extension: its registration, and the triggers that keep the index in sync.
_INDEX_EXTENSION = (
    "gpkg_rtree_index",
    "http://www.geopackage.org/spec120/#extension_rtree",
    "write-only",
)
_HAS_GEOMETRY_SQL = "(NEW.geom NOT NULL AND NOT ST_IsEmpty(NEW.geom))"
_UPSERT_BOX_SQL = (
    "INSERT OR REPLACE INTO {index} "
    "VALUES (NEW.fid, ST_MinX(NEW.geom), ST_MaxX(NEW.geom), ST_MinY(NEW.geom), ST_MaxY(NEW.geom));"
)
_DELETE_BOX_SQL = "DELETE FROM {index} WHERE id = OLD.fid;"
_DELETE_BOXES_SQL = "DELETE FROM {index} WHERE id IN (OLD.fid, NEW.fid);"
_INDEX_TRIGGERS = {
    "insert": ("INSERT", _HAS_GEOMETRY_SQL, _UPSERT_BOX_SQL),
    "update1": (
        "UPDATE OF geom",
        f"OLD.fid = NEW.fid AND {_HAS_GEOMETRY_SQL}",
        _UPSERT_BOX_SQL,
    ),
    "update2": (
        "UPDATE OF geom",
        f"OLD.fid = NEW.fid AND NOT {_HAS_GEOMETRY_SQL}",
        _DELETE_BOX_SQL,
    ),
    "update3": (
        "UPDATE",
        f"OLD.fid != NEW.fid AND {_HAS_GEOMETRY_SQL}",
        _DELETE_BOX_SQL + _UPSERT_BOX_SQL,
    ),
    "update4": (
        "UPDATE",
        f"OLD.fid != NEW.fid AND NOT {_HAS_GEOMETRY_SQL}",
        _DELETE_BOXES_SQL,
    ),
    "delete": ("DELETE", "OLD.geom NOT NULL", _DELETE_BOX_SQL),
}
_FETCH_ROWS = 20_000
_TYPICAL_ROW_BYTES = 256
_BLOCK_BYTES = 8 << 20
_FULL_ROWID_RANGE = (-(2**63), 2**63 - 1)


def read_geopackage(
    files: DataFrame,
    attributes: str | None = None,
    systems: Sequence[int] | None = None,
    own_types: bool = False,
    boxes: bool = False,
) -> Decoded:
    """Read each feature's ``member``, ``layer``, primary key ``fid``, ``epsg``, attributes and unmodified ``geometry``.

    With ``boxes``, a ``bbox`` column is computed and materialized in the same pass.
    """
    bbox_format = GEOPACKAGE._replace(
        open=partial(_GeoPackageReader, boxes=True),
        columns=f"{GEOPACKAGE.columns}, {BBOX_SCHEMA}",
    )
    return decode(
        files, bbox_format if boxes else GEOPACKAGE, attributes, systems, own_types
    )


def write_geopackage(
    features: DataFrame, root: str, template: str, index: bool = True
) -> DataFrame:
    """Write a single-layer GeoPackage keyed by ``fid`` for each output path of a ``.gpkg`` or ``.zip`` template.

    ``features`` must have a ``bbox`` column. SQLite allows only one writer, so one task streams each output's
    rows into a database on mounted storage (see ``session.database_folder``), or in memory if none is available.
    """
    spark = features.sparkSession
    keys = parse_template_keys(template)
    zipped = template.endswith(".zip")
    rows = features.withColumn("_epsg", row_epsg(features))
    rows = (
        rows.repartition(task_count(spark, uneven=True), *keys)
        if keys
        else rows.repartition(1)
    )
    encode = partial(
        _encode_file_blocks,
        attributes=attribute_names(features, "fid", "_placeholder", *keys),
        changed=datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%S.000Z"),
        index=index,
        zipped=zipped,
        scratch=database_folder(spark),
    )
    return write_files(
        rows.sortWithinPartitions(*keys, "fid"),
        root,
        template,
        encode,
        zip_layout if zipped else _passthrough_layout,
    )


class _Layer(NamedTuple):
    member: str
    name: str
    geometry: str
    epsg: int | None
    columns: list[tuple[str, str]]


class _GeoPackageReader:
    def __init__(self, source: Source, boxes: bool = False):
        self.source, self.boxes = source, boxes
        self.open_member, self.database = None, None
        with parsing("zip"):
            self.archive = (
                zipfile.ZipFile(source.open()) if source.name.endswith(".zip") else None
            )
        self.unpacked: dict[str, str] = {}

    def __del__(self):
        self._disconnect()

    def facts(self) -> dict:
        epsg_codes = {layer.epsg for layer in self.layers}
        return {
            "epsg": epsg_codes.pop() if len(epsg_codes) == 1 else None,
            "n_members": len(self.members),
            "n_layers": len(self.layers),
            "unpacked_bytes": sum(map(self._size, self.members)),
            "geometry_columns": sorted({layer.geometry for layer in self.layers}),
            "is_empty": not any(
                self._query(layer, "SELECT 1 FROM {} LIMIT 1").fetchone()
                for layer in self.layers
            ),
        }

    def attributes(self) -> list[tuple[str, pa.DataType]]:
        return [
            (name, _arrow_type(sql_type))
            for layer in self.layers
            for name, sql_type in layer.columns
        ]

    def parts(self) -> Iterator[list]:
        """Yield one rowid range per layer, or several if the layer is in a large file accessible to all tasks."""
        rows_per_part = max(self.source.part_bytes // _TYPICAL_ROW_BYTES, 1)
        boundary_query = f"SELECT rowid FROM {{}} WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET {rows_per_part}"
        for layer in self.layers:
            path, (start, end) = self.unpacked.get(layer.member), _FULL_ROWID_RANGE
            while path and (
                next_start := self._query(layer, boundary_query, start).fetchone()
            ):
                yield [layer, path, start, next_start[0] - 1]
                start = next_start[0]
            yield [layer, path, start, end]

    def read(self, part: list) -> Iterator[pa.Table]:
        layer, path, *rowid_range = _Layer(*part[0]), *part[1:]
        if path:
            self.unpacked[layer.member] = path
        return self._features(layer, "BETWEEN ? AND ?", rowid_range)

    def extent(self) -> Bounds | None:
        query = "SELECT min_x, min_y, max_x, max_y FROM gpkg_contents WHERE table_name = ? AND min_x NOT NULL"
        return self._query(self._only_layer, query, self._only_layer.name).fetchone()

    def search(self, window: Bounds) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        layer = self._only_layer
        rtree_table = _quote_identifier(f"rtree_{layer.name}_{layer.geometry}")
        intersects = "maxx >= ? AND maxy >= ? AND minx <= ? AND miny <= ?"
        query = (
            f"SELECT id, minx, miny, maxx, maxy FROM {rtree_table} WHERE {intersects}"
        )
        cursor = self._connect(layer.member).execute(query, window)
        while rows := cursor.fetchmany(_FETCH_ROWS):
            fids, *bounds = zip(*rows)
            yield np.array(fids, np.int64), np.array(bounds, np.float64)

    def fetch(self, keys: np.ndarray) -> pa.Table:
        rowid_filter = "IN (SELECT value FROM json_each(?)) ORDER BY rowid"
        return pa.concat_tables(
            self._features(self._only_layer, rowid_filter, [str(keys.tolist())])
        )

    @property
    def _only_layer(self) -> _Layer:
        if len(self.layers) != 1:
            raise CorruptFileError("only a GeoPackage of one layer can be searched")
        return self.layers[0]

    def _features(
        self, layer: _Layer, rowid_filter: str, parameters: Sequence
    ) -> Iterator[pa.Table]:
        select_list = ", ".join(
            map(
                _quote_identifier,
                [layer.geometry, *(name for name, _ in layer.columns)],
            )
        )
        query = f"SELECT rowid, {select_list} FROM {_quote_identifier(layer.name)} WHERE rowid {rowid_filter}"
        cursor = self._connect(layer.member).execute(query, parameters)
        while rows := cursor.fetchmany(_FETCH_ROWS):
            fids, blobs, *columns = zip(*rows)
            constants = {
                "member": layer.member,
                "layer": layer.name,
                "epsg": layer.epsg,
            }
            attributes = (
                (name, to_typed_array(values, _arrow_type(sql_type)))
                for (name, sql_type), values in zip(layer.columns, columns)
            )
            geometry = pa.array(map(_strip_geometry_header, blobs), pa.binary())
            yield pa.table(
                {
                    **{
                        name: pa.repeat(value, len(rows))
                        for name, value in constants.items()
                    },
                    "fid": pa.array(fids, pa.int64()),
                    "geometry": geometry,
                    **(
                        {"bbox": to_bbox_array(from_wkb(geometry))}
                        if self.boxes
                        else {}
                    ),
                    **attribute_columns(attributes),
                }
            )

    @cached_property
    def members(self) -> list[str]:
        return (
            sorted({name for name in self.archive.namelist() if name.endswith(".gpkg")})
            if self.archive
            else [""]
        )

    @cached_property
    def layers(self) -> list[_Layer]:
        layers = []
        for member in self.members:
            database = self._connect(member)
            if not database.execute(
                "SELECT 1 FROM gpkg_contents WHERE data_type = 'features'"
            ).fetchone():
                continue
            for name, geometry_column, epsg in database.execute(
                _FEATURE_LAYERS_SQL
            ).fetchall():
                columns_query = "SELECT name, type FROM pragma_table_info(?) WHERE pk = 0 AND lower(name) != lower(?)"
                columns = database.execute(
                    columns_query, (name, geometry_column)
                ).fetchall()
                layers.append(_Layer(member, name, geometry_column, epsg, columns))
        return layers

    def _size(self, member: str) -> int:
        return (
            self.archive.getinfo(member).file_size
            if self.archive
            else self.source.open().size()
        )

    def _query(self, layer: _Layer, sql: str, *parameters: object) -> sqlite3.Cursor:
        return self._connect(layer.member).execute(
            sql.format(_quote_identifier(layer.name)), parameters
        )

    def _disconnect(self) -> None:
        """Close the connection, whose reference cycle would otherwise retain the database until a full GC."""
        if self.database is not None:
            self.database.close()
        self.open_member, self.database = None, None

    def _connect(self, member: str) -> sqlite3.Connection:
        """Connect to a member, loading a small one into memory and opening a large one from mounted storage."""
        if member == self.open_member:
            return self.database
        self._disconnect()
        source, size = self.source, self._size(member)
        open_stream = (
            partial(self.archive.open, member) if self.archive else source.open
        )
        if member not in self.unpacked:
            if self.archive and self.archive.getinfo(member).flag_bits & 1:
                raise CorruptFileError("the zip is encrypted")
            with parsing("zip member"):
                _check_header(open_stream().read(100), size)
            if (
                size > source.part_bytes
                and not self.archive
                and source.path
                and storage.is_mounted(source.path)
            ):
                self.unpacked[member] = source.path
            elif size > source.part_bytes and storage.is_mounted(source.scratch):
                self.unpacked[member] = source.share(open_stream(), member)
        if member in self.unpacked:
            path = storage.local_path(self.unpacked[member])
            self.database = sqlite3.connect(f"file:{quote(path)}?immutable=1", uri=True)
        else:
            content = bytearray(open_stream().read())
            content[18:20] = b"\1\1"  # In-memory databases do not support WAL mode.
            self.database = sqlite3.connect(":memory:")
            self.database.deserialize(content)
        self.open_member = member
        return self.database


def _check_header(header: bytes, size: int) -> None:
    if not header.startswith(_SIGNATURE) or len(header) < 100:
        raise CorruptFileError("not a GeoPackage")
    page_bytes, n_pages = struct.unpack_from(">H10xI", header, 16)
    page_bytes = 65536 if page_bytes == 1 else page_bytes
    if not page_bytes or size % page_bytes or size < page_bytes * n_pages:
        raise CorruptFileError("the GeoPackage is cut short")


def _strip_geometry_header(blob: object) -> bytes | None:
    if not isinstance(blob, bytes):
        return None
    has_header = (
        blob[:2] == b"GP"
        and len(blob) > 3
        and (envelope_code := blob[3] >> 1 & 7) < len(_ENVELOPE_BYTES)
    )
    return blob[8 + _ENVELOPE_BYTES[envelope_code] :] if has_header else blob


def _arrow_type(sql_type: str) -> pa.DataType:
    return _ARROW_TYPES.get(sql_type.partition("(")[0].upper(), pa.string())


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _encode_file_blocks(
    output: str,
    first: pa.RecordBatch,
    rows: Batches,
    attributes: list[str],
    changed: str,
    index: bool,
    zipped: bool,
    scratch: str,
) -> Iterator[Block]:
    layer = posixpath.basename(output).partition(".")[0]
    epsg = first["_epsg"][0].as_py() or -1
    blocks = _build_database_blocks(
        partial(
            _populate_database,
            layer,
            epsg,
            first.select(attributes).schema,
            rows,
            changed,
            index,
        ),
        scratch,
    )
    return deflated(f"{layer}.gpkg", blocks) if zipped else blocks


def _passthrough_layout(blocks: list[Block]) -> list[Piece]:
    return [block.content for block in blocks]


def _build_database_blocks(
    populate: Callable[[sqlite3.Connection], int], scratch: str
) -> Iterator[Block]:
    if not storage.is_mounted(scratch):
        with closing(sqlite3.connect(":memory:")) as database:
            n_rows = populate(database)
            yield Block(database.serialize(), n_rows, {})
        return
    with storage.temporary_folder(scratch) as folder:
        path = f"{storage.local_path(folder)}/layer.gpkg"
        with closing(sqlite3.connect(path)) as database:
            database.executescript(
                "PRAGMA journal_mode = OFF; PRAGMA synchronous = OFF; PRAGMA cache_size = -131072;"
            )
            yield Block(b"", populate(database), {})
        with open(path, "rb") as file:
            while content := file.read(_BLOCK_BYTES):
                yield Block(content, 0, {})


def _populate_database(
    layer: str,
    epsg: int,
    attributes: pa.Schema,
    batches: Batches,
    changed: str,
    index: bool,
    database: sqlite3.Connection,
) -> int:
    """Populate an empty database as a single-layer GeoPackage and return the number of rows written."""
    table = _quote_identifier(layer)
    rtree_table = _quote_identifier(f"rtree_{layer}_geom")
    dtypes = {
        field.name: field.type if field.type in _SQL_TYPES else pa.string()
        for field in attributes
    }
    columns_ddl = "".join(
        f", {_quote_identifier(name)} {_SQL_TYPES[dtype]}"
        for name, dtype in dtypes.items()
    )
    header = b"GP\0\1" + struct.pack("<i", epsg)
    extent = None
    n_rows = 0
    database.executescript(
        f"PRAGMA application_id = {_APPLICATION_ID}; PRAGMA user_version = {_VERSION}; {_METADATA_TABLES_SQL}"
    )
    database.execute(
        f"CREATE TABLE {table} (fid INTEGER PRIMARY KEY NOT NULL, geom GEOMETRY{columns_ddl})"
    )
    if index:
        database.execute(
            f"CREATE VIRTUAL TABLE {rtree_table} USING rtree(id, minx, maxx, miny, maxy)"
        )
    for batch in batches:
        values = (batch[name].cast(dtype) for name, dtype in dtypes.items())
        _insert_rows(
            database, table, batch["fid"], join(header, batch["geometry"]), *values
        )
        if index:
            xmin, ymin, xmax, ymax = batch["bbox"].drop_null().flatten()
            _insert_rows(
                database,
                rtree_table,
                batch["fid"].filter(batch["bbox"].is_valid()),
                xmin,
                xmax,
                ymin,
                ymax,
            )
        extent = merge_extents([extent, compute_extent(batch["bbox"])])
        n_rows = n_rows + len(batch)
    for code in {LONLAT, epsg} - {-1}:
        srs_row = (crs_definitions.name(code), code, code, crs_definitions.wkt(code))
        database.execute(
            "INSERT INTO gpkg_spatial_ref_sys VALUES (?, ?, 'EPSG', ?, ?, NULL)",
            srs_row,
        )
    contents_row = (layer, layer, changed, *(extent or [None] * 4), epsg)
    database.execute(
        "INSERT INTO gpkg_contents VALUES (?, 'features', ?, '', ?, ?, ?, ?, ?, ?)",
        contents_row,
    )
    database.execute(
        "INSERT INTO gpkg_geometry_columns VALUES (?, 'geom', 'GEOMETRY', ?, 0, 0)",
        (layer, epsg),
    )
    if index:
        database.execute(
            "INSERT INTO gpkg_extensions VALUES (?, 'geom', ?, ?, ?)",
            (layer, *_INDEX_EXTENSION),
        )
        for name, (event, condition, action) in _INDEX_TRIGGERS.items():
            trigger = _quote_identifier(f"rtree_{layer}_geom_{name}")
            action = action.format(index=rtree_table)
            database.execute(
                f"CREATE TRIGGER {trigger} AFTER {event} ON {table} WHEN {condition} BEGIN {action} END"
            )
    database.commit()
    return n_rows


def _insert_rows(database: sqlite3.Connection, table: str, *columns: pa.Array) -> None:
    statement = f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})"
    database.executemany(statement, zip(*map(_to_python_values, columns)))


def _to_python_values(column: pa.Array) -> list:
    """Convert a column to a list like ``to_pylist``, without the overhead of creating an Arrow scalar per value."""
    values = np.full(len(column), None)
    values[numbers(column.is_valid())] = numbers(column.drop_null())
    return values.tolist()


GEOPACKAGE = FileFormat(
    _GeoPackageReader,
    columns="member string, layer string, fid bigint, epsg int, geometry binary",
    facts="epsg int, n_members int, n_layers int, geometry_columns array<string>, is_empty boolean",
)
