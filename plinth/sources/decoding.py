"""Decode a DataFrame of files into rows, for formats that Spark cannot read natively.

Each input row has a ``file_name`` and either the file's ``content`` or its ``path``. The first pass
decodes small files and only splits large ones into parts, which a second pass distributes across
all tasks. The result is materialized as Parquet, so nothing is decoded twice.
"""

import hashlib
import json
import logging
import posixpath
import shutil
import sqlite3
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import BinaryIO, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import (
    from_arrow_schema,
    from_arrow_type,
    to_arrow_schema,
    to_arrow_type,
)
from pyspark.sql.types import DataType, StructType

from plinth import storage
from plinth.functions.batch import Batches, releasing, to_typed_array
from plinth.kernels.mvt import VARIANT_SEPARATOR
from plinth.session import (
    database_folder,
    limit,
    prepare_session,
    repartition_if_small,
    stored_with,
    task_count,
)
from plinth.sources.outputs import publish_table

# Columns that jobs add to features. An attribute with the same name is read as ``source_<name>``.
RESERVED_COLUMNS = (
    "bbox",
    "commands",
    "country",
    "fid",
    "h3_cell",
    "hilbert_key",
    "layer",
    "lonlat_centre",
    "max_zoom",
    "mercator_area",
    "metre_cell",
    "metre_key",
    "min_zoom",
    "reason",
    "source_area",
    "x",
    "y",
    "z",
)
# Error message prefix for an otherwise valid file whose coordinates cannot be reprojected.
UNSUPPORTED_CRS_MESSAGE = "unsupported coordinate system"
_FORMAT_ERRORS = (
    EOFError,
    UnicodeDecodeError,
    json.JSONDecodeError,
    sqlite3.DatabaseError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
)
_BATCH_ROWS, _BATCH_BYTES = 20_000, 8 << 20
_STATUS_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("_facts", "_error", "_after_rows", "_path", "_part")
    ]
)

_log = logging.getLogger(__name__)


class CorruptFileError(ValueError):
    """The file is missing, truncated or not in the format its name indicates."""


@contextmanager
def parsing(what: str) -> Iterator[None]:
    """Re-raise index and value errors as ``CorruptFileError`` in code that relies on a file's offsets and codes."""
    try:
        yield
    except CorruptFileError:
        raise
    except (LookupError, ValueError, OverflowError, NotImplementedError) as error:
        raise CorruptFileError(f"malformed {what}: {error!r}") from error


@dataclass(frozen=True)
class Source:
    """A task's handle to one input file. Readers split it into parts of about ``part_bytes``."""

    name: str
    content: pa.Buffer | None
    path: str | None
    part_bytes: int
    scratch: str

    @classmethod
    def at(cls, path: str, part_bytes: int, scratch: str) -> "Source":
        return cls(
            posixpath.basename(path),
            None,
            path,
            part_bytes,
            f"{scratch}/{_digest(path)}",
        )

    def open(self) -> pa.NativeFile:
        file = (
            storage.open_input(self.path)
            if self.path
            else pa.BufferReader(self.content or b"")
        )
        if not file.size():
            raise CorruptFileError("the file is empty")
        return file

    def share(self, stream: BinaryIO, label: str) -> str:
        """Copy the file, or its member ``label``, to shared storage once so other tasks can read parts of it."""
        path = f"{self.scratch}-{_digest(label)}"
        if not storage.exists(path):
            with storage.open_output(path) as output_stream:
                shutil.copyfileobj(stream, output_stream, 1 << 22)
        return path


# Maps batches from a DataFrame of files to (row, Source) pairs.
SourceFactory = Callable[[Batches], Iterator[tuple[dict, Source]]]


class Reader(Protocol):
    """Format-specific reader for one open file. Its metadata (``facts``) and parts must be JSON-serializable."""

    def facts(self) -> dict: ...

    def attributes(self) -> Iterable[tuple[str, pa.DataType]]: ...

    def parts(self) -> Iterable: ...

    def read(self, part: list) -> Iterator[pa.Table]: ...


class FileFormat(NamedTuple):
    """A reader factory, the schema of its fixed columns, and the schema of its file metadata."""

    open: Callable[[Source], Reader]
    columns: str
    facts: str


class Decoded(NamedTuple):
    """The ``rows`` decoded from valid files, and one row in ``files`` per file with its metadata or ``error``."""

    rows: DataFrame
    files: DataFrame
    n_rejected: int
    n_unsupported: int = 0

    def reporting(self, report_dir: str) -> "Decoded":
        """Report corrupt files in ``report_dir``, and files with an unsupported CRS in a sibling directory."""
        parent, name = posixpath.split(report_dir)
        is_unsupported = F.col("error").startswith(UNSUPPORTED_CRS_MESSAGE)
        for path, condition, count in (
            (report_dir, ~is_unsupported, self.n_rejected - self.n_unsupported),
            (
                f"{parent}/unsupported{name.removeprefix('broken')}",
                is_unsupported,
                self.n_unsupported,
            ),
        ):
            if count or storage.exists(path):
                publish_table(self.files.where(condition), path, "json")
        return self

    def all_rows(self) -> DataFrame:
        """Return the decoded rows, raising ``CorruptFileError`` if any file was rejected."""
        if self.n_rejected:
            raise CorruptFileError(str(self.files.where("error IS NOT NULL").first()))
        return self.rows


def list_files(spark: SparkSession, root: str, *suffixes: str) -> DataFrame:
    """Return the ``file_id``, ``file_name`` and ``path`` of each file under ``root`` with a matching suffix.

    Spark tasks list the directories one level at a time. Unlike Spark's built-in listing, this includes
    empty files, so that failed downloads are reported.
    """
    root = storage.normalized(root)
    if not storage.is_folder(root):
        raise FileNotFoundError(f"no such folder: {root}")

    def list_folders(batches: Batches) -> Batches:
        for parent in (name for batch in batches for name in batch["name"].to_pylist()):
            names = (
                parent + name + "/" * is_folder
                for name, is_folder in storage.list_entries(f"{root}/{parent}")
            )
            matches = [name for name in names if name.endswith(("/", *suffixes))]
            yield from pa.table({"name": pa.array(matches, pa.string())}).to_batches(
                _BATCH_ROWS
            )

    file_dfs = []
    is_subdir = F.col("name").endswith("/")
    dirs_df = (
        prepare_session(spark).range(1, numPartitions=1).select(F.lit("").alias("name"))
    )
    while True:
        df, metrics = stored_with(
            dirs_df.mapInArrow(list_folders, "name string"),
            n_folders=F.count_if(is_subdir),
        )
        file_dfs.append(df.where(~is_subdir))
        if not metrics["n_folders"]:
            break
        dirs_df = df.where(is_subdir).repartition(
            min(metrics["n_folders"], task_count(spark)), "name"
        )
    return reduce(DataFrame.union, file_dfs).select(
        F.shiftrightunsigned(F.xxhash64("name"), 1).alias("file_id"),
        F.substring_index("name", "/", -1).alias("file_name"),
        F.concat(F.lit(f"{root}/"), "name").alias("path"),
    )


def decode(
    files_df: DataFrame,
    file_format: FileFormat,
    attributes: str | None,
    systems: Sequence[int] | None = None,
    preserve_types: bool = False,
) -> Decoded:
    """Decode all files. Columns other than ``content`` and ``path`` must identify a file and are copied to its rows.

    ``attributes`` is the schema of the attributes to read. If None, it is inferred from all files, widening
    each attribute to a common type or, with ``preserve_types``, using one column per type and spelling
    (see ``stored_name``). If ``systems`` is given, files with any other EPSG code are rejected.
    """
    passthrough = to_arrow_schema(_passthrough_schema(files_df))
    fixed = _arrow_schema(file_format.columns)
    iter_sources = make_source_factory(files_df.sparkSession, passthrough.names)
    if attributes is None:
        attr_schema = _infer_attributes(
            files_df,
            file_format,
            iter_sources,
            [*passthrough.names, *fixed.names],
            preserve_types,
        )
    else:
        attr_schema = _AttributeSchema(
            {field.name.lower(): field for field in _arrow_schema(attributes)}
        )
    normalizer = _RecordNormalizer(passthrough, fixed, attr_schema.fields)
    decode_file = partial(
        _decode_file, file_format=file_format, wanted=attr_schema, systems=systems
    )

    @releasing
    def decode_files(batches: Batches) -> Batches:
        return normalizer.batches(
            (row, _capture_file_errors(source, decode_file(source)))
            for row, source in iter_sources(batches)
        )

    @releasing
    def decode_parts(batches: Batches) -> Batches:
        def decode_part(source: Source, part: str) -> Iterator[pa.Table]:
            yield from _read(file_format.open(source), *json.loads(part))

        return normalizer.batches(
            (
                row,
                _capture_file_errors(source, decode_part(source, row["_part"].as_py())),
            )
            for row, source in iter_sources(batches)
        )

    schema = from_arrow_schema(normalizer.schema)
    counters = {
        "errors": F.count("_error"),
        "after_rows": F.count("_after_rows"),
        "parts": F.count("_part"),
    }
    counters["unsupported"] = F.count_if(
        F.col("_error").startswith(UNSUPPORTED_CRS_MESSAGE)
    )
    df, metrics = stored_with(
        _repartition_files(files_df).mapInArrow(decode_files, schema),
        columnar=True,
        **counters,
    )
    status_df = df.where("_facts IS NOT NULL OR _error IS NOT NULL")
    n_errors = metrics["errors"]
    n_unsupported = metrics["unsupported"]
    has_partial_output = metrics["after_rows"] > 0
    if metrics["parts"]:
        parts_df = df.where("_part IS NOT NULL").selectExpr(
            *passthrough.names, "_path AS path", "_part"
        )
        parts_df = parts_df.repartition(
            min(metrics["parts"], 8 * task_count(files_df.sparkSession))
        )
        decoded_parts_df, metrics = stored_with(
            parts_df.mapInArrow(decode_parts, schema), columnar=True, **counters
        )
        df = df.union(decoded_parts_df)
        n_errors = n_errors + metrics["errors"]
        has_partial_output |= metrics["errors"] > 0
        status_df = status_df.union(
            decoded_parts_df.where("_error IS NOT NULL")
        ).groupBy(*passthrough.names)
        status_df = status_df.agg(
            F.max("_facts").alias("_facts"), F.max("_error").alias("_error")
        )

    rows_df = df.where("coalesce(_facts, _error, _part) IS NULL").drop(
        *_STATUS_SCHEMA.names
    )
    if n_errors:
        _log.warning(
            "%d files or parts of files could not be used and were left out", n_errors
        )
    if has_partial_output:
        rejected_df = status_df.where("_error IS NOT NULL").select(
            F.struct(*passthrough.names).alias("_file")
        )
        rows_df = rows_df.join(
            rejected_df, F.struct(*passthrough.names) == F.col("_file"), "left_anti"
        )
    return Decoded(
        rows_df,
        _with_file_metadata(status_df, passthrough.names, file_format),
        n_errors,
        n_unsupported,
    )


def describe(files_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return one row per file with its metadata or ``error``, reading only headers and indexes."""
    passthrough = to_arrow_schema(_passthrough_schema(files_df))
    normalizer = _RecordNormalizer(passthrough, pa.schema([]), {})
    iter_sources = make_source_factory(files_df.sparkSession, passthrough.names)

    def read_file_metadata(source: Source) -> Iterator[pa.Table]:
        yield pa.table({"_facts": [json.dumps(file_format.open(source).facts())]})

    def describe_files(batches: Batches) -> Batches:
        return normalizer.batches(
            (row, _capture_file_errors(source, read_file_metadata(source)))
            for row, source in iter_sources(batches)
        )

    status_df = _repartition_files(files_df).mapInArrow(
        describe_files, from_arrow_schema(normalizer.schema)
    )
    return _with_file_metadata(status_df, passthrough.names, file_format)


def attribute_columns(columns: Iterable[tuple[str, object]]) -> dict[str, object]:
    """Lowercase and prefix a file's attribute names so they cannot collide with a reader's fixed columns."""
    return {f"@{name.lower()}": values for name, values in columns}


def stored_name(column: str) -> str:
    """Return the source attribute name of a column read with ``preserve_types`` by removing its variant suffix."""
    return column.partition(VARIANT_SEPARATOR)[0]


class _AttributeSchema(NamedTuple):
    """The attribute columns of a decoded table, keyed by lowercase name, or by name and type with ``own_types``."""

    fields: dict[str, pa.Field]
    own_types: bool = False

    def keys_in(self, reader: Reader) -> dict[str, str]:
        """Map the lowercase name of each selected attribute in a file to its key in ``fields``, in source order."""
        if self.own_types:
            return {
                name.lower(): f"{name} {dtype}"
                for name, dtype in _file_attributes(reader)
            }
        return {
            name.lower(): name.lower()
            for name, _ in reader.attributes()
            if name.lower() in self.fields
        }


class _RecordNormalizer:
    """Conforms all reader output, both data rows and file status records, to a single schema."""

    def __init__(
        self, passthrough: pa.Schema, fixed: pa.Schema, attributes: dict[str, pa.Field]
    ):
        self.carried = passthrough.names
        self.read = {field.name: field for field in fixed if field.name != "geometry"}
        self.read |= {f"@{key}": field for key, field in attributes.items()}
        self.read |= {field.name: field for field in [*fixed, *_STATUS_SCHEMA]}
        self.schema = pa.schema([*passthrough, *self.read.values()])

    def batches(self, files: Iterable[tuple[dict, Iterable[pa.Table]]]) -> Batches:
        buffer, n_rows, n_bytes = [], 0, 0
        for row, tables in files:
            for table in tables:
                buffer.append(self._conformed(row, table))
                n_rows = n_rows + len(table)
                n_bytes = n_bytes + table.get_total_buffer_size()
                if n_rows >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                    yield from pa.concat_tables(buffer).combine_chunks().to_batches(
                        _BATCH_ROWS
                    )
                    buffer, n_rows, n_bytes = [], 0, 0
        if buffer:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches(_BATCH_ROWS)

    def _conformed(self, row: dict, table: pa.Table) -> pa.Table:
        input_cols = set(table.column_names)
        columns = [pa.repeat(row[name], len(table)) for name in self.carried]
        columns += [
            (
                to_typed_array(table[name], field.type)
                if name in input_cols
                else pa.nulls(len(table), field.type)
            )
            for name, field in self.read.items()
        ]
        return pa.Table.from_arrays(columns, schema=self.schema)


def _decode_file(
    source: Source,
    file_format: FileFormat,
    wanted: _AttributeSchema,
    systems: Sequence[int] | None,
) -> Iterator[pa.Table]:
    """Yield the rows of a small file or the part descriptors of a large one, followed by the file's metadata."""
    reader = file_format.open(source)
    metadata = reader.facts()
    parts = list(reader.parts())
    keys = wanted.keys_in(reader)
    if systems and parts and (epsg := metadata["epsg"]) not in systems:
        raise CorruptFileError(
            f"{UNSUPPORTED_CRS_MESSAGE} EPSG:{epsg}"
            if epsg
            else f"{UNSUPPORTED_CRS_MESSAGE}: none stated"
        )
    if (
        len(parts) > 1
        and (metadata.get("unpacked_bytes") or source.open().size()) > source.part_bytes
    ):
        path = source.path or source.share(source.open(), label="")
        yield pa.table(
            {
                "_path": [path] * len(parts),
                "_part": [json.dumps([part, keys]) for part in parts],
            }
        )
    else:
        for part in parts:
            yield from _read(reader, part, keys)
    names = [wanted.fields[key].name for key in keys.values()]
    yield pa.table({"_facts": [json.dumps({**metadata, "attributes": names})]})


def _read(reader: Reader, part: list, keys: dict[str, str]) -> Iterator[pa.Table]:
    column_mapping = {f"@{name}": f"@{key}" for name, key in keys.items()}
    for table in reader.read(part):
        yield table.rename_columns(
            [column_mapping.get(name, name) for name in table.column_names]
        )


def _capture_file_errors(
    source: Source, tables: Iterator[pa.Table]
) -> Iterator[pa.Table]:
    """Convert a file format error into a status record that flags whether rows were already emitted."""
    rows_emitted = None
    try:
        for table in tables:
            rows_emitted = "yes"
            yield table
    except Exception as error:
        yield pa.table(
            {
                "_error": [_describe_format_error(source, error)],
                "_after_rows": [rows_emitted],
            }
        )


def _describe_format_error(source: Source, error: Exception) -> str:
    """Return the message for a file format error. Re-raise any other error so Spark retries or the job fails."""
    if isinstance(error, CorruptFileError):
        return str(error)
    # Arrow raises OSError without an errno for corrupt content, but also for lost connections to remote storage.
    is_mounted = not source.path or storage.is_mounted(source.path)
    is_corrupt = (
        isinstance(error, OSError)
        and not error.errno
        and (is_mounted or "thrift" in str(error))
    )
    is_io_error = getattr(error, "sqlite_errorname", "").startswith(
        ("SQLITE_IOERR", "SQLITE_CANTOPEN", "SQLITE_FULL")
    )
    if (
        is_io_error
        or isinstance(error, sqlite3.ProgrammingError)
        or not (is_corrupt or isinstance(error, _FORMAT_ERRORS))
    ):
        raise error
    return repr(error)


def make_source_factory(spark: SparkSession, key_cols: Sequence[str]) -> SourceFactory:
    part_bytes = limit(spark, "maxInlineFileBytes")
    scratch = database_folder(spark)

    def iter_sources(batches: Batches) -> Iterator[tuple[dict, Source]]:
        for batch in batches:
            for values in zip(*batch.columns):
                row = dict(zip(batch.column_names, values))
                content = row["content"].as_buffer() if "content" in row else None
                path = row["path"].as_py() if "path" in row else None
                scratch_prefix = f"{scratch}/{_digest(repr([row[name].as_py() for name in key_cols]))}"
                yield row, Source(
                    row["file_name"].as_py(), content, path, part_bytes, scratch_prefix
                )

    return iter_sources


def _infer_attributes(
    files_df: DataFrame,
    file_format: FileFormat,
    iter_sources: SourceFactory,
    existing_cols: Sequence[str],
    preserve_types: bool,
) -> _AttributeSchema:
    """Infer the attribute schema of all readable files, in source order, collecting only distinct names and types."""

    def list_attributes(batches: Batches) -> Batches:
        attrs = set()
        for _, source in iter_sources(batches):
            try:
                attrs.update(
                    (index, *attr)
                    for index, attr in enumerate(
                        _file_attributes(file_format.open(source))
                    )
                )
            except Exception as error:
                _log.debug(
                    "no schema from %s: %s",
                    source.name,
                    _describe_format_error(source, error),
                )
        if attrs:
            yield pa.record_batch(list(zip(*attrs)), ["place", "name", "kind"])

    attrs_df = _repartition_files(files_df).mapInArrow(
        list_attributes, "place bigint, name string, kind string"
    )
    attrs_df = (
        attrs_df.groupBy("name", "kind")
        .agg(F.min("place").alias("place"))
        .select("place", "name", "kind")
    )
    variants = [(name, dtype) for _, name, dtype in sorted(attrs_df.collect())]
    fields, name_counts = {}, Counter()
    for name, dtype in variants if preserve_types else _merge_attributes(variants):
        alias = (
            f"source_{name}"
            if name.lower() in (*existing_cols, *RESERVED_COLUMNS)
            else name
        )
        name_counts[alias.lower()] += 1
        column = (
            alias
            if name_counts[alias.lower()] == 1
            else f"{alias}{VARIANT_SEPARATOR}{name_counts[alias.lower()]}"
        )
        fields[f"{name} {dtype}" if preserve_types else name.lower()] = pa.field(
            column, to_arrow_type(DataType.fromDDL(dtype))
        )
    return _AttributeSchema(fields, preserve_types)


def _file_attributes(reader: Reader) -> list[tuple[str, str]]:
    return _merge_attributes(
        (name, _spark_type(dtype)) for name, dtype in reader.attributes()
    )


def _merge_attributes(attributes: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """Deduplicate attributes case-insensitively, keeping the first spelling and widening to a common type."""
    attrs_by_name = {}
    for name, dtype in attributes:
        attrs_by_name.setdefault(name.lower(), (name, set()))[1].add(dtype)
    return [(name, _common_type(dtypes)) for name, dtypes in attrs_by_name.values()]


@cache
def _spark_type(kind: pa.DataType) -> str:
    if pa.types.is_unsigned_integer(kind):
        return "bigint"
    return (
        "string"
        if pa.types.is_null(kind)
        else from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
    )


def _common_type(dtypes: set[str]) -> str:
    if len(dtypes) == 1:
        return next(iter(dtypes))
    int_types = {"tinyint", "smallint", "int", "bigint"}
    return (
        "bigint"
        if dtypes <= int_types
        else "double" if dtypes <= {*int_types, "float", "double"} else "string"
    )


def _with_file_metadata(
    status_df: DataFrame, key_cols: Sequence[str], file_format: FileFormat
) -> DataFrame:
    metadata = F.from_json(
        F.expr("if(_error IS NULL, _facts, NULL)"),
        f"{file_format.facts}, attributes array<string>",
    )
    metadata = metadata.alias("facts")
    return status_df.select(*key_cols, F.col("_error").alias("error"), metadata).select(
        *key_cols, "error", "facts.*"
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def _passthrough_schema(files_df: DataFrame) -> StructType:
    return files_df.drop("content", "path").schema.toNullable()


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl)) if ddl else pa.schema([])


def _repartition_files(df: DataFrame) -> DataFrame:
    """Distribute files across tasks. Path rows are small regardless of file size, so Spark would not do so itself."""
    return (
        df.repartition(task_count(df.sparkSession))
        if "path" in df.columns
        else repartition_if_small(df)
    )
