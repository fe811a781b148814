"""Read and write GeoParquet datasets, and decode GeoParquet files stored in a table.

Datasets are read with Spark's built-in Parquet reader. They are written with Arrow on the executors,
because Spark's writer cannot add the ``geo`` metadata to the file footer.
"""

import json
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import PurePosixPath

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plinth import storage
from plinth.functions.batch import (
    Batches,
    compute_extent,
    for_each_partition,
    rebatch,
    merge_extents,
)
from plinth.functions.names import parse_template_keys
from plinth.functions.values import BBOX_FIELDS
from plinth.kernels.crs import LONLAT
from plinth.operators.features import Bounds, filter_bbox, normalize_geometry, row_epsg
from plinth.session import prepare_session, materialize_for_join
from plinth.sources import crs_definitions
from plinth.sources.decoding import (
    CorruptFileError,
    Decoded,
    FileFormat,
    Source,
    attribute_columns,
    decode,
    describe,
    parsing,
    stored_name,
)
from plinth.sources.outputs import (
    StagedWrite,
    filter_intact_files,
    list_recorded_files,
    with_placeholders,
)

VERSION = "1.1.0"


@dataclass(frozen=True)
class Encoding:
    """Parquet write options. Set ``geo`` to False to write plain Parquet."""

    compression: str = "zstd"
    compression_level: int | None = None
    row_group_rows: int = 100_000
    geo: bool = True


PLAIN_ENCODING = Encoding(geo=False)


def write_dataset(
    features: DataFrame,
    root: str,
    template: str = "",
    order: Sequence[Column | str] = (),
    encoding: Encoding = Encoding(),
    append: bool = False,
) -> DataFrame:
    """Write and publish a dataset partitioned by a template like ``country={country}``, and return the written files.

    Partitions present in the input are overwritten unless ``append`` is set; all others are left unchanged.
    A large partition is written by several tasks. With ``order``, rows are sorted within and across its files.
    The optional ``_columns`` column holds a JSON list of the columns to write for each partition.
    """
    keys = parse_template_keys(template)
    if order:
        partitioned_df = features.repartitionByRange(
            *keys, *order
        ).sortWithinPartitions(*keys, *order)
    else:
        partitioned_df = (
            features.hint("rebalance", *keys).sortWithinPartitions(*keys)
            if keys
            else features
        )
    columns = [
        name
        for name in features.columns
        if name not in ("epsg", "_placeholder", "_columns")
    ]
    epsg = row_epsg(features) if encoding.geo else F.lit(0)

    with storage.staged(
        root, None if append else len(PurePosixPath(template).parts)
    ) as staging_folder:
        run = StagedWrite(staging_folder, template)

        def write_partitions(df: DataFrame) -> None:
            output_df = run.named(df.withColumn("_epsg", epsg))
            for_each_partition(
                output_df,
                partial(_write_partition, run=run, columns=columns, encoding=encoding),
            )

        write_partitions(partitioned_df)
        if not keys and not run.wrote_anything():
            write_partitions(with_placeholders(features.limit(0)))
    return run.files(features, root)


def read_dataset(
    spark: SparkSession,
    root: str | Sequence[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read all files under a folder, or under a list of a dataset's folders, into one DataFrame.

    Without a ``schema``, the file schemas are merged, the geometry column is normalised and the CRS is
    taken from the first file. When given a list, folders that do not exist are treated as empty.
    """
    paths = list(
        map(
            storage.normalized,
            [root] if isinstance(root, str) else filter(storage.exists, root),
        )
    )
    return _read_files(spark, paths, schema)


def _read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None = None
) -> DataFrame:
    reader = prepare_session(spark).read.option("recursiveFileLookup", True)
    if schema is not None:
        return reader.schema(schema).parquet(*paths)
    df = reader.option("mergeSchema", True).parquet(*paths)
    return normalize_geometry(
        df,
        _ParquetReader(Source("", None, min(df.inputFiles()), 0, "")).facts()["epsg"],
    )


def read_window(spark: SparkSession, root: str, bbox: Bounds) -> DataFrame:
    """Read the features that intersect ``bbox`` from a ``write_dataset`` dataset, pruning files by their extent."""
    xmin, ymin, xmax, ymax = bbox
    files = list_recorded_files(spark, root)
    extent = F.col("extent")
    matching_files = files.filter(
        (extent[0] <= xmax)
        & (extent[1] <= ymax)
        & (extent[2] >= xmin)
        & (extent[3] >= ymin)
    )
    if paths := [
        path for (path,) in filter_intact_files(matching_files).select("path").collect()
    ]:
        return filter_bbox(_read_files(spark, paths), bbox)
    sample_file = filter_intact_files(files).first()
    return _read_files(spark, [sample_file.path if sample_file else root]).limit(0)


def with_row_number(dataset: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``row_no``, each row's index across all files of its output, to a DataFrame from ``read_dataset``.

    ``files`` lists the dataset's files.
    """
    file_offsets = files.select(
        F.col("file_name").alias("_file"), first_row().alias("_start")
    )
    df = dataset.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS row_no"
    )
    df = df.join(materialize_for_join(file_offsets), "_file")
    return df.withColumn("row_no", F.expr("row_no + _start")).drop("_file", "_start")


def first_row() -> Column:
    """Return an expression over a file listing that computes each file's row offset within its output."""
    preceding_files = (
        Window.partitionBy("output")
        .orderBy("file_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("n_rows").over(preceding_files), F.lit(0))


def read_geoparquet(
    files: DataFrame,
    attributes: str | None = None,
    systems: Sequence[int] | None = None,
) -> Decoded:
    """Decode a table of files with differing schemas into ``row_no``, ``epsg``, attributes and ``geometry``."""
    return decode(files, GEOPARQUET, attributes, systems)


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's row groups, compression and geo metadata, and whether it ``passes`` as cloud-optimised."""
    passes_expr = f"coalesce(has_covering AND geo_version = '{VERSION}' AND codec = 'ZSTD', false) AS passes"
    return describe(files, GEOPARQUET).selectExpr(
        "*", "error IS NULL AS ok", passes_expr
    )


def _write_partition(
    batches: Batches, run: StagedWrite, columns: list[str], encoding: Encoding
) -> None:
    """Write one file per output. File names are deterministic within a run, so a retried task overwrites its files."""
    partition_id = TaskContext.get().partitionId()
    manifest_entries = []
    for file_index, (output, key_values, head, output_batches) in enumerate(
        run.outputs(batches)
    ):
        relative_path = posixpath.join(
            output, f"part-{partition_id:07d}-{file_index}-{run.id}.parquet"
        )
        selected = (
            json.loads(head["_columns"][0].as_py())
            if "_columns" in head.column_names
            else columns
        )
        names, epsg = list(map(stored_name, selected)), head["_epsg"][0].as_py()
        groups = rebatch(
            (b.select(selected).rename_columns(names) for b in output_batches),
            encoding.row_group_rows,
        )
        schema = head.select(selected).rename_columns(names).schema
        file_stats = _write_file(
            f"{run.folder}/{relative_path}", schema, groups, epsg, encoding
        )
        manifest_entries.append(
            run.receipt(output, key_values, relative_path, *file_stats)
        )
    run.record(manifest_entries)


def _write_file(
    path: str,
    schema: pa.Schema,
    row_groups: Iterable[pa.Table],
    epsg: int | None,
    encoding: Encoding,
) -> tuple[int, int, list[float] | None]:
    """Write one file and return its size in bytes, row count and extent."""
    has_bbox = "bbox" in schema.names
    extent = None
    n_rows = 0
    options = {
        "compression": encoding.compression,
        "compression_level": encoding.compression_level,
        "use_dictionary": [
            field.name for field in schema if not pa.types.is_binary(field.type)
        ],
    }
    with storage.open_output(path) as file:
        with pq.ParquetWriter(file, schema, store_schema=False, **options) as writer:
            for group in row_groups:
                writer.write_table(group, row_group_size=len(group))
                n_rows += len(group)
                extent = (
                    merge_extents([extent, compute_extent(group["bbox"])])
                    if has_bbox
                    else None
                )
            if encoding.geo:
                writer.add_key_value_metadata(
                    {"geo": json.dumps(_geo_metadata(epsg, has_bbox, extent))}
                )
        return file.tell(), n_rows, extent


def _geo_metadata(epsg: int | None, has_bbox: bool, extent: list[float] | None) -> dict:
    column = {
        "encoding": "WKB",
        "geometry_types": [],
        "crs": crs_definitions.projjson(epsg) if epsg else None,
    }
    if has_bbox:
        column["covering"] = {"bbox": {name: ["bbox", name] for name in BBOX_FIELDS}}
    if extent:
        column["bbox"] = extent
    return {
        "version": VERSION,
        "primary_column": "geometry",
        "columns": {"geometry": column},
    }


class _ParquetReader:
    @parsing("Parquet footer")
    def __init__(self, source: Source):
        self.part_bytes = source.part_bytes
        self.file = pq.ParquetFile(source.open())
        self.schema, footer = self.file.schema_arrow, self.file.metadata
        self.groups = [
            footer.row_group(index) for index in range(footer.num_row_groups)
        ]
        self.geo = json.loads((footer.metadata or {}).get(b"geo", "{}"))
        self.primary = self.geo.get("columns", {}).get(
            self.geo.get("primary_column"), {}
        )
        self.covering = (
            self.primary.get("covering", {}).get("bbox", {}).get("xmin", [None])[0]
        )
        candidates = ("geometry", "geom", self.geo.get("primary_column"))
        self.geometry = next(
            (name for name in candidates if name in self.schema.names), None
        )

    @parsing("geo metadata")
    def facts(self) -> dict:
        crs_code = (
            ((self.primary["crs"] or {}).get("id") or {}).get("code")
            if "crs" in self.primary
            else "CRS84"
        )
        return {
            "epsg": (
                (LONLAT if crs_code == "CRS84" else crs_code and int(crs_code))
                if self.geo
                else None
            ),
            "n_rows": self.file.metadata.num_rows,
            "n_row_groups": len(self.groups),
            "max_group_rows": max((group.num_rows for group in self.groups), default=0),
            "codec": self.groups[0].column(0).compression if self.groups else None,
            "geo_version": self.geo.get("version"),
            "primary_column": self.geo.get("primary_column"),
            "has_covering": self.covering in self.schema.names,
            "columns": self.schema.names,
        }

    def attributes(self) -> list[tuple[str, pa.DataType]]:
        fields = (
            field
            for field in self.schema
            if field.name not in (self.geometry, self.covering, "bbox")
        )
        return [(field.name, field.type) for field in fields]

    def parts(self) -> Iterator[list]:
        """Yield splits of consecutive row groups, each as its starting row offset and row group indices."""
        if self.geometry is None:
            raise CorruptFileError("no geometry column")
        start_row, next_row, indices, size = 0, 0, [], 0
        for index, group in enumerate(self.groups):
            indices = [*indices, index]
            size = size + group.total_byte_size
            next_row = next_row + group.num_rows
            if size >= self.part_bytes:
                yield [start_row, indices]
                start_row, indices, size = next_row, [], 0
        yield [start_row, indices]

    def read(self, split: list) -> Iterator[pa.Table]:
        start_row, indices = split
        with parsing("Parquet data"):
            table = self.file.read_row_groups(indices, use_threads=False)
        yield pa.table(
            {
                "row_no": pa.arange(start_row, start_row + len(table)),
                "epsg": pa.repeat(self.facts()["epsg"], len(table)),
                "geometry": table[self.geometry],
                **attribute_columns(
                    (name, table[name])
                    for name in table.column_names
                    if name != self.geometry
                ),
            }
        )


GEOPARQUET = FileFormat(
    _ParquetReader,
    columns="row_no bigint, epsg int, geometry binary",
    facts=(
        "epsg int, n_rows bigint, n_row_groups int, max_group_rows bigint, codec string, geo_version string, "
        "primary_column string, has_covering boolean, columns array<string>"
    ),
)
