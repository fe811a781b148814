"""Named outputs and their manifests, which let a rerun skip finished outputs.

A sink partitions its rows into outputs by a template such as ``country={country}`` and records a manifest
entry (receipt) for every file. Manifests are published together with the data files. An output is finished
when every file recorded for its latest run exists with the recorded size.
"""

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plinth import storage
from plinth.functions.batch import batch_udf, iter_groups
from plinth.functions.names import format_output_name, parse_template_keys
from plinth.session import materialize_for_join

_MANIFEST_FOLDER = "_receipts"
_MANIFEST_SCHEMA = "run string, output string, keys string, file string, size_bytes bigint, n_rows bigint, extent array<double>"


@dataclass(frozen=True)
class StagedWrite:
    """Context shared by all tasks of a single write to a staging folder."""

    folder: str
    template: str
    id: str = field(
        default_factory=lambda: f"{time.time_ns():x}-{uuid.uuid4().hex[:6]}"
    )

    def named(self, df: DataFrame) -> DataFrame:
        """Add ``_output``: the rendered template, followed by ``_suffix`` if that column exists."""
        suffix_columns = ["_suffix"] if "_suffix" in df.columns else []
        return df.withColumn(
            "_output", F.concat(format_output_name(self.template), *suffix_columns)
        )

    def outputs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[str, str, pa.RecordBatch, Iterator]]:
        """Group a sorted partition by ``_output`` and yield each output's name, JSON keys, first row and batches."""
        for output, slices in iter_groups(batches, "_output"):
            head = next(slices)
            keys = json.dumps(
                {
                    key: head[key][0].as_py()
                    for key in parse_template_keys(self.template)
                },
                default=str,
            )
            slices = chain([head], slices)
            if "_placeholder" in head.column_names:
                slices = (
                    batch.filter(batch["_placeholder"].is_null()) for batch in slices
                )
            yield output, keys, head[:1], filter(len, slices)

    def receipt(
        self,
        output: str,
        keys: str,
        file: str,
        size_bytes: int,
        n_rows: int,
        extent: list | None = None,
    ) -> dict:
        return dict(
            run=self.id,
            output=output,
            keys=keys,
            file=file,
            size_bytes=size_bytes,
            n_rows=n_rows,
            extent=extent,
        )

    def record(self, manifest_entries: list[dict]) -> None:
        if manifest_entries:
            path = f"{self.folder}/{_MANIFEST_FOLDER}/{self.id}/{TaskContext.get().partitionId()}.json"
            storage.write_bytes(
                path, "\n".join(map(json.dumps, manifest_entries)).encode()
            )

    def wrote_anything(self) -> bool:
        return storage.exists(f"{self.folder}/{_MANIFEST_FOLDER}/{self.id}")

    def files(self, df: DataFrame, root: str) -> DataFrame:
        """List the files that this run wrote from ``df``. Call only after publishing."""
        return _files_from_manifest(
            _receipts(df.sparkSession, root, self.id),
            root,
            _key_schema(df, self.template),
        )


def publish_table(df: DataFrame, root: str, file_format: str = "parquet") -> None:
    """Stage a table with Spark's built-in writer, then replace the table at ``root`` with it."""
    with storage.staged(root, replace_depth=0) as staging_folder:
        df.write.save(staging_folder, file_format, mode="append")


def publish_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition of a Parquet table. A replayed batch overwrites that partition."""
    with storage.staged(root, replace_depth=1) as staging_folder:
        df.write.parquet(f"{staging_folder}/batch={batch_id}")


def with_placeholders(df: DataFrame, output_keys: DataFrame | None = None) -> DataFrame:
    """Add placeholder rows so that a sink writes the given outputs even if they are empty.

    ``output_keys`` holds one row of key values per output and defaults to a single unpartitioned output.
    """
    if output_keys is None:
        output_keys = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(
        output_keys.withColumn("_placeholder", F.lit(True)), allowMissingColumns=True
    )


def list_recorded_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file in the manifests, including appended files and files that have since been replaced."""
    return _files_from_manifest(_receipts(spark, root), root, None)


def filter_intact_files(files: DataFrame) -> DataFrame:
    """Keep the files that exist in storage with their recorded size. The check runs on the executors."""
    return files.filter(_size_on_storage("path") == F.col("size_bytes"))


def list_finished_files(
    spark: SparkSession, root: str, key_schema: str | StructType | None = None
) -> DataFrame:
    """List the files of every finished output.

    The result includes ``output``, ``file_name``, ``path``, ``size_bytes``, ``n_rows`` and the ``key_schema`` columns.
    """
    files = _files_from_manifest(_receipts(spark, root), root, key_schema)
    files = files.withColumn("_intact", _size_on_storage("path") == F.col("size_bytes"))
    is_latest_run = F.col("run") == F.max("run").over(Window.partitionBy("output"))
    all_intact = F.min("_intact").over(Window.partitionBy("output", "run"))
    return (
        files.withColumn("_finished", is_latest_run & all_intact)
        .filter("_finished")
        .drop("_intact", "_finished")
    )


def filter_pending_rows(
    df: DataFrame, root: str, template: str, overwrite: bool = False
) -> DataFrame:
    """Return the rows whose output is not yet finished, or all rows if ``overwrite`` is set."""
    if overwrite or not storage.exists(f"{root}/{_MANIFEST_FOLDER}"):
        return df
    finished = materialize_for_join(
        list_finished_files(df.sparkSession, root).select(
            F.col("output").alias("_done")
        )
    )
    return df.join(
        finished, format_output_name(template) == F.col("_done"), "left_anti"
    )


@batch_udf(pa.int64())
def _size_on_storage(paths: pa.Array) -> pa.Array:
    return pa.array(
        [storage.get_file_size(path) for path in paths.to_pylist()], pa.int64()
    )


def _key_schema(df: DataFrame, template: str) -> StructType:
    return StructType([df.schema[key] for key in parse_template_keys(template)])


def _receipts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    folder = f"{storage.normalized(root)}/{_MANIFEST_FOLDER}"
    run_folders = [
        f"{folder}/{name}"
        for name in storage.list_child_names(folder)
        if run in (None, name)
    ]
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(run_folders)
    )


def _files_from_manifest(
    manifest: DataFrame, root: str, key_schema: str | StructType | None
) -> DataFrame:
    path = F.concat(F.lit(f"{storage.normalized(root)}/"), "file").alias("path")
    columns = [
        "output",
        F.substring_index("file", "/", -1).alias("file_name"),
        path,
        "size_bytes",
        "n_rows",
        "extent",
        "run",
    ]
    return manifest.select(
        *columns,
        *([F.inline(F.array(F.from_json("keys", key_schema)))] if key_schema else []),
    )
