"""File system helpers for shared storage, and a commit protocol that publishes only complete job output.

A job writes to a staging folder next to its target and commits by writing a single marker file. The staged
files are then moved into place; if the move is interrupted, a later run completes it. Replaced data is
retained under ``_<target>.work/superseded`` until it is deleted manually.
"""

import os
import posixpath
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import cache, lru_cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext, TaskContext
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

_STAGING = ".work/staging/"
_MERGE = "merge"
# Maximum number of folder entries to move serially. Larger moves are distributed across Spark tasks.
_SERIAL_RENAMES, _SERIAL_COPIES = 2000, 4


def normalized(path: str | os.PathLike) -> str:
    """Normalise a path so that Spark and Arrow resolve it to the same location.

    A path without a scheme is resolved against Spark's default file system. Mounted paths are returned
    without a scheme only when the default file system is local.
    """
    path = os.fspath(path)
    remote_home = _remote_home(SparkContext._active_spark_context)
    if path.startswith("file:"):
        return (
            f"file://{urlsplit(path).path.rstrip('/')}"
            if remote_home
            else local_path(path)
        )
    if "://" in path:
        return path.rstrip("/")
    if not remote_home:
        return os.path.abspath(path)
    scheme, authority, folder, *_ = urlsplit(remote_home)
    return f"{scheme}://{authority}{posixpath.normpath(posixpath.join(folder, path))}"


def is_mounted(path: str) -> bool:
    return normalized(path).startswith(("/", "file:"))


def local_path(path: str) -> str:
    """Convert a mounted path or ``file:`` URI to an absolute local path."""
    return os.path.abspath(
        unquote(urlsplit(path).path) if path.startswith("file:") else path
    )


def _get_active_session() -> SparkSession | None:
    try:
        return None if TaskContext.get() else SparkSession.active()
    except PySparkRuntimeError:
        return None


@lru_cache(maxsize=1)
def _remote_home(context: SparkContext | None) -> str | None:
    """Return the working directory of Spark's default file system, or None if it is local."""
    if context is None:
        return None
    default_fs = context._jvm.org.apache.hadoop.fs.FileSystem.get(
        context._jsc.hadoopConfiguration()
    )
    working_dir = default_fs.getWorkingDirectory().toString()
    return None if working_dir.startswith("file:") else working_dir


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    uri = urlsplit(path := normalized(path))
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), local_path(path)
    filesystem, base_path = _get_filesystem(uri.scheme, uri.netloc)
    return filesystem, base_path.rstrip("/") + uri.path


def _get_file_info(path: str) -> fs.FileInfo:
    filesystem, fs_path = resolve(path)
    return filesystem.get_file_info(fs_path)


def exists(path: str) -> bool:
    return _get_file_info(path).type != fs.FileType.NotFound


def is_folder(path: str) -> bool:
    return _get_file_info(path).type == fs.FileType.Directory


def get_file_size(path: str) -> int:
    """Return the file size in bytes, or 0 if the file does not exist."""
    return _get_file_info(path).size or 0


def list_child_names(folder: str) -> list[str]:
    filesystem, fs_path = resolve(folder)
    return sorted(
        info.base_name
        for info in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
    )


def list_entries(folder: str) -> list[tuple[str, bool]]:
    """Return ``(name, is_folder)`` for each direct child of ``folder``, which must exist."""
    filesystem, fs_path = resolve(folder)
    infos = filesystem.get_file_info(fs.FileSelector(fs_path))
    return [
        (info.base_name, not info.is_file)
        for info in infos
        if info.is_file or info.type == fs.FileType.Directory
    ]


def make_folder(folder: str) -> None:
    filesystem, fs_path = resolve(folder)
    filesystem.create_dir(fs_path)


def open_input(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def open_output(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that task retries are safe."""
    filesystem, fs_path = resolve(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def read_bytes(path: str) -> bytes:
    with open_input(path) as file:
        return file.read()


def write_bytes(path: str, content: bytes) -> None:
    with open_output(path) as stream:
        stream.write(content)


@contextmanager
def temporary_folder(parent: str) -> Iterator[str]:
    """Create a hidden temporary folder, and delete it and its contents on exit."""
    folder = f"{parent}/.scratch-{uuid.uuid4().hex}"
    filesystem, fs_path = resolve(folder)
    filesystem.create_dir(fs_path)
    try:
        yield folder
    finally:
        # Tasks of a failed job may still be writing here. Don't let a cleanup error mask the original failure.
        with suppress(OSError):
            filesystem.delete_dir(fs_path)


@contextmanager
def staged(target: str, replace_depth: int | None = None) -> Iterator[str]:
    """Yield a staging folder and publish it to ``target`` if the block succeeds.

    Folders ``replace_depth`` levels deep overwrite existing folders of the same name (0 overwrites the
    whole target). Without a depth, files are merged into the target. A target that is already inside a
    staging folder is written directly, so several sinks can be published in one commit.
    """
    target = normalized(target)
    if _STAGING in target:
        make_folder(target)
        yield target
        return
    recover(target)
    run_id = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}.{_MERGE if replace_depth is None else replace_depth}"
    staging_folder = f"{_get_work_folder(target)}/staging/{run_id}"
    make_folder(staging_folder)
    yield staging_folder
    write_bytes(f"{_get_work_folder(target)}/committed/{run_id}", b"")
    recover(target)


def recover(target: str) -> None:
    """Move committed output into place. Idempotent, regardless of where a previous attempt was interrupted."""
    target = normalized(target)
    work_folder = _get_work_folder(target)
    for run_id in (
        name
        for name in list_child_names(f"{work_folder}/committed")
        if not name.startswith(".")
    ):
        source = f"{work_folder}/staging/{run_id}"
        mode = run_id.rpartition(".")[2]
        if exists(source):
            _publish(
                source,
                target,
                f"{work_folder}/superseded/{run_id}",
                -1 if mode == _MERGE else int(mode),
            )
        _move(f"{work_folder}/committed/{run_id}", f"{work_folder}/published/{run_id}")


def _publish(source: str, target: str, backup_path: str, depth: int) -> None:
    if depth != 0 and is_folder(source) and is_folder(target):
        # Metadata entries (names starting with an underscore) are published last and are append-only.
        def publish_child(name: str) -> None:
            child_depth = -1 if name.startswith("_") else depth - 1
            _publish(
                f"{source}/{name}",
                f"{target}/{name}",
                f"{backup_path}/{name}",
                child_depth,
            )

        _move_children(source, publish_child)
        return
    # Object stores move folders file by file, so a marker tells a retry that any files in the target are new.
    cleared_marker = f"{backup_path}.cleared"
    if exists(target) and not exists(cleared_marker):
        _move(target, backup_path)
    if not _renames_folders(target):
        write_bytes(cleared_marker, b"")
    _move(source, target)


def _move_children(folder: str, move: Callable[[str], None]) -> None:
    """Move a folder's data before its metadata, in parallel if there are enough entries to justify a Spark job."""
    names = list_child_names(folder)
    max_serial = _SERIAL_RENAMES if _renames_folders(folder) else _SERIAL_COPIES
    for is_metadata in (False, True):
        names_to_move = [name for name in names if name.startswith("_") == is_metadata]
        if len(names_to_move) > max_serial and (spark := _get_active_session()):
            _move_in_tasks(spark, folder, names_to_move, move)
        else:
            for name in names_to_move:
                move(name)


def _move_in_tasks(
    spark: SparkSession, folder: str, names: Sequence[str], move: Callable[[str], None]
) -> None:
    def move_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            # On a task retry, some entries may already have been moved.
            if exists(f"{folder}/{name}"):
                move(name)
        return iter(())

    names_df = spark.createDataFrame(pa.table({"name": names})).repartition(
        spark.sparkContext.defaultParallelism
    )
    names_df.mapInArrow(move_entries, "nothing int").collect()


def _get_work_folder(target: str) -> str:
    parent, name = posixpath.split(target)
    return posixpath.join(parent, f"_{name.replace('=', '-')}.work")


def _renames_folders(path: str) -> bool:
    return resolve(path)[0].type_name not in ("s3", "gcs")


def _move(source: str, target: str) -> None:
    if not _renames_folders(source) and is_folder(source):
        _move_children(
            source, lambda name: _move(f"{source}/{name}", f"{target}/{name}")
        )
        return
    filesystem, fs_path = resolve(target)
    filesystem.create_dir(posixpath.dirname(fs_path))
    filesystem.move(resolve(source)[1], fs_path)
