"""Write single-file formats in parallel, avoiding a single-task bottleneck.

1. All tasks encode their rows into blocks and spool them to shared storage.
2. One task per file computes the file layout from block metadata only.
3. All tasks copy blocks to their offsets in the file.

Small files, and files on storage without random-access writes, are written directly in step 2.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plinth import storage
from plinth.functions.batch import Batches, for_each_partition, map_batches, iter_groups
from plinth.functions.names import format_output_name, parse_template_keys
from plinth.session import limit, stored_with, task_count
from plinth.sources.outputs import StagedWrite

_COPY_CHUNK_BYTES = 1 << 23
_SPAN_FIELDS = [("source", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
_BLOCK_SCHEMA = pa.schema(
    [
        ("output", pa.string()),
        ("keys", pa.string()),
        ("place", pa.int64()),
        ("n_rows", pa.int64()),
        ("summary", pa.string()),
        *_SPAN_FIELDS,
    ]
)
_PIECE_SCHEMA = pa.schema(
    [
        ("output", pa.string()),
        ("offset", pa.int64()),
        ("literal", pa.binary()),
        *_SPAN_FIELDS,
    ]
)


class Span(NamedTuple):
    """A byte range in a spool file."""

    source: str
    start: int
    length: int

    def split(self, offset: int) -> tuple["Span", "Span"]:
        return Span(self.source, self.start, offset), Span(
            self.source, self.start + offset, self.length - offset
        )


class Block(NamedTuple):
    """Encoded rows (bytes, or a span once spooled) and the metadata needed to compute the file layout."""

    content: bytes | Span
    n_rows: int
    summary: dict


Piece = bytes | Span
Encoder = Callable[[str, pa.RecordBatch, Batches], Iterable[Block]]
Layout = Callable[[list[Block]], Iterable[Piece]]


def total_length(*pieces: Piece) -> int:
    return sum(
        piece.length if isinstance(piece, Span) else len(piece) for piece in pieces
    )


def write_files(
    df: DataFrame,
    root: str,
    template: str,
    encode: Encoder,
    build_layout: Layout,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Write and publish one file per output, and return the file listing.

    ``df`` must be sorted within partitions by the template's keys. ``encode`` receives an output's name,
    first row and batches for one partition. ``build_layout`` receives the output's blocks in partition order,
    preceded by a metadata-only block for its row in ``summaries`` (keys and a JSON ``summary``), if given.
    """
    spark = df.sparkSession
    max_inline_bytes = limit(spark, "maxInlineFileBytes")
    n_tasks = task_count(spark)
    with storage.staged(root) as folder, storage.temporary_folder(
        folder
    ) as spool_folder:
        run = StagedWrite(folder, template)
        blocks = map_batches(
            run.named(df),
            lambda batches: _spool_blocks(batches, run, encode, spool_folder),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        if summaries is not None:
            keys = F.to_json(F.struct(*parse_template_keys(template))).alias("keys")
            summary_blocks = summaries.select(
                format_output_name(template).alias("output"),
                keys,
                F.lit(0).alias("n_rows"),
                "summary",
            )
            blocks = blocks.unionByName(summary_blocks, allowMissingColumns=True)
        blocks = blocks.repartition(n_tasks, "output").sortWithinPartitions(
            "output", "place"
        )
        pieces = blocks.mapInArrow(
            lambda batches: _plan_files(batches, run, build_layout, max_inline_bytes),
            from_arrow_schema(_PIECE_SCHEMA),
        )
        pieces, metrics = stored_with(pieces, n_pieces=F.count("*"))
        if metrics["n_pieces"]:
            pieces = pieces.repartition(
                n_tasks, "output", F.expr(f"offset DIV {max_inline_bytes}")
            )
            for_each_partition(pieces, lambda batches: _copy(batches, folder))
    return run.files(df, root)


def _spool_blocks(
    batches: Batches, run: StagedWrite, encode: Encoder, folder: str
) -> Batches:
    spool_path = f"{folder}/{uuid.uuid4().hex}"
    base_position = TaskContext.get().partitionId() << 32
    blocks = []
    with storage.open_output(spool_path) as spool:
        for output, keys, first_row, output_batches in run.outputs(batches):
            for content, n_rows, summary in encode(output, first_row, output_batches):
                span = Span(spool_path, spool.tell(), len(content))
                blocks.append(
                    (
                        output,
                        keys,
                        base_position + len(blocks),
                        n_rows,
                        json.dumps(summary),
                        *span,
                    )
                )
                spool.write(content)
    if blocks:
        yield pa.record_batch(list(zip(*blocks)), schema=_BLOCK_SCHEMA)


def _plan_files(
    batches: Batches, run: StagedWrite, build_layout: Layout, max_inline_bytes: int
) -> Batches:
    manifest_entries = []
    for output, output_batches in iter_groups(batches, "output"):
        rows = [row for batch in output_batches for row in batch.to_pylist()]
        pieces = list(
            build_layout(
                [
                    Block(
                        _span_from_row(row), row["n_rows"], json.loads(row["summary"])
                    )
                    for row in rows
                ]
            )
        )
        size = total_length(*pieces)
        manifest_entries.append(
            run.receipt(
                output,
                rows[0]["keys"],
                output,
                size,
                sum(row["n_rows"] for row in rows),
            )
        )
        if size > max_inline_bytes and storage.is_mounted(run.folder):
            yield pa.RecordBatch.from_pylist(
                list(_assign_offsets(output, pieces)), _PIECE_SCHEMA
            )
            continue
        with storage.open_output(f"{run.folder}/{output}") as file:
            for piece in pieces:
                _write(file, piece)
    run.record(manifest_entries)


def _assign_offsets(output: str, pieces: list[Piece]) -> Iterator[dict]:
    offset = 0
    for piece in pieces:
        content = piece._asdict() if isinstance(piece, Span) else {"literal": piece}
        yield {"output": output, "offset": offset, **content}
        offset += total_length(piece)


def _copy(batches: Batches, folder: str) -> None:
    """Write each piece at its offset. Idempotent: a retried task rewrites the same bytes at the same offsets."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        path = f"{folder}/{row['output']}"
        storage.make_folder(os.path.dirname(path))
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            file.seek(row["offset"])
            _write(
                file, _span_from_row(row) if row["literal"] is None else row["literal"]
            )


def _span_from_row(row: dict) -> Span:
    return Span(row["source"], row["start"], row["length"])


def _write(file: BinaryIO, piece: Piece) -> None:
    if not isinstance(piece, Span):
        file.write(piece)
        return
    with storage.open_input(piece.source) as spool:
        for offset in range(0, piece.length, _COPY_CHUNK_BYTES):
            file.write(
                spool.read_at(
                    min(_COPY_CHUNK_BYTES, piece.length - offset), piece.start + offset
                )
            )
