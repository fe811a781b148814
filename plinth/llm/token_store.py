"""A compressed store of token ids with random access to individual documents.

A store is a directory with the following layout. All numbers are little-endian.

- ``dictionary.zdict``: a zstandard dictionary trained on serialised id arrays, shared by all shards.
- ``shards/*.tokens``: a header (magic, bytes per id, document count, SHA-256 of the dictionary), an
  index (id, offset, size and token count of each document), and one zstandard frame per document.
- ``manifest/``: a Parquet table of the shards in order, with their id ranges and starting token offsets.
"""

import hashlib
import struct
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import storage
from plinth.functions.batch import (
    Batches,
    split_batches_by_size,
    byte_lengths,
    rebatch,
    numbers,
)
from plinth.kernels.binary import to_buffers
from plinth.kernels.ragged import counts_to_offsets, slices_by_size
from plinth.llm import dictionaries
from plinth.llm.arrays import to_binary_array
from plinth.llm.documents import as_documents, seniority
from plinth.llm.steps import ScratchSpace, write_table
from plinth.llm.tokenization import BATCH_BYTES, Encoder
from plinth.operators.groups import ScanPass, scan_large_groups, sum_before
from plinth.session import prepare_session, task_count

_MAGIC = b"TOKZDIC1"
_HEADER = struct.Struct("<8sII32s")
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("offset", "<u8"),
        ("n_bytes", "<u4"),
        ("n_tokens", "<u4"),
        ("null_id", "?"),
    ]
)
_SHARDS_SCHEMA = "shard string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"
_DOCUMENTS_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, stored_bytes bigint, ids binary"
)
_SHARD_DOCUMENTS, _SHARD_BYTES = 200_000, 24 << 20
_TOKENS_PER_BATCH = 1 << 20


class CorruptStoreError(ValueError):
    """Raised when a shard is corrupt or was written with a different dictionary."""


def write_tokens(
    docs: DataFrame,
    output: str,
    tokenizer: str,
    end_id: int,
    level: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text with the tokenizer file, append ``end_id``, and write a store sorted by ascending id.

    Returns the manifest. The store is published to ``output`` only when complete. A null or empty text is
    encoded as just the end id. Every row is stored: null ids sort last, and duplicate ids are ordered by a
    hash of their text. Other columns are ignored. An empty table produces a store with no shards, and a
    table too small to train on gets an empty dictionary.
    """
    documents = as_documents(docs, id_col, text_col).select("doc_id", "text")
    encoder = Encoder.from_file(docs.sparkSession, tokenizer, end_id)
    samples = dictionaries.sample_training_texts(documents).mapInArrow(
        partial(_serialise_batches, encoder), "ids binary"
    )
    dictionary = dictionaries.train_dictionary(samples)

    # The input partition id only breaks ties between identical rows, so duplicates can still be spread across tasks.
    sort_keys = {
        "seniority": seniority("doc_id"),
        "version": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    sorted_docs = (
        documents.withColumns(sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*sort_keys)
    )
    with storage.staged(output, replace_depth=0) as folder, ScratchSpace() as scratch:
        storage.write_bytes(f"{folder}/dictionary.zdict", dictionary)
        shards = scratch.save(
            sorted_docs.mapInArrow(
                partial(_write_shards, folder, encoder, dictionary, level),
                _SHARDS_SCHEMA,
            )
        )
        manifest = scan_large_groups(
            shards.rows,
            [],
            ScanPass(["shard"], {"start": sum_before(F.col("n_tokens"))}),
        )
        write_table(manifest, f"{folder}/manifest")
    return read_manifest(docs.sparkSession, output)


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    return (
        prepare_session(spark)
        .read.schema(f"{_SHARDS_SCHEMA}, start bigint")
        .parquet(f"{storage.normalized(store)}/manifest")
    )


def read_tokens(
    spark: SparkSession, store: str, doc_id: int | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens``, ``stored_bytes`` and ``ids``.

    ``start`` is the global token offset, and ``ids`` holds little-endian unsigned 32-bit integers. If
    ``doc_id`` is given, only its shard's index and the matching frames are read. Corrupt data raises
    ``CorruptStoreError``.
    """
    store, shards = storage.normalized(store), read_manifest(spark, store)
    if doc_id is not None:
        shards = shards.filter(
            F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
        )
    read_partition = partial(
        _read_shards, store, storage.read_bytes(f"{store}/dictionary.zdict"), doc_id
    )
    return (
        shards.select("shard", "start")
        .repartitionByRange(task_count(spark), "shard")
        .mapInArrow(read_partition, _DOCUMENTS_SCHEMA)
    )


class ShardReader:
    """Reader for an open shard file, usable in a Spark task or a standalone training loop.

    ``index`` has one entry per document.
    """

    def __init__(self, file: pa.NativeFile, dictionary: bytes):
        self._file = file
        self._decompressor = dictionaries.make_decompressor(dictionary)
        magic, bytes_per_id, n_documents, dictionary_hash = _HEADER.unpack(
            self._read(0, _HEADER.size)
        )
        if magic != _MAGIC or bytes_per_id not in (2, 4):
            raise CorruptStoreError("not a token shard")
        if dictionary_hash != hashlib.sha256(dictionary).digest():
            raise CorruptStoreError("the shard was written with another dictionary")
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self.index = np.frombuffer(
            self._read(_HEADER.size, n_documents * _INDEX_ENTRY_DTYPE.itemsize),
            _INDEX_ENTRY_DTYPE,
        )

    def ids(self, doc_slice: slice) -> np.ndarray:
        """Return the concatenated token ids of one or more consecutive documents, using a single read."""
        entries = self.index[doc_slice]
        offsets = counts_to_offsets(entries["n_bytes"]).tolist()
        frames = memoryview(self._read(int(entries["offset"][0]), offsets[-1]))
        try:
            buffers = [
                self._decompressor.decompress(frames[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
        except zstandard.ZstdError as error:
            raise CorruptStoreError(f"damaged frame: {error}") from error
        if [len(buffer) / self._id_type.itemsize for buffer in buffers] != entries[
            "n_tokens"
        ].tolist():
            raise CorruptStoreError("the index disagrees with the frames")
        return np.frombuffer(b"".join(buffers), self._id_type)

    def _read(self, offset: int, size: int) -> bytes:
        if offset + size > self._file.size():
            raise CorruptStoreError("the shard is cut short")
        return self._file.read_at(size, offset)


def _serialise_texts(encoder: Encoder, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    ids, counts = encoder.encode(texts)
    return to_binary_array(ids.astype(encoder.id_type()), counts), counts


def _serialise_batches(encoder: Encoder, batches: Batches) -> Batches:
    return (
        pa.record_batch({"ids": _serialise_texts(encoder, batch["text"])[0]})
        for batch in batches
    )


def _compress_batches(
    encoder: Encoder, compressor: zstandard.ZstdCompressor, batches: Batches
) -> Batches:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        serialised, token_counts = _serialise_texts(encoder, batch["text"])
        frames = pa.array(
            [compressor.compress(ids) for ids in serialised.to_pylist()],
            pa.large_binary(),
        )
        # Copy the document ids so they do not keep the whole text batch in memory.
        yield pa.record_batch(
            {
                "doc_id": pa.concat_arrays([batch["doc_id"]]),
                "n_tokens": token_counts,
                "frame": frames,
            }
        )


def _write_shards(
    folder: str, encoder: Encoder, dictionary: bytes, level: int, batches: Batches
) -> Batches:
    compressed = _compress_batches(
        encoder, dictionaries.make_compressor(dictionary, level), batches
    )
    for shard_number, batch in enumerate(
        rebatch(compressed, _SHARD_DOCUMENTS, _SHARD_BYTES)
    ):
        index = np.zeros(len(batch), _INDEX_ENTRY_DTYPE)
        token_counts = numbers(batch["n_tokens"])
        index["doc_id"], index["null_id"] = numbers(
            batch["doc_id"].fill_null(0)
        ), numbers(batch["doc_id"].is_null())
        index["n_bytes"], index["n_tokens"] = byte_lengths(batch["frame"]), token_counts
        index["offset"] = (
            _HEADER.size + index.nbytes + counts_to_offsets(index["n_bytes"])[:-1]
        )
        header = _HEADER.pack(
            _MAGIC,
            encoder.id_type().itemsize,
            len(batch),
            hashlib.sha256(dictionary).digest(),
        )
        content = b"".join(
            [
                header,
                index.tobytes(),
                *(to_buffers(frames)[0] for frames in batch["frame"].chunks),
            ]
        )

        # The write is idempotent: a retried task writes the same bytes to the same path.
        shard_path = (
            f"shards/{TaskContext.get().partitionId():07d}-{shard_number:06d}.tokens"
        )
        storage.write_bytes(f"{folder}/{shard_path}", content)
        doc_ids = batch["doc_id"].drop_null().to_pylist() or [None]
        stats = {
            "first_id": doc_ids[0],
            "last_id": doc_ids[-1],
            "n_documents": len(batch),
            "n_tokens": token_counts.sum(),
        }
        stats["n_bytes"] = len(content)
        yield pa.record_batch(
            {
                "shard": [shard_path],
                **{
                    name: pa.array([value], pa.int64()) for name, value in stats.items()
                },
            }
        )


def _read_shards(
    store: str, dictionary: bytes, doc_id: int | None, batches: Batches
) -> Batches:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with storage.open_input(f"{store}/{manifest_row['shard']}") as file:
            reader = ShardReader(file, dictionary)
            index, token_counts = reader.index, reader.index["n_tokens"].astype(
                np.int64
            )
            token_offsets = manifest_row["start"] + counts_to_offsets(token_counts)
            if doc_id is None:
                doc_slices = slices_by_size(token_counts, _TOKENS_PER_BATCH)
            else:
                doc_slices = (
                    slice(i, i + 1)
                    for i in np.flatnonzero(
                        (index["doc_id"] == doc_id) & ~index["null_id"]
                    )
                )
            for doc_slice in doc_slices:
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            index["doc_id"][doc_slice].copy(),
                            mask=index["null_id"][doc_slice].copy(),
                        ),
                        "start": token_offsets[doc_slice],
                        "n_tokens": token_counts[doc_slice],
                        "stored_bytes": index["n_bytes"][doc_slice].astype(np.int64),
                        "ids": to_binary_array(
                            reader.ids(doc_slice).astype("<u4"), token_counts[doc_slice]
                        ),
                    }
                )
