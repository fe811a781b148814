"""Extract word shingles from distinct texts and compute exact corpus-wide document frequencies.

One row per shingle would be many times the size of the corpus, so distinct texts are instead
hash-partitioned into shards of a few megabytes. Each shard splits its sorted distinct shingles by
hash range, sends them packed to the task that counts each range, and receives the counts in the same
order. A very common shingle is therefore sent once per shard rather than once per document.

With millions of shards, each would have only one shingle for most ranges, and a common shingle would
still be sent millions of times. Counts therefore use tree aggregation: shards are pre-aggregated in
groups, each group's counts are forwarded in finer hash ranges, and the totals are returned through
the same shuffle stages. Two stages handle 800 TB of text.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import Batches, byte_lengths, releasing
from plinth.kernels.binary import to_buffers
from plinth.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    runs,
    slices_by_size,
    concat_ranges,
)
from plinth.llm.arrays import decode_utf8, mix64, hash_spans
from plinth.session import task_count

_SHARD_BYTES = 3 << 20
_SHARDS_PER_RANGE = 2
_GROUPS_PER_HOP = 1 << 14
_BATCH_BYTES = 256 << 10
_WORD_HASH_MULTIPLIER = np.uint64(0x100000001B3)
_REQUEST_SCHEMA = "sender bigint, receiver bigint, hashes binary, counts binary"
_REPLY_SCHEMA = "sender bigint, receiver bigint, counts binary"


class Shingles(NamedTuple):
    """A shard's sorted distinct ``hashes``, plus one entry per (text, shingle) pair, ordered by text."""

    hashes: np.ndarray
    text: np.ndarray
    shingle: np.ndarray
    occurrences: np.ndarray


class _ShuffleStage(NamedTuple):
    """One shuffle stage (hop), with a receiver for each hash range in each group of senders."""

    n_groups: int
    n_ranges: int


def map_shards_with_frequencies(
    texts: DataFrame,
    n_bytes: int,
    n_words: int,
    shard_fn: Callable[[pa.Array, Shingles, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard's distinct texts, its shingles, and the document frequency of each hash.

    ``n_bytes`` is the total size of the distinct values in the ``text`` column.
    """
    n_shards = max(
        -(-n_bytes // _SHARD_BYTES),
        min(task_count(texts.sparkSession), 1 + (n_bytes >> 16)),
    )
    shard_id = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(n_shards)), F.lit(0)).alias(
        "shard"
    )
    shards = texts.groupBy(shard_id).agg(F.collect_set("text").alias("texts"))
    stages = _plan_shuffle_stages(n_shards)
    replies = _compute_global_counts(
        shards.mapInArrow(
            releasing(partial(_send_shingles, n_words, stages[0])), _REQUEST_SCHEMA
        ),
        stages,
    )
    sorted_counts = F.sort_array(F.collect_list(F.struct("receiver", "counts")))[
        "counts"
    ].alias("replies")
    replies = replies.groupBy(F.col("sender").alias("shard")).agg(sorted_counts)

    def process_shards(batches: Batches) -> Batches:
        for batch in batches:
            for shard_texts, shard_replies in zip(batch["texts"], batch["replies"]):
                frequencies = np.concatenate(
                    [
                        _unpack_array(reply, np.float32)
                        for reply in shard_replies.as_py()
                    ]
                )
                yield shard_fn(
                    shard_texts.values,
                    extract_shingles(shard_texts.values, n_words),
                    frequencies,
                )

    return shards.join(replies.hint("merge"), "shard").mapInArrow(
        releasing(process_shards), schema
    )


def extract_shingles(texts: pa.Array, n_words: int) -> Shingles:
    """Extract shingles of ``n_words`` lowercased words. A shorter text with at least one word forms one shingle."""
    hashed_chunks = [
        _hash_windows(texts[chunk], n_words)
        for chunk in slices_by_size(byte_lengths(texts), _BATCH_BYTES)
    ]
    window_hashes, window_counts = map(np.concatenate, zip(*hashed_chunks))
    hashes, shingle_idx = np.unique(window_hashes, return_inverse=True)
    entries = np.sort(parent_indices(window_counts) << 32 | shingle_idx)
    starts, occurrences = runs(entries)
    return Shingles(
        hashes, entries[starts] >> 32, entries[starts] & 0xFFFFFFFF, occurrences
    )


def _hash_windows(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_buffers(
        pa.array([text.lower() + " " for text in decode_utf8(texts)], pa.large_string())
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that a short text still fills one window.
    word_offsets = counts_to_offsets(word_counts + n_words)
    word_hashes = np.zeros(word_offsets[-1], np.uint64)
    word_hashes[concat_ranges(word_offsets[:-1], word_counts)] = hash_spans(
        data, starts, ends
    )
    window_hashes = np.zeros(len(word_hashes) - n_words + 1, np.uint64)
    for i in range(n_words):
        window_hashes = (
            window_hashes * _WORD_HASH_MULTIPLIER
            + word_hashes[i : i + len(window_hashes)]
        )
    n_windows = np.maximum(word_counts - n_words + 1, word_counts > 0)
    return mix64(window_hashes[concat_ranges(word_offsets[:-1], n_windows)]), n_windows


def _plan_shuffle_stages(n_shards: int) -> list[_ShuffleStage]:
    """Plan stages with progressively fewer groups and finer hash ranges, keeping load per receiver roughly constant."""
    stages, n_groups = [], n_shards
    while not stages or n_groups > 1:
        n_groups = -(-n_groups // _GROUPS_PER_HOP)
        stages.append(
            _ShuffleStage(n_groups, -(-n_shards // (n_groups * _SHARDS_PER_RANGE)))
        )
    return stages


def _compute_global_counts(
    requests: DataFrame, stages: Sequence[_ShuffleStage]
) -> DataFrame:
    """Return the corpus-wide counts for the hashes in each request sent to the first of ``stages``."""
    received = requests.groupBy("receiver")
    if len(stages) == 1:
        return received.applyInArrow(_count_range, _REPLY_SCHEMA)
    replies = _compute_global_counts(
        received.applyInArrow(
            lambda table: _forward_counts(*stages[:2], table), _REQUEST_SCHEMA
        ),
        stages[1:],
    )
    return received.cogroup(replies.groupBy("sender")).applyInArrow(
        _relay_replies, _REPLY_SCHEMA
    )


def _send_shingles(n_words: int, hop: _ShuffleStage, batches: Batches) -> Batches:
    for batch in batches:
        for shard_id, texts in zip(batch["shard"].to_pylist(), batch["texts"]):
            shingles = extract_shingles(texts.values, n_words)
            if len(shingles.hashes):
                yield _partition_by_hash_range(
                    hop,
                    shard_id,
                    shard_id,
                    shingles.hashes,
                    np.bincount(shingles.shingle),
                )


def _forward_counts(
    prev_hop: _ShuffleStage, hop: _ShuffleStage, received: pa.Table
) -> pa.Table:
    receiver_id, (hashes, counts, _) = received["receiver"][0].as_py(), _merge_counts(
        received
    )
    return pa.table(
        _partition_by_hash_range(
            hop, receiver_id, receiver_id // prev_hop.n_ranges, hashes, counts
        )
    )


def _partition_by_hash_range(
    hop: _ShuffleStage,
    sender: int,
    group_id: int,
    hashes: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    hash_range = ((hashes >> 32) * hop.n_ranges >> 32).astype(np.int64)
    starts = runs(hash_range)[0]
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "receiver": group_id % hop.n_groups * hop.n_ranges + hash_range[starts],
            "hashes": [_packed(chunk) for chunk in np.split(hashes, starts[1:])],
            "counts": [
                _packed(chunk)
                for chunk in np.split(counts.astype(np.uint32), starts[1:])
            ],
        }
    )


def _count_range(received: pa.Table) -> pa.Table:
    _, totals, indices_by_row = _merge_counts(received)
    return _build_replies(received, totals.astype(np.float32), indices_by_row)


def _relay_replies(received: pa.Table, answers: pa.Table) -> pa.Table:
    totals = [
        _unpack_array(chunk, np.float32)
        for chunk in answers.sort_by("receiver")["counts"].to_pylist()
    ]
    return _build_replies(received, np.concatenate(totals), _merge_counts(received)[2])


def _merge_counts(
    received: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct hashes across all rows, their summed counts, and each row's indices into them."""
    hashes = [
        _unpack_array(chunk, np.uint64) for chunk in received["hashes"].to_pylist()
    ]
    counts = np.concatenate(
        [_unpack_array(chunk, np.uint32) for chunk in received["counts"].to_pylist()]
    )
    unique_hashes, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    return (
        unique_hashes,
        np.bincount(inverse, counts),
        np.split(inverse, np.cumsum([*map(len, hashes)])[:-1]),
    )


def _build_replies(
    received: pa.Table, totals: np.ndarray, indices_by_row: list[np.ndarray]
) -> pa.Table:
    counts = pa.array([_packed(totals[indices]) for indices in indices_by_row])
    return received.select(["sender", "receiver"]).append_column("counts", counts)


def _packed(values: np.ndarray) -> bytes:
    """Serialize with byte-stream-split encoding so that sorted or small values compress well in a shuffle."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack_array(packed: bytes, kind: type) -> np.ndarray:
    return (
        np.frombuffer(packed, np.uint8)
        .reshape(np.dtype(kind).itemsize, -1)
        .T.ravel()
        .view(kind)
    )
