"""Pack documents into training sequences, splitting only those longer than a sequence (Ding et al., 2024)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import Batches, split_batches_by_size, releasing
from plinth.kernels.ragged import parent_indices, concat_ranges
from plinth.llm.arrays import to_binary_array
from plinth.llm.best_fit import pack_best_fit
from plinth.llm.documents import as_documents
from plinth.llm.steps import save
from plinth.llm.tokenization import BATCH_BYTES, Encoder

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BYTES_PER_RESULT = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and assign their pieces to sequences using best-fit bin packing.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (token offset in the document),
    ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Each text is encoded in full with the ``tokenizer`` file and terminated with ``end_id``. Documents
    longer than ``capacity`` are split into full-length pieces and a remainder. ``ids`` holds token ids
    as little-endian uint32. Pieces in a sequence are contiguous from offset 0. Bin packing uses only
    their lengths, so it does not shuffle token ids.

    A null or empty text encodes to just ``end_id``. Rows with null or duplicate ids are packed too,
    and pieces of equal length are placed in input order. Other columns are ignored, and empty input
    produces no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    normalized_df = as_documents(docs, id_col, text_col).select("doc_id", "text")
    tokenize_fn = releasing(
        partial(
            _tokenize_and_split,
            Encoder.from_file(docs.sparkSession, tokenizer, end_id),
            capacity,
        )
    )
    pieces = save(
        normalized_df.mapInArrow(tokenize_fn, _PIECES_SCHEMA).withColumn(
            "item", F.monotonically_increasing_id()
        )
    ).rows
    return pieces.join(
        pack_best_fit(pieces.select("item", "length"), capacity).for_join(), "item"
    ).drop("item")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_split(encoder: Encoder, capacity: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        token_ids, token_counts = encoder.encode(batch["text"])
        n_pieces = -(-token_counts // capacity)
        doc_idx = parent_indices(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
        pieces = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths),
        }
        yield from split_batches_by_size(
            [pa.record_batch(pieces)], "ids", _BYTES_PER_RESULT
        )
