import random
from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
import pytest

from plinth.llm.best_fit import pack_best_fit
from plinth.llm.packing import assemble_sequences, pack_documents
from plinth.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    to_multiset,
    frame,
    make_edge_case_documents,
    tokenize_text,
    unpacked,
)

TOKENIZER = "word_bpe_49k.json"
RNG = random.Random(0)
LENGTH_DISTRIBUTIONS = {
    "uniform": [RNG.randint(1, 200) for _ in range(2000)],
    "one hot length": [7] * 3000 + [RNG.randint(30, 130) for _ in range(300)],
    "wide gaps for small items": [101] * 50 + [1] * 4000 + [90],
    "one item": [3],
}


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_tightly_packed(chunks, capacity):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.01 * count_best_fit_bins([chunk.length for chunk in chunks], capacity) + 1
    )


@pytest.mark.parametrize("name", LENGTH_DISTRIBUTIONS)
def test_bin_count_is_close_to_sequential_best_fit(spark, name):
    items_df = frame(
        spark,
        enumerate(LENGTH_DISTRIBUTIONS[name]),
        pa.schema({"item": pa.int64(), "length": pa.int64()}),
        clashing=False,
    )
    placements = pack_best_fit(items_df, 200).rows.join(items_df, "item").collect()
    assert sorted(row.item for row in placements) == list(
        range(len(LENGTH_DISTRIBUTIONS[name]))
    )
    assert_tightly_packed(placements, 200)


def test_splits_only_long_documents_and_preserves_all_tokens(
    spark, sample_documents, no_broadcasts
):
    rows = sample_documents + make_edge_case_documents()
    packed_df = pack_documents(frame(spark, rows), resolve_tokenizer_path(TOKENIZER), 0)
    chunks = packed_df.collect()
    encoded = [(row[0], tokenize_text(TOKENIZER, row[1], 0)) for row in rows]
    expected = (
        (doc_id, i // 2048, i, ids[i : i + 2048])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 2048)
    )
    assert to_multiset(
        (row.doc_id, row.piece, row.start, unpacked(row.ids)) for row in chunks
    ) == to_multiset(expected)
    assert_tightly_packed(chunks, 2048)
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == unpacked(row.ids)
        for row in chunks
    )


def test_empty_input(spark):
    assert (
        pack_documents(frame(spark, []), resolve_tokenizer_path(TOKENIZER), 0).count()
        == 0
    )
