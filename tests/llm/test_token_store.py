import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plinth.llm import jobs
from plinth.llm.token_store import (
    CorruptStoreError,
    ShardReader,
    read_tokens,
    write_tokens,
)
from plinth.llm.tokenization import Encoder, resolve_tokenizer_path
from plinth.session import settings as session_settings
from tests.llm.support import (
    to_multiset,
    frame,
    make_edge_case_documents,
    tokenize_text,
    unpacked,
)

TOKENIZER = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"abZ1.,×ß'\n\n\r\t\xa0 ́\x85\x1cé漢🙂Σ",
    " ",
    " ",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = Encoder.from_file(spark, resolve_tokenizer_path(name), 7)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            tuple(token_ids) for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == [tokenize_text(name, text, 7) for text in texts]

    assert_matches_reference()


def test_round_trip_ordering_lookup_and_corruption_detection(
    spark, tmp_path, sample_documents
):
    rows = sample_documents + make_edge_case_documents()
    store_path = str(tmp_path / "store")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            write_tokens(
                frame(spark, rows), store_path, resolve_tokenizer_path(TOKENIZER), 2
            ).count()
            > 1
        )
    actual = read_tokens(spark, store_path).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, unpacked(row.ids)) for row in actual
    ) == to_multiset((row[0], tokenize_text(TOKENIZER, row[1], 2)) for row in rows)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) // 4 for row in actual[:-1]), initial=0)
    )
    assert sum(row.stored_bytes for row in actual) < 1.5 * sum(
        row.n_tokens for row in actual
    )
    assert read_tokens(spark, store_path, doc_id=9007).collect() == [
        row for row in actual if row.doc_id == 9007
    ]

    # The shard and the dictionary are deliberately corrupted.
    dictionary, shard = (
        path.read_bytes()
        for path in (
            tmp_path / "store/dictionary.zdict",
            min(tmp_path.glob("store/shards/*")),
        )
    )
    assert dictionary
    for shard_bytes, dictionary_bytes in [
        (shard, dictionary[:-1]),
        (shard[:-9], dictionary),
        (shard[:-9] + bytes(9), dictionary),
        (b"x" * 99, dictionary),
    ]:
        with pytest.raises(CorruptStoreError):
            ShardReader(pa.BufferReader(shard_bytes), dictionary_bytes).ids(slice(None))


def test_job_reports_checksums(spark, samples, sample_documents):
    tokens_by_doc = {
        row[0]: tokenize_text(TOKENIZER, row[1], 2) for row in sample_documents
    }
    actual = (
        jobs.store_tokens(spark, str(samples / "sf0.001"))
        .select("doc_id", "n_tokens", "ids_crc32")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, len(tokens), zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)))
        for doc_id, tokens in tokens_by_doc.items()
    )


@pytest.mark.parametrize("rows", [[], [(1, "tiny")]])
def test_round_trip_with_large_token_ids_and_input_too_small_for_dictionary(
    spark, tmp_path, rows
):
    write_tokens(
        frame(spark, rows),
        str(tmp_path / "store"),
        resolve_tokenizer_path(TOKENIZER),
        70_000,
    )
    actual = read_tokens(spark, str(tmp_path / "store")).collect()
    assert [unpacked(row.ids) for row in actual] == [
        tokenize_text(TOKENIZER, text, 70_000) for _, text in rows
    ]
