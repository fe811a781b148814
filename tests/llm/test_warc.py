import base64
import hashlib
import io
import random
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from plinth.llm import jobs
from plinth.llm.warc import read_archives, resolve_revisits, write_archives
from plinth.llm.warc_records import (
    InvalidArchive,
    Record,
    parse_record,
    find_split_offsets,
    read_records,
    serialize_record,
)
from tests.llm.support import to_multiset, frame, generate_text

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
# Synthetic pages. One mimics a WARC record header in its URL, another in its payload.
ROWS = [
    *(
        (i, f"http://example.com/{i}", f"<p>{generate_text(min(i, 60), 90)}</p>")
        for i in range(100)
    ),
    (100, None, None),
    (101, "", ""),
    (102, "http://example.com/é x\r\nWARC-Type: revisit", "漢字"),
    (103, "http://example.com/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (104, "http://example.com/long", generate_text("long", 100_000)),
    *[(105, "http://example.com/thrice", "repeated row")] * 3,
    (None, "http://example.com/no-id", "漢字"),
]
# A handwritten record that simulates output from another WARC writer.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    b"Note: folded\r\n over\r\nWARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def reference_records(rows, min_bytes):
    payloads = [(html or "").encode() for _, _, html in rows]
    for i, payload in enumerate(payloads):
        canonical_index = max(
            (j for j, candidate in enumerate(payloads) if candidate == payload),
            key=lambda j: rows[j][0] or -1,
        )
        type_and_ref = (
            ("response", None)
            if i == canonical_index or len(payload) < min_bytes
            else ("revisit", rows[canonical_index][0])
        )
        yield rows[i][0], len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.parametrize("min_bytes", [0, 13])
def test_round_trip(spark, tmp_path, no_broadcasts, min_bytes):
    archive_dir = tmp_path / "with space"
    files = write_archives(
        frame(spark, ROWS, PAGE_SCHEMA), str(archive_dir), min_bytes, file_bytes=5000
    ).collect()
    assert sum(file.n_records for file in files) == len(ROWS) and len(files) > 4
    records = read_archives(spark, str(archive_dir), part_bytes=1000)
    resolved_df = resolve_revisits(records).selectExpr(
        "page_id",
        "payload_bytes",
        "substr(payload_digest, 6)",
        "record_type",
        "refers_to",
    )
    assert to_multiset(resolved_df.collect()) == to_multiset(
        reference_records(ROWS, min_bytes)
    )
    records = records.collect()
    assert {row.payload.decode() for row in records} == {
        html or "" for _, _, html in ROWS
    }
    assert len({row.record_id for row in records}) == len(ROWS)

    content = (archive_dir / files[0].file).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    remaining, n_frames = content[8 + size :], 0
    while remaining:
        decoder = zstandard.ZstdDecompressor(dictionary).decompressobj()
        assert decoder.decompress(remaining).startswith(b"WARC/1.1\r\n")
        remaining = decoder.unused_data
        n_frames = n_frames + 1
    assert (magic, n_frames) == (0x184D2A5D, files[0].n_records)


def test_job_matches_reference_on_sample_pages(spark, samples):
    data_dir = str(samples / "sf0.001")
    assert to_multiset(jobs.archive_pages(spark, data_dir).collect()) == to_multiset(
        reference_records(jobs.load(spark, data_dir, "pages").collect(), 0)
    )


# The records and files below are deliberately corrupted.
@pytest.mark.parametrize(
    "old, new",
    [
        (b"1.0", b"9.9"),
        (b"Length: 5", b"Length: 6"),
        (b"Length: 5", b"Length: x"),
        (b"WARC-Date", b"Date"),
        (b"hello", b"jello"),
        (b"hello\r\n", b"hello"),
        (b"Note:", b"Note"),
        (b"resource", b"response"),
    ],
)
def test_rejects_malformed_records(old, new):
    assert (
        parse_record(RECORD).payload == b"hello"
        and parse_record(RECORD).headers["note"] == "folded over"
    )
    with pytest.raises(InvalidArchive):
        parse_record(RECORD.replace(old, new))


def test_uncompressed_dictionary_skippable_frames_truncation_and_size_limit():
    rng = random.Random(0)
    dictionary = zstandard.train_dictionary(
        1000, [RECORD + rng.randbytes(20) for _ in range(100)]
    )
    compressed = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    content = (
        struct.pack("<II", 0x184D2A5D, len(dictionary))
        + dictionary.as_bytes()
        + compressed
    )
    content += struct.pack("<II", 0x184D2A50, 2) + b"ab" + compressed
    for n_truncated in range(len(compressed)):
        result_types = [
            type(record)
            for _, record in read_records(
                io.BytesIO(content[: len(content) - n_truncated]), 10_000
            )
        ]
        assert result_types == [Record, InvalidArchive if n_truncated else Record]
    [(_, size_error)] = read_records(
        io.BytesIO(zstandard.compress(bytes(1 << 20))), 10_000
    )
    assert "exceeds" in str(size_error)


def test_corrupt_record_raises_in_strict_mode_and_is_flagged_otherwise(spark, tmp_path):
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    (tmp_path / "a.warc.zst").write_bytes(
        compressed + compressed[:-4] + b"oops" + compressed
    )
    actual = (
        read_archives(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    )
    assert [(row.offset // len(compressed), row.error is None) for row in actual] == [
        (0, True),
        (1, False),
        (2, True),
    ]
    with pytest.raises(PythonException, match="a.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_file_splits_yield_each_record_and_error_exactly_once(spark, tmp_path):
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    noise = random.Random(0).randbytes(300_000)
    nested = zstandard.compress(
        serialize_record(parse_record(RECORD).headers, noise + compressed)
    )
    content = (
        compressed * 30
        + nested
        + compressed[:-4]
        + b"oops"
        + compressed * 30
        + b"not a frame"
        + compressed
    )
    assert (
        compressed in nested
        and len(find_split_offsets(io.BytesIO(content), 500, 1 << 20)) > 10
    )
    (tmp_path / "a.warc.zst").write_bytes(content)
    (tmp_path / "b.warc.zst").write_bytes(compressed * 10)
    unsplit_result, *split_results = (
        to_multiset(
            read_archives(spark, str(tmp_path), False, False, part_bytes=size).collect()
        )
        for size in (1 << 20, 500, 1)
    )
    assert unsplit_result.total() == 73 and split_results == [
        unsplit_result,
        unsplit_result,
    ]


def test_empty_input(spark, tmp_path):
    assert (
        write_archives(frame(spark, [], PAGE_SCHEMA), str(tmp_path / "out")).count()
        == 0
    )
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).count() == 0
