"""Python workers process data in bounded memory and release it afterwards."""

import gzip
import random
import re
import sqlite3
import tracemalloc
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from plinth.functions.batch import releasing
from plinth.kernels import clip, mvt
from plinth.sources.decoding import Source
from plinth.sources.geopackage import GEOPACKAGE


def test_task_releases_freed_memory_to_os():
    def get_resident_bytes():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            << 10
        )

    def task(batches):
        buffers = [b"x" * 50_000 for _ in range(3000)]
        retained_buffers.extend(buffers[::50])
        rss_peaks.append(get_resident_bytes())
        yield from batches

    retained_buffers, rss_peaks = [], []
    assert list(releasing(task)(iter("ab"))) == ["a", "b"]
    assert get_resident_bytes() < rss_peaks[0] - (100 << 20)


def test_geopackage_connection_closes_when_reader_is_deleted(tmp_path):
    with closing(sqlite3.connect(tmp_path / "empty.gpkg")) as connection:
        connection.execute("CREATE TABLE gpkg_contents (data_type TEXT)")
    reader = GEOPACKAGE.open(
        Source.at(str(tmp_path / "empty.gpkg"), 1 << 20, str(tmp_path))
    )
    assert reader.facts()["is_empty"]
    connection = reader.database
    del reader
    with pytest.raises(sqlite3.ProgrammingError, match="closed"):
        connection.execute("SELECT 1")


def test_arrow_batch_size_is_bounded_for_large_rows(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    files_df = spark.range(40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS content"
    )
    batch_sizes = [
        row.n_bytes
        for row in files_df.mapInArrow(measure_batch_sizes, "n_bytes bigint").collect()
    ]
    assert sum(batch_sizes) >= 40_000_000 and max(batch_sizes) < 12 << 20


def test_decoding_dense_tile_has_bounded_memory_overhead():
    squares = clip.make_centred_squares(
        *np.random.default_rng(0).uniform(0, 4096, (2, 200_000)), 2
    )
    commands = mvt.encode_commands(squares)
    tracemalloc.start()
    try:
        shapes, (current_bytes, peak_bytes) = (
            mvt.decode_commands(commands),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert mvt.encode_commands(shapes) == commands and peak_bytes < 3 * current_bytes


def test_text_cleaning_and_packing_release_worker_memory(spark, monkeypatch):
    # Synthetic documents, each with one shared line and one unique line.
    text_expr = "format_string('A line that every document of the test has.\\nThis one is number %s.', md5(string(id)))"
    docs_df = spark.range(6).selectExpr("id AS doc_id", f"{text_expr} AS text")
    original_map_in_arrow = type(docs_df).mapInArrow
    captured_funcs = []

    def spy_map_in_arrow(df, func, *args):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, *args)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    for stage in (
        corpus_pipeline.remove_repeated_lines,
        corpus_pipeline.pack_sequences,
    ):
        captured_funcs.clear()
        assert stage(spark, docs_df, "").count() == 6
        assert {getattr(func, "__code__", None) for func in captured_funcs} == {
            releasing(iter).__code__
        }
