"""Corpus-wide line deduplication by exact match and edit distance.

Near duplicates are found with a partition-based similarity join (Li, Deng, Wang and Feng, "Pass-Join",
2011). Given ``max_edits + 1`` segments of a line, at least one is unchanged by any ``max_edits`` edits.
Each distinct line is therefore indexed by its segments and length class, and probes the classes in
range with the few substrings where an unchanged segment could have shifted. The join runs on hashes;
text is shuffled for verification only for lines that share a bucket.

Lines generated from the same template cause bucket skew. In a skewed bucket, each line is first
compared only with the earliest lines, which resolves those that differ by a counter or a date. The
rest are joined again on new segments after stripping the bucket's common prefix and suffix. Only
buckets that are still skewed after that fall back to blockwise all-pairs comparison.
"""

from collections.abc import Sequence
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from plinth.functions.batch import (
    Batches,
    batch_udf,
    split_batches_by_size,
    byte_lengths,
    find_group_starts,
    numbers,
    releasing,
)
from plinth.kernels.ragged import counts_to_offsets, slices_by_size, iter_range_chunks
from plinth.llm.arrays import (
    to_code_points,
    decode_utf8,
    to_list_array,
    mix64,
    hash_spans,
)
from plinth.llm.buckets import TILE_KEYS, block_count, assign_tiles, map_tiles
from plinth.llm.documents import (
    as_documents,
    digest,
    internal_column_name,
    restore_columns,
    seniority,
)
from plinth.llm.edit_distance import ContentFilter, is_within_edit_distance
from plinth.llm.steps import ScratchSpace, Table, save

_WHITE_SPACE = " \t\n\v\f\r"
_POSITION_FIELD = "place struct<seniority: bigint, version: bigint, line_no: int>"
# Each block of a bucket holds about 1,000 lines, or fewer if the lines are long.
_BLOCK_CHARS, _CHARS_PER_LINE = 2 << 20, 2048
# Spark pushes a rank limit this low below the shuffle, so ranking never moves a whole skewed bucket to one task.
_MAX_EARLIEST_LINES = 500
_BATCH_BYTES = 384 << 10


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 3,
    min_chars: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Returns one row per input row with ``doc_id``, the remaining ``text``, the original ``n_lines``, and
    the counts of removed lines (``n_exact``, ``n_near``).

    Lines are split on ``\\n``, trimmed for comparison, and ordered by document id (nulls last), then by
    position. A line is removed if it equals an earlier line, or if both have at least ``min_chars``
    code points and are within edit distance ``max_edits``. The minimum exists because a few edits change
    the meaning of a short line. Blank lines are kept, and lines are never truncated for comparison.

    Null and empty texts are returned unchanged. Different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and get the same result. Other columns
    are ignored, and empty input returns no rows.
    """
    deduped = _dedup_document_lines(docs, max_edits, min_chars, id_col, text_col)
    return deduped.select(
        "doc_id",
        F.col(internal_column_name(docs, text_col)).alias("text"),
        "n_lines",
        "n_exact",
        "n_near",
    )


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 3,
    min_chars: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` with the text from ``dedup_lines``, dropping rows whose non-blank lines were all duplicates."""
    deduped = _dedup_document_lines(docs, max_edits, min_chars, id_col, text_col)
    return restore_columns(deduped.filter("emptied IS NOT TRUE"), docs)


def _dedup_document_lines(
    docs: DataFrame, max_edits: int, min_chars: int, id_col: str, text_col: str
) -> DataFrame:
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    inputs = as_documents(docs, id_col, text_col)
    inputs = inputs.withColumns(
        {"seniority": seniority("doc_id"), "version": F.xxhash64("text")}
    )
    with ScratchSpace() as scratch:
        removals = save(
            _find_lines_to_remove(_lines(inputs), max_edits, min_chars, scratch)
        )
    split = inputs.join(
        removals.for_join(), ["seniority", "version"], "left"
    ).withColumn("lines", F.split("text", "\n"))
    remaining = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    )
    output_col = internal_column_name(docs, text_col)
    return split.withColumns(
        {
            output_col: F.when(F.isnull("removed"), F.col(output_col)).otherwise(
                F.array_join(remaining, "\n")
            ),
            "n_lines": F.expr("if(text = '', 0L, size(lines))"),
            "n_exact": F.expr("coalesce(array_size(removed) - n_near, 0)"),
            "n_near": F.expr("coalesce(n_near, 0)"),
        }
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Explode into trimmed, non-blank lines with their position (``place``) and count per document (``n_filled``)."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    split = docs.select("seniority", "version", trimmed.alias("lines"))
    counted = split.withColumn(
        "n_filled", F.expr("size(filter(lines, line -> line != ''))")
    )
    lines = counted.select(
        "*", F.posexplode_outer("lines").alias("line_no", "line")
    ).filter("line != ''")
    return lines.select(
        F.struct("seniority", "version", "line_no").alias("place"), "n_filled", "line"
    )


def _find_lines_to_remove(
    lines: DataFrame, max_edits: int, min_chars: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``removed`` line numbers, ``n_near`` and an ``emptied`` flag for each document with lines to drop."""
    with_digest = lines.withColumn("digest", digest("line"))
    occurrences = scratch.save(
        _with_segment_buckets(
            with_digest, max_edits, min_chars, ["place", "n_filled", "digest"]
        )
    ).rows
    earliest = F.min(F.struct("place", "n_filled", "n_chars", "buckets")).alias(
        "earliest"
    )
    distinct = occurrences.groupBy("digest").agg(
        earliest, F.count("*").alias("n_copies")
    )
    distinct = scratch.save(
        distinct.select(
            "earliest.*", F.expr("if(n_copies > 1, digest, NULL) AS digest")
        )
    ).rows

    duplicate_digests = scratch.save(
        distinct.filter("digest IS NOT NULL").selectExpr("digest", "place AS earliest")
    )
    exact_duplicates = occurrences.join(duplicate_digests.for_join(), "digest").filter(
        "place != earliest"
    )
    near_duplicates = _find_near_duplicates(distinct, lines, max_edits, scratch)
    removals = exact_duplicates.selectExpr("place.*", "n_filled", "false AS near")
    removals = removals.union(
        near_duplicates.selectExpr("place.*", "n_filled", "true AS near")
    )
    return removals.groupBy("seniority", "version").agg(
        F.expr("collect_set(line_no) AS removed"),
        F.expr("count_if(near) AS n_near"),
        F.expr("size(collect_set(line_no)) = max(n_filled) AS emptied"),
    )


def _find_near_duplicates(
    distinct: DataFrame, lines: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct lines that are within ``max_edits`` of an earlier line."""
    entries = _find_candidate_entries(
        distinct.selectExpr("*", "true AS indexed", "true AS probing"),
        max_edits,
        scratch,
    )
    skewed_buckets = _find_skewed_buckets(entries.rows, scratch)
    positions = scratch.save(entries.rows.select("place").distinct())
    # Deduplicate so that duplicate input rows do not add the same line to a bucket more than once.
    candidates = lines.join(positions.for_join(), "place", "left_semi").distinct()
    members = candidates.join(entries.rows, "place").join(
        skewed_buckets.for_join(), "bucket", "left"
    )
    if not skewed_buckets.n_rows:
        return _find_matching_lines(members, max_edits).distinct()

    members = scratch.save(members).rows
    skewed = members.filter("probing_load IS NOT NULL")
    first_pass = members.filter("probing_load IS NULL").unionByName(
        _index_earliest_only(skewed, scratch)
    )
    first_pass_matches = scratch.save(
        _find_matching_lines(first_pass, max_edits).distinct()
    )

    skewed = skewed.join(
        first_pass_matches.for_join().selectExpr("place", "true AS settled"),
        "place",
        "left",
    )
    stripped = _rehash_without_affixes(
        skewed.withColumn("probing", F.isnull("settled")), max_edits, scratch
    )
    entries = _find_candidate_entries(stripped, max_edits, scratch, "template")
    members = stripped.select("template", "place", "n_filled", "line").join(
        entries.for_join(), ["template", "place"]
    )
    members = members.join(
        _find_skewed_buckets(entries.rows, scratch).for_join(), "bucket", "left"
    )
    return first_pass_matches.rows.union(
        _find_matching_lines(members, max_edits)
    ).distinct()


def _index_earliest_only(skewed: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the members of skewed buckets with only the earliest lines, at most one block, still ``indexed``."""
    window = Window.partitionBy("bucket").orderBy("place")
    ranked = (
        skewed.filter("indexed")
        .withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= _MAX_EARLIEST_LINES)
    )
    earliest = ranked.select(
        "bucket", "place", (F.sum("load").over(window) <= _BLOCK_CHARS).alias("indexed")
    )
    flagged = skewed.drop("indexed").join(
        scratch.save(earliest).for_join(), ["bucket", "place"], "left"
    )
    return flagged.fillna({"indexed": False}).withColumn("indexed_load", F.lit(0))


def _find_candidate_entries(
    hashed: DataFrame, max_edits: int, scratch: ScratchSpace, *group_cols: str
) -> Table:
    """Return one row per line and bucket, for buckets that contain a probing line and another, indexed line."""
    entries = hashed.select(
        "*", F.posexplode("buckets").alias("number", "segment")
    ).selectExpr(
        *group_cols,
        "place",
        f"xxhash64({', '.join(['segment', *group_cols])}) AS bucket",
        f"indexed AND number <= {max_edits} AS indexed",
        "probing",
        f"n_chars + {_CHARS_PER_LINE} AS load",
    )
    entries = entries.filter("indexed OR probing")
    buckets = entries.groupBy("bucket").agg(
        F.expr("count(*) > 1 AND bool_or(indexed) AND bool_or(probing) AS shared")
    )
    return scratch.save(
        entries.join(
            scratch.save(buckets.filter("shared").select("bucket")).for_join(), "bucket"
        )
    )


def _find_skewed_buckets(entries: DataFrame, scratch: ScratchSpace) -> Table:
    loads = (
        F.expr(f"sum(if({side}, load, 0)) AS {side}_load")
        for side in ("indexed", "probing")
    )
    return scratch.save(
        entries.groupBy("bucket")
        .agg(*loads)
        .filter(F.greatest("indexed_load", "probing_load") > _BLOCK_CHARS)
    )


def _rehash_without_affixes(
    skewed: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Strip each bucket's common prefix and suffix (its ``template``) from its lines and rehash them."""
    extremes = (
        agg_fn(text)
        for text in (F.col("line"), F.reverse("line"))
        for agg_fn in (F.min, F.max)
    )
    affixes = skewed.groupBy("bucket").agg(
        F.array(*extremes).alias("extremes"), F.min(F.length("line")).alias("shortest")
    )
    affixes = scratch.save(
        affixes.select("bucket", _common_ends("extremes", "shortest").alias("ends"))
    )
    strip_sql = "substring(line, length(ends[0]) + 1, length(line) - length(ends[0]) - length(ends[1])) AS line"
    stripped = (
        skewed.join(affixes.for_join(), "bucket")
        .groupBy(
            F.xxhash64("ends").alias("template"), "place", "n_filled", F.expr(strip_sql)
        )
        .agg(
            F.bool_or("indexed").alias("indexed"), F.bool_or("probing").alias("probing")
        )
    )
    return scratch.save(
        _with_segment_buckets(stripped, max_edits, 0, stripped.columns)
    ).rows


@batch_udf(pa.list_(pa.string()))
def _common_ends(extremes: pa.Array, shortest: pa.Array) -> pa.Array:
    """Return the common prefix and reversed common suffix, given the min and max of the lines and reversed lines."""

    def get_affixes(bounds: list[str], min_length: int) -> list[str]:
        prefix = commonprefix(bounds[:2])
        return [prefix, commonprefix(bounds[2:])[: min_length - len(prefix)]]

    return pa.array(
        map(get_affixes, extremes.to_pylist(), shortest.to_pylist()),
        pa.list_(pa.string()),
    )


def _find_matching_lines(members: DataFrame, max_edits: int) -> DataFrame:
    """Return the probing lines that are within ``max_edits`` of an earlier indexed line in the same bucket."""
    tiles = assign_tiles(
        members,
        F.xxhash64("place"),
        left=F.col("indexed"),
        left_blocks=block_count("indexed_load", _BLOCK_CHARS),
        right=F.col("probing"),
        right_blocks=block_count("probing_load", _BLOCK_CHARS),
    )
    tiles = tiles.select(*TILE_KEYS, "on_left", "on_right", "place", "n_filled", "line")
    return map_tiles(
        tiles,
        partial(_verify_tiles, max_edits),
        f"{_POSITION_FIELD}, n_filled int",
        order=["place"],
    )


def _with_segment_buckets(
    lines: DataFrame, max_edits: int, min_chars: int, kept: Sequence[str]
) -> DataFrame:
    """Select the ``kept`` columns and add each line's ``n_chars`` and ``buckets`` (see ``compute_segment_buckets``)."""
    schema = (
        lines.select(*kept)
        .schema.toNullable()
        .add("n_chars", "long")
        .add("buckets", ArrayType(LongType()))
    )
    return lines.mapInArrow(
        releasing(partial(_hash_lines, max_edits, min_chars, kept)), schema
    )


def _hash_lines(
    max_edits: int, min_chars: int, kept: Sequence[str], batches: Batches
) -> Batches:
    for batch in split_batches_by_size(batches, "line", _BATCH_BYTES):
        lines = decode_utf8(batch["line"])
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        buckets = compute_segment_buckets(
            to_code_points(lines), lengths, max_edits, min_chars
        )
        yield batch.select(kept).append_column(
            "n_chars", pa.array(lengths)
        ).append_column("buckets", buckets)


def compute_segment_buckets(
    code_points: np.ndarray, lengths: np.ndarray, max_edits: int, min_chars: int
) -> pa.Array:
    """Return each line's ``max_edits + 1`` index buckets, one per segment, followed by its extra probe buckets.

    Half of the segments are aligned to the start of the line and half to the end, with a fixed width
    per length class. If two lines match, at least one segment is unchanged and has shifted by no more
    positions than there are segments between it and the end it is aligned to.
    """
    bounds = _length_class_bounds(min_chars, lengths.max() + max_edits, max_edits)
    current, lower, upper = (
        np.searchsorted(bounds, lengths + delta, "right") - 1
        for delta in (0, -max_edits, max_edits)
    )
    neighbour = np.where(upper != current, upper, np.where(lower != current, lower, -1))
    classes = np.stack([current, np.where(current < 0, -1, neighbour)], axis=1)[
        :, :, None
    ]

    edge_offset = [
        min(segment, max_edits - segment) for segment in range(max_edits + 1)
    ]
    probes = [
        (segment, n, shift)
        for segment, n in enumerate(edge_offset)
        for shift in range(-n, n + 1)
    ]
    segment, edge_offset, shift = np.array(
        sorted(probes, key=lambda probe: probe[2] != 0)
    ).T
    width = bounds[classes] // (max_edits + 1)
    length = lengths[:, None, None]
    start = (
        np.where(
            2 * segment <= max_edits,
            edge_offset * width,
            length - (edge_offset + 1) * width,
        )
        + shift
    )
    valid = (classes >= 0) & (start >= 0) & (start + width <= length)

    start = start + counts_to_offsets(lengths)[:-1, None, None]
    hashes = hash_spans(code_points, start[valid], (start + width)[valid])
    buckets = hashes ^ mix64((classes * (max_edits + 1) + segment)[valid])
    return to_list_array(buckets.view(np.int64), valid.sum(axis=(1, 2)))


def _length_class_bounds(shortest: int, longest: int, max_edits: int) -> np.ndarray:
    """Return length class lower bounds, spaced so that a line is within ``max_edits`` of at most one other class."""
    bounds = [shortest]
    while bounds[-1] <= longest:
        bounds.append(bounds[-1] + max(2 * max_edits + 2, bounds[-1] // 8))
    return np.array(bounds)


def _verify_tiles(max_edits: int, batch: pa.RecordBatch) -> Batches:
    bounds = np.append(find_group_starts(batch, TILE_KEYS), len(batch))
    for tiles in slices_by_size(
        np.diff(counts_to_offsets(byte_lengths(batch["line"]))[bounds]), _BATCH_BYTES
    ):
        chunk = batch[bounds[tiles.start] : bounds[tiles.stop]]
        yield chunk.select(["place", "n_filled"]).filter(
            _has_earlier_match(chunk, max_edits)
        )


def _has_earlier_match(batch: pa.RecordBatch, max_edits: int) -> np.ndarray:
    """Compare each probing line with its tile's earlier indexed lines in growing chunks until one matches."""
    lines = decode_utf8(batch["line"])
    tile_starts = find_group_starts(batch, TILE_KEYS)
    prefilter = ContentFilter(lines, max_edits)
    matched = np.zeros(len(batch), bool)
    indexed, probing = (
        np.flatnonzero(numbers(batch[side])) for side in ("on_left", "on_right")
    )
    cursors = np.searchsorted(
        indexed, tile_starts[np.searchsorted(tile_starts, probing, "right") - 1]
    )
    stops = np.searchsorted(indexed, probing)
    chunk_size = 2
    while (pending := (cursors < stops) & ~matched[probing]).any():
        probing, cursors, stops = probing[pending], cursors[pending], stops[pending]
        for probe, candidate in iter_range_chunks(
            cursors, np.minimum(stops - cursors, chunk_size)
        ):
            for i, j in zip(
                *(
                    side.tolist()
                    for side in prefilter.passing(probing[probe], indexed[candidate])
                )
            ):
                # A periodic line can hit its own bucket through several probes, so exclude self-matches.
                if not matched[i] and lines[i] != lines[j]:
                    matched[i] = is_within_edit_distance(lines[i], lines[j], max_edits)
        cursors = cursors + chunk_size
        chunk_size = chunk_size * 4
    return matched
