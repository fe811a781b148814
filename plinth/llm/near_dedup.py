"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

A shingle that occurs ``tf`` times in a text and in ``df`` of ``N`` distinct texts has weight
``(1 + ln tf) * (1 + ln((N + 1) / df) / ln(N + 1))``. The IDF factor is bounded between 1 and 2. With
unbounded IDF, the shingles of a text with thousands of near-duplicates would be outweighed by each
copy's unique edits, so the most duplicated texts would go undetected.

Consistent weighted samples are banded into LSH buckets, and texts that share a bucket are linked if
their exact weighted Jaccard similarity meets the threshold.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import Batches, numbers
from plinth.kernels.binary import to_buffers
from plinth.kernels.ragged import parent_indices, concat_ranges
from plinth.llm.arrays import to_binary_array, to_list_array, mix64
from plinth.llm.buckets import (
    TILE_KEYS,
    block_count,
    assign_tiles,
    map_tiles,
    iter_multi_member_tiles,
)
from plinth.llm.documents import (
    as_documents,
    digest,
    restore_columns,
    replicate_rows,
    seniority,
)
from plinth.llm.shingles import Shingles, map_shards_with_frequencies
from plinth.llm.steps import ScratchSpace, save
from plinth.llm.weighted_sampling import weighted_samples
from plinth.operators.components import connected_components, label_local_components

_SKETCH_SCHEMA = "digest binary, buckets array<bigint>, load bigint, total double, elements binary, weights binary"
_VECTOR_COLUMNS = ("total", "elements", "weights")
# Each block of a bucket holds about a thousand texts, or fewer if they are long.
_BLOCK_ELEMENTS, _ELEMENTS_PER_TEXT = 1 << 20, 512
_ELEMENTS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings. The defaults miss 0.2% of pairs at similarity 0.8 and 0.01% at 0.85."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 20
    samples_per_band: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.samples_per_band) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and shingles and bands must not be empty"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each input row to a near-duplicate group.

    Returns ``doc_id``, ``group_id`` (the smallest id in its connected component), ``group_size`` and ``kept``.

    Identical texts always share a group, and null text is treated as empty. A text with no words only
    matches identical texts, a text shorter than a shingle forms a single shingle, and long texts are
    not truncated. Exactly one row per group is kept, even with duplicate or null ids: the one with
    the smallest id, nulls last. Other columns are ignored, and empty input produces no rows.
    """
    with ScratchSpace() as scratch:
        return save(
            _assign_groups(
                as_documents(docs, id_col, text_col), similarity, scratch
            ).drop("digest")
        ).rows


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` marks as kept, with all original columns."""
    normalized_df = as_documents(docs, id_col, text_col)
    keyed_df = normalized_df.withColumn(
        "key", F.struct("doc_id", digest("text").alias("digest"))
    )
    with ScratchSpace() as scratch:
        copy_counts = _assign_groups(normalized_df, similarity, scratch).selectExpr(
            "struct(doc_id, digest) AS key", "int(kept) AS copies"
        )
        return restore_columns(replicate_rows(keyed_df, copy_counts), docs)


def _assign_groups(
    normalized_df: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    metadata_df = normalized_df.select(
        "doc_id",
        digest("text").alias("digest"),
        F.octet_length("text").alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    members = scratch.save(metadata_df).rows
    representative = F.min(
        F.struct(seniority("doc_id").alias("seniority"), "digest", "row", "doc_id")
    ).alias("first")
    texts = members.groupBy("digest").agg(
        representative, F.count("*").alias("n_rows"), F.max("size").alias("size")
    )
    texts = scratch.save(texts, size=F.sum("size"))

    sketch_fn = partial(_sketch_shard, similarity, texts.n_rows)
    sketches = map_shards_with_frequencies(
        normalized_df,
        texts.totals["size"],
        similarity.shingle_words,
        sketch_fn,
        _SKETCH_SCHEMA,
    )
    node_columns = {
        "node": F.monotonically_increasing_id(),
        "draw": F.xxhash64("digest"),
    }
    sketches = scratch.save(sketches.withColumns(node_columns)).rows
    components = sketches.select("node", "digest").join(
        _find_components(sketches, similarity.threshold, scratch), "node"
    )

    duplicates = texts.rows.join(components, "digest", "left").filter(
        "n_rows > 1 OR component IS NOT NULL"
    )
    duplicates = scratch.save(
        duplicates.withColumn(
            "class",
            F.expr("struct(component, if(component IS NULL, digest, NULL) AS digest)"),
        )
    )
    groups = duplicates.rows.groupBy("class").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
    )
    group_by_digest = (
        duplicates.rows.select("class", "digest")
        .join(scratch.save(groups).for_join(), "class")
        .drop("class")
    )
    return members.join(
        scratch.save(group_by_digest).for_join(), "digest", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(first.doc_id, doc_id) AS group_id",
        "coalesce(n_rows, 1) AS group_size",
        "coalesce(first.row = row, true) AS kept",
        "digest",
    )


def _find_components(
    sketches: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return the connected ``component`` of each linked ``node``.

    Near-duplicates share most of their buckets, so the first pass only compares texts assigned to the
    same leader block. This links nearly all of a group in linear time, regardless of its size. A
    second pass handles unresolved buckets, so every pair in a bucket is compared or already connected.
    """
    bucket_entries = sketches.select(
        "node", "draw", "load", F.explode("buckets").alias("bucket")
    )
    leaders = bucket_entries.groupBy("bucket").agg(
        F.min("draw").alias("leader"), F.count("*").alias("n_texts")
    )
    leaders = scratch.save(leaders.filter("n_texts > 1").drop("n_texts"))
    bucket_entries = bucket_entries.join(leaders.for_join(), "bucket")

    blocks = scratch.save(_assign_leader_blocks(bucket_entries, scratch))
    leader_tiles = sketches.join(blocks.for_join(), "node").selectExpr(
        "explode(blocks) AS bucket",
        "0 AS tile",
        "true AS on_left",
        "true AS on_right",
        "node",
        *_VECTOR_COLUMNS
    )
    labels = scratch.save(connected_components(_find_links(leader_tiles, threshold)))

    assignments = blocks.rows.join(labels.for_join(), "node", "left")
    assignments = assignments.selectExpr(
        "node", "blocks[0] AS block", "coalesce(component, node) AS component"
    )
    bucket_entries = bucket_entries.join(scratch.save(assignments).for_join(), "node")
    unresolved_buckets = scratch.save(_find_unresolved_buckets(bucket_entries))
    if not unresolved_buckets.n_rows:
        return labels.rows
    tiles = assign_tiles(
        bucket_entries.join(unresolved_buckets.for_join(), "bucket"),
        F.col("draw"),
        left=F.lit(True),
        left_blocks=block_count("whole_load", _BLOCK_ELEMENTS),
        right=F.expr("component != largest"),
        right_blocks=block_count("stray_load", _BLOCK_ELEMENTS),
    )
    tiles = tiles.join(sketches.select("node", *_VECTOR_COLUMNS), "node").withColumn(
        "node", F.col("component")
    )
    new_edges = scratch.save(_find_links(tiles, threshold).filter("a != b").distinct())
    if not new_edges.n_rows:
        return labels.rows
    return connected_components(labels.rows.toDF("a", "b").union(new_edges.rows))


def _assign_leader_blocks(
    bucket_entries: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign ``blocks`` to each node. Oversized groups are split with two salts so their blocks overlap and connect."""
    node_leaders = bucket_entries.groupBy("node", "draw", "load").agg(
        F.min("leader").alias("leader")
    )
    node_leaders = scratch.save(node_leaders).rows
    block_counts = node_leaders.groupBy("leader").agg(
        block_count(F.sum("load"), _BLOCK_ELEMENTS).alias("n_blocks")
    )
    nodes = node_leaders.join(
        scratch.save(block_counts.filter("n_blocks > 1")).for_join(), "leader", "left"
    )
    salted_keys = (
        F.xxhash64(
            "leader", F.lit(salt), F.pmod(F.xxhash64("draw", F.lit(salt)), "n_blocks")
        )
        for salt in (0, 1)
    )
    blocks = F.when(F.isnull("n_blocks"), F.array("leader")).otherwise(
        F.array(*salted_keys)
    )
    return nodes.select("node", blocks.alias("blocks"))


def _find_unresolved_buckets(bucket_entries: DataFrame) -> DataFrame:
    """Return buckets that are neither fully connected nor fully compared, with their ``largest`` component."""
    component_stats = bucket_entries.groupBy("bucket", "component").agg(
        F.sum("load").alias("load"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.expr("max_by(component, struct(load, component)) AS largest"),
        F.expr("sum(load) AS whole_load"),
        F.expr("sum(load) - max(load) AS stray_load"),
        F.expr("min(low) = max(high) AS compared"),
    )
    return buckets.filter("stray_load > 0 AND NOT compared").drop("compared")


def _find_links(tiles: DataFrame, threshold: float) -> DataFrame:
    members = tiles.select(*TILE_KEYS, "on_left", "on_right", "node", *_VECTOR_COLUMNS)
    return map_tiles(members, partial(_verify_tiles, threshold), "a bigint, b bigint")


def _sketch_shard(
    similarity: SimilarityConfig,
    n_texts: int,
    texts: pa.Array,
    found: Shingles,
    df: np.ndarray,
) -> pa.RecordBatch:
    """Compute the LSH buckets and sparse vector of each text in a shard that could have a near-duplicate.

    Only shingles shared with another text can be in an intersection, so a text is pruned if their
    fraction of its total weight is below the threshold. The vector has one element per occurrence of
    a shared shingle, weighted by that occurrence's marginal contribution to the shingle's weight. The
    common elements of two texts then add up to the sum of their per-shingle minimum weights.
    """
    df = df.astype(np.float64)[found.shingle]
    idf = 2 - np.log(df) / np.log(n_texts + 1)
    weights = (1 + np.log(found.occurrences)) * idf
    total_weight, shared_weight = (
        np.bincount(found.text, entry_weights, len(texts))
        for entry_weights in (weights, weights * (df > 1))
    )
    is_candidate = (total_weight > 0) & (
        shared_weight >= similarity.threshold * total_weight
    )

    entry_mask = is_candidate[found.text]
    shingle_counts = np.bincount(found.text, minlength=len(texts))[is_candidate]
    n_samples = similarity.n_bands * similarity.samples_per_band
    samples = weighted_samples(
        found.hashes[found.shingle[entry_mask]],
        weights[entry_mask],
        shingle_counts,
        n_samples,
        similarity.seed,
    )
    sample_hashes = mix64(samples + np.arange(n_samples, dtype=np.uint64))
    buckets = (
        sample_hashes.reshape(-1, similarity.samples_per_band)
        .sum(axis=1)
        .view(np.int64)
    )

    shared_entries = np.flatnonzero(entry_mask & (df > 1))
    entry_idx = np.repeat(shared_entries, found.occurrences[shared_entries])
    occurrence_rank = concat_ranges(1, found.occurrences[shared_entries])
    marginal_weights = (
        np.where(
            occurrence_rank == 1,
            1,
            np.log(occurrence_rank / np.maximum(occurrence_rank - 1, 1)),
        )
        * idf[entry_idx]
    )
    n_elements = np.bincount(found.text[entry_idx], minlength=len(texts))[is_candidate]
    candidate_texts = texts.filter(is_candidate).cast(pa.large_binary()).to_pylist()
    return pa.record_batch(
        {
            "digest": pa.array(
                [
                    hashlib.md5(text, usedforsecurity=False).digest()
                    for text in candidate_texts
                ],
                pa.binary(),
            ),
            "buckets": to_list_array(
                buckets, np.full(len(shingle_counts), similarity.n_bands)
            ),
            "load": n_elements + _ELEMENTS_PER_TEXT,
            "total": total_weight[is_candidate],
            "elements": to_binary_array(
                found.hashes[found.shingle[entry_idx]]
                + occurrence_rank.astype(np.uint64),
                n_elements,
            ),
            "weights": to_binary_array(marginal_weights.astype(np.float32), n_elements),
        }
    )


def _verify_tiles(threshold: float, batch: pa.RecordBatch) -> Batches:
    """Verify candidate pairs per tile, linking each text to its local component root instead of to every match."""
    for tile in iter_multi_member_tiles(batch):
        left, right = (
            np.flatnonzero(numbers(tile[side])) for side in ("on_left", "on_right")
        )
        intersection = _intersection_weights(tile, left, right)
        total_weight = numbers(tile["total"])
        # The tolerance allows for rounding error from storing weights as float32.
        left_matches, right_matches = np.nonzero(
            intersection
            >= (threshold - 1e-6)
            * (total_weight[left, None] + total_weight[right] - intersection)
        )
        nodes = numbers(tile["node"])
        roots = nodes[
            label_local_components(
                len(tile), np.array([left[left_matches], right[right_matches]])
            )
        ]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _intersection_weights(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the weighted intersection of each left text with every other right text by matrix multiplication."""
    data, offsets = to_buffers(tile["elements"])
    elements = data.view(np.uint64)
    weights = to_buffers(tile["weights"])[0].view(np.float32)
    order = np.argsort(elements)
    equals_next = elements[order[1:]] == elements[order[:-1]]
    order = order[np.append(equals_next, False) | np.append(False, equals_next)]
    text_idx = parent_indices(np.diff(offsets) // 8)[order]
    weights = weights[order]
    elements = elements[order]
    column_idx = np.cumsum(np.diff(elements, prepend=elements[:1]) != 0)

    intersection = np.zeros((len(left), len(right)))
    for start in range(0, column_idx.max(initial=-1) + 1, _ELEMENTS_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(column_idx, [start, start + _ELEMENTS_PER_PRODUCT])
        )
        matrix = np.zeros((len(tile), column_idx[chunk][-1] - start + 1))
        matrix[text_idx[chunk], column_idx[chunk] - start] = weights[chunk]
        intersection += matrix[left] @ np.sign(matrix[right]).T
    return intersection
