"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

Exact duplicates are collapsed first. Each distinct vector gets one sign-bit hash code per LSH table,
and vectors with the same code are verified by exact cosine similarity. A pair is counted only in the
first table where it collides, so tasks can return counts and spanning edges instead of all pairs.

Dense clusters skip pairwise comparison. Vectors within half the threshold angle of a common centre
are all within the threshold of each other, so they form a clique whose links can be counted directly.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import Batches, batch_udf, numbers
from plinth.llm.arrays import to_list_array, mix64
from plinth.llm.buckets import (
    TILE_KEYS,
    block_count,
    assign_tiles,
    map_tiles,
    iter_multi_member_tiles,
)
from plinth.llm.documents import alias_columns
from plinth.llm.steps import ScratchSpace, Table, save
from plinth.operators.components import label_local_components, with_component
from plinth.operators.groups import join_group_values

_TARGET_BUCKET_SIZE = 256
_MIN_HASH_BITS = 8
_ROUNDING_MARGIN = 1e-9
_LINKS_SCHEMA = "node bigint, root bigint, n_near bigint"
_VALID_VECTOR_SQL = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"


class LshPlan(NamedTuple):
    n_bits: int
    n_tables: int


def plan_lsh_tables(n_vectors: int, threshold: float, recall: float) -> LshPlan:
    """Choose enough hash bits to keep buckets small and enough tables to reach ``recall`` at the threshold."""
    n_bits = max(
        _MIN_HASH_BITS, math.ceil(math.log2(max(n_vectors, 1) / _TARGET_BUCKET_SIZE))
    )
    miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** n_bits
    return LshPlan(
        n_bits,
        math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1,
    )


def find_embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    tables_per_step: int = 4,
    block_vectors: int = 1024,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in
    the component) and ``kept``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. A pair exactly
    at the threshold is found with probability ``recall`` regardless of input size, and more similar
    pairs with higher probability. Vectors are shuffled for ``tables_per_step`` LSH tables at a time to
    bound disk usage, and each bucket is compared in blocks of ``block_vectors``.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Neither
    are vectors of different dimensions. Duplicate rows count as separate vectors linked to each other.
    A row is kept if its id equals its ``component_id``, which is null only if every id in the component
    is null. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    vector_digest = F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    inputs = alias_columns(vectors, vec_id=id_col, vector=vector_col).select(
        F.col("vec_id").cast("long"),
        "vector",
        F.when(F.expr(_VALID_VECTOR_SQL), vector_digest).alias("digest"),
    )
    distinct = (
        inputs.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    with ScratchSpace() as scratch:
        nodes = scratch.save(
            distinct.withColumn("node", F.monotonically_increasing_id())
        )
        plan, hashed = plan_lsh_tables(
            nodes.n_rows, threshold, recall
        ), nodes.rows.select("node", "copies", "vector")
        hashed = hashed.mapInArrow(
            partial(_add_lsh_codes, plan, seed),
            f"{hashed.schema.toDDL()}, codes array<bigint>",
        )
        links = _find_links(
            scratch.save(hashed).rows,
            plan.n_tables,
            threshold,
            tables_per_step,
            block_vectors,
            scratch,
        )
        result = inputs.join(
            _resolve_components(nodes.rows, links, scratch).for_join(), "digest", "left"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return save(result.withColumn("kept", F.expr("vec_id <=> component_id"))).rows


def _resolve_components(
    nodes: DataFrame, links: DataFrame, scratch: ScratchSpace
) -> Table:
    """Return ``n_links`` and ``component_id`` per ``digest`` for vectors with at least one link."""
    edges = links.filter("node != root").selectExpr("node AS a", "root AS b")
    labelled = with_component(nodes.drop("vector"), "node", edges)
    degrees = links.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    labelled = scratch.save(
        labelled.join(degrees, "node", "left").filter("copies > 1 OR n_near > 0")
    ).rows
    component_ids = scratch.save(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    linked = labelled.join(component_ids.for_join(), "component")
    return scratch.save(
        linked.selectExpr(
            "digest", "copies - 1 + coalesce(n_near, 0) AS n_links", "component_id"
        )
    )


def _find_links(
    hashed: DataFrame,
    n_tables: int,
    threshold: float,
    tables_per_step: int,
    block_vectors: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return rows of a ``node``, a ``root`` it is connected to, and a partial neighbour count ``n_near``."""
    entries = hashed.select("*", F.posexplode("codes").alias("table", "bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("n_vectors"))
    bucket_sizes = scratch.save(bucket_sizes.filter(F.col("n_vectors") > block_vectors))
    members = entries.join(bucket_sizes.for_join(), "bucket", "left")
    link_dfs = []
    if bucket_sizes.n_rows:
        members, clique_links = _with_cliques(members, threshold, scratch)
        link_dfs.append(clique_links.withColumnRenamed("clique", "root"))
    else:
        members = members.selectExpr(
            "*", "node AS clique", "true AS stray", "0 AS n_strays"
        )
    left_blocks, right_blocks = (
        block_count(size_col, block_vectors) for size_col in ("n_vectors", "n_strays")
    )
    tiles = assign_tiles(
        members,
        F.xxhash64("node"),
        F.lit(True),
        left_blocks,
        F.col("stray"),
        right_blocks,
    )
    tiles = tiles.select(
        *hashed.columns, "table", "clique", "stray", *TILE_KEYS, "on_left", "on_right"
    )
    for first_table in range(0, n_tables, tables_per_step):
        step_tiles = tiles.filter(
            F.col("table").between(first_table, first_table + tables_per_step - 1)
        )
        link_dfs.append(
            scratch.save(
                map_tiles(step_tiles, partial(_verify_tiles, threshold), _LINKS_SCHEMA)
            ).rows
        )
    return reduce(DataFrame.union, link_dfs)


def _with_cliques(
    members: DataFrame, threshold: float, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Assign each member a ``clique``, and flag those outside their bucket's largest clique as ``stray``.

    One vector from each skewed bucket is chosen as its centre. A vector is assigned to the centre of its
    largest bucket among those whose centre is close enough, and otherwise forms a singleton clique.
    Returns the annotated members and the links within cliques.
    """
    skewed = members.filter("n_vectors IS NOT NULL")
    centres = skewed.groupBy("bucket").agg(
        F.min_by("vector", F.xxhash64("vector")).alias("centre")
    )
    nearby = skewed.join(scratch.save(centres).for_join(), "bucket")
    nearby = nearby.filter(
        _cosine("vector", "centre")
        >= math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    )
    assigned = nearby.groupBy("node", "copies").agg(
        F.expr("max_by(bucket, struct(n_vectors, bucket)) AS centre")
    )
    assigned = scratch.save(assigned).rows
    totals = assigned.groupBy("centre").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("n_members")
    )
    cliques = join_group_values(assigned, totals, ["centre"]).selectExpr(
        "node", "clique", "n_members - copies AS n_near"
    )
    cliques = scratch.save(cliques)

    members = members.join(cliques.for_join().drop("n_near"), "node", "left")
    sizes = (
        members.filter("n_vectors IS NOT NULL")
        .groupBy("bucket", "clique")
        .agg(F.count("clique").alias("size"))
    )
    largest_cliques = scratch.save(
        sizes.groupBy("bucket").agg(F.max(F.struct("size", "clique")).alias("largest"))
    )
    clique_cols = {
        "stray": F.expr("(clique = largest.clique) IS NOT TRUE"),
        "n_strays": F.expr("n_vectors - largest.size"),
        "clique": F.coalesce("clique", "node"),
    }
    return (
        members.join(largest_cliques.for_join(), "bucket", "left").withColumns(
            clique_cols
        ),
        cliques.rows,
    )


@batch_udf(pa.float64())
def _cosine(one: pa.Array, other: pa.Array) -> pa.Array:
    dims = numbers(one.value_lengths())
    similarities = np.zeros(len(one))
    for dim in np.unique(dims):
        mask = dims == dim
        similarities[mask] = (
            _normalize_vectors(one.filter(mask))
            * _normalize_vectors(other.filter(mask))
        ).sum(axis=1)
    return pa.array(similarities)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = numbers(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _add_lsh_codes(plan: LshPlan, seed: int, batches: Batches) -> Batches:
    for batch in batches:
        dims = numbers(batch["vector"].value_lengths())
        codes = np.zeros((len(batch), plan.n_tables), np.uint64)
        for dim in np.unique(dims).tolist():
            hyperplanes = np.random.default_rng([seed, dim]).standard_normal(
                (dim, plan.n_tables * plan.n_bits)
            )
            signs = (
                _normalize_vectors(batch["vector"].filter(dims == dim)) @ hyperplanes
                > 0
            )
            bits = signs.reshape(-1, plan.n_tables, plan.n_bits) @ (
                1 << np.arange(plan.n_bits, dtype=np.uint64)
            )
            codes[dims == dim] = bits ^ mix64(
                dim * plan.n_tables + np.arange(plan.n_tables)
            )
        yield batch.append_column(
            "codes",
            to_list_array(
                codes.view(np.int64).ravel(), np.full(len(batch), plan.n_tables)
            ),
        )


def _verify_tiles(threshold: float, batch: pa.RecordBatch) -> Batches:
    for tile in iter_multi_member_tiles(batch):
        left, right = (
            np.flatnonzero(numbers(tile[side])) for side in ("on_left", "on_right")
        )
        earlier_codes = (
            numbers(tile["codes"].flatten())
            .reshape(len(tile), -1)
            .T[: tile["table"][0].as_py()]
        )
        if (earlier_codes == earlier_codes[:, :1]).all(axis=1).any():
            continue
        unit_vectors = _normalize_vectors(tile["vector"])
        nodes, clique, is_outlier = (
            numbers(tile[name]) for name in ("node", "clique", "stray")
        )
        # Pairs outside the largest clique appear in both orders, so keep one. Same-clique pairs are already counted.
        eligible = (~is_outlier[left, None] | (nodes[left, None] < nodes[right])) & (
            clique[left, None] != clique[right]
        )
        left_idx, right_idx = np.nonzero(
            eligible & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
        )
        edges = np.array([left[left_idx], right[right_idx]])
        for table_codes in earlier_codes:
            edges = edges[:, table_codes[edges[0]] != table_codes[edges[1]]]
        if edges.size:
            n_near = np.bincount(
                edges.ravel(), numbers(tile["copies"])[edges[::-1].ravel()], len(tile)
            )
            links = {
                "node": nodes,
                "root": nodes[label_local_components(len(tile), edges)],
                "n_near": n_near.astype(np.int64),
            }
            yield pa.record_batch(links).filter(n_near > 0)
