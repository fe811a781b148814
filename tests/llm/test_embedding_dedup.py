import math

import numpy as np
import pyarrow as pa
import pytest

from plinth.llm.embedding_dedup import find_embedding_groups, plan_lsh_tables
from tests.llm.support import to_multiset, find_connected_components, frame

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def reference_groups(rows):
    is_valid = [
        vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
        for _, vector in rows
    ]
    unit_vectors = {
        i: np.array(rows[i][1]) / math.hypot(*rows[i][1])
        for i in range(len(rows))
        if is_valid[i]
    }
    edges = [
        (a, b)
        for a in unit_vectors
        for b in unit_vectors
        if a != b
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.95
    ]
    labels = find_connected_components(len(rows), edges)
    for i, (vec_id, _) in enumerate(rows):
        group_id = min(
            {row[0] for row, label in zip(rows, labels) if label == labels[i]} - {None},
            default=None,
        )
        yield vec_id, sum(a == i for a, _ in edges), group_id, vec_id == group_id


@pytest.mark.parametrize("block_vectors", [1024, 8])
def test_matches_brute_force(spark, request, block_vectors):
    if block_vectors < 1024:
        request.getfixturevalue("no_broadcasts")
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16))
    vectors = centroids[np.minimum(rng.integers(0, 45, 250), 29)] + rng.normal(
        0, 0.22, (250, 16)
    )
    dense_cluster = centroids[0] + rng.normal(0, 1, (120, 16)) * rng.uniform(
        0, 0.2, (120, 1)
    )
    chain = [[math.cos(0.25 * step), math.sin(0.25 * step)] for step in range(12)]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e300, 0.0],
        [1e-300, 0.0],
    ]
    rows = list(
        enumerate(
            [
                *vectors.tolist(),
                *dense_cluster.tolist(),
                *chain,
                *edge_cases,
                *[vectors[0].tolist()] * 40,
            ]
        )
    )
    rows += [
        rows[3],
        (None, chain[0]),
        (None, None),
        (None, [1.0, 2.0, 3.0]),
        (5, [-1.0]),
    ]
    groups_df = find_embedding_groups(
        frame(spark, rows, VECTOR_SCHEMA),
        recall=1 - 1e-7,
        tables_per_step=16,
        block_vectors=block_vectors,
    )
    assert to_multiset(groups_df.collect()) == to_multiset(reference_groups(rows))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, rows = np.random.default_rng(1), []
    for vec_id in range(1000):
        (base, orthogonal), cosine = np.linalg.qr(rng.normal(size=(64, 2)))[0].T, (
            0.9501 if vec_id % 2 else 0.9499
        )
        rows += [
            (vec_id, base.tolist()),
            (vec_id, (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist()),
        ]
    matched_ids = [
        row.vec_id
        for row in find_embedding_groups(frame(spark, rows, VECTOR_SCHEMA)).collect()
        if row.n_links
    ]
    assert len(matched_ids) >= 990 and all(vec_id % 2 for vec_id in matched_ids)


def test_lsh_plan_scales_with_vector_count_and_maintains_recall():
    small_plan, large_plan = (plan_lsh_tables(n, 0.95, 0.999) for n in (10, 10**10))
    assert small_plan.n_bits < large_plan.n_bits
    for plan in (small_plan, large_plan):
        assert (
            1 - (1 - math.acos(0.95) / math.pi) ** plan.n_bits
        ) ** plan.n_tables <= 0.001


def test_empty_input(spark):
    assert find_embedding_groups(frame(spark, [], VECTOR_SCHEMA)).count() == 0
