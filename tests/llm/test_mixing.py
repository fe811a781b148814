from collections import Counter
from itertools import accumulate

import pytest

from plinth.llm.mixing import mix_documents, plan_mix
from tests.llm.support import (
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    words,
)

SOURCES = ["hot", "hot", "Z", "é", "b", None]
ROWS = [(i, generate_text(i, 5 + i % 40), "en", SOURCES[i % 6]) for i in range(600)]


def reference_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if weights[source] * budget_per_weight > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: weights[source] * budget_per_weight for source in uncapped
            }
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap


def test_mix_respects_targets_budget_and_fair_queuing_order(spark):
    allocations, stream = (
        df.collect() for df in plan_mix(frame(spark, ROWS), (3, 1, 2), 1.5, 2)
    )
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(words(text))
    budget = 1.5 * sizes.total()
    targets = reference_targets(
        sizes, dict(zip(["Z", "b", "hot", "é", None], (3, 1, 2, 3, 1))), budget, 2
    )
    assert to_multiset((row.doc_id, row.size) for row in allocations) == to_multiset(
        (row[0], len(words(row[1]))) for row in ROWS
    )
    for row in allocations:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert budget - 44 < sampled_words.total() <= budget
    assert all(
        abs(sampled_words[source] - target) <= 60 for source, target in targets.items()
    )

    stream.sort()
    assert [row.position for row in stream] == list(range(len(stream)))
    assert [row.start for row in stream] == list(
        accumulate((row.size for row in stream[:-1]), initial=0)
    )
    emitted_words, finish_times = Counter(), []
    for row in stream:
        emitted_words[row.source] += row.size
        finish_times.append(emitted_words[row.source] / targets[row.source])
    assert (
        finish_times == pytest.approx(sorted(finish_times))
        and emitted_words == sampled_words
    )
    hot_doc_ids = [
        row.doc_id for row in stream if row.source == "hot" and row.epoch == 0
    ]
    assert hot_doc_ids != sorted(hot_doc_ids)


def test_edge_case_mix_matches_plan_regardless_of_order_and_partitioning(
    spark, no_broadcasts
):
    rows = ROWS[:60] + make_edge_case_documents() + [make_edge_case_documents()[5]] * 20
    docs_df = frame(spark, rows)
    weights = {"a": 100, "b": 2, None: 1, "hot": 0.5}
    allocations = plan_mix(docs_df, weights, 2, 2).shares.collect()
    assert len(allocations) == len(rows) and not any(
        row.copies for row in allocations if row.size == 0 or row.source == "c"
    )
    mixed = mix_documents(frame(spark, rows[::-1]).repartition(5), weights, 2, 2)
    assert mixed.columns == docs_df.columns
    mixed = mixed.collect()
    assert Counter(row[0] for row in mixed) == Counter(
        row.doc_id for row in allocations for _ in range(row.copies)
    )
    assert set(map(tuple, mixed)) <= set(map(tuple, docs_df.collect()))


def test_duplicate_rows_can_have_different_copy_counts(spark):
    docs_df = frame(spark, [ROWS[0]] * 10)
    assert (
        sorted(row.copies for row in plan_mix(docs_df, (1,), 1.5, 2).shares.collect())
        == [1] * 5 + [2] * 5
    )
    assert mix_documents(docs_df, (1,), 1.5, 2).count() == 15


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_documents(frame(spark, []), (1,)).count() == 0
    with pytest.raises(ValueError):
        plan_mix(frame(spark, []), (1, -1))
