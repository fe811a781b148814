import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from plinth.llm import near_dedup
from plinth.llm.arrays import mix64
from plinth.llm.weighted_sampling import weighted_samples
from tests.llm.support import (
    to_multiset,
    find_connected_components,
    frame,
    make_edge_case_documents,
    generate_text,
    words,
)


def reference_groups(rows):
    """Return (doc_id, group_id, group_size) tuples based on all-pairs weighted Jaccard similarity."""
    texts = sorted({row[1] or "" for row in rows})
    tokenized = [words(text.lower()) for text in texts]
    shingle_counts = [
        Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )
        for tokens in tokenized
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    n = len(texts) + 1
    vectors = [
        {
            s: (1 + math.log(tf)) * (1 + math.log(n / doc_freq[s], n))
            for s, tf in counts.items()
        }
        for counts in shingle_counts
    ]
    totals = [sum(vector.values()) for vector in vectors]
    edges = []
    for i, j in combinations(range(len(texts)), 2):
        intersection = sum(
            min(vectors[i][s], vectors[j][s])
            for s in vectors[i].keys() & vectors[j].keys()
        )
        if (
            intersection
            and intersection / (totals[i] + totals[j] - intersection) >= 0.8
        ):
            edges.append((i, j))
    label_by_text = dict(zip(texts, find_connected_components(len(texts), edges)))
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[label_by_text[text or ""]].append(doc_id)
    return [
        (doc_id, min(set(ids) - {None}, default=None), len(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def make_corpus():
    rng, texts = random.Random(0), []
    for cluster_id, size in enumerate([90, 12, 6, *[2] * 15]):
        original = words(generate_text(cluster_id, 150))
        for _ in range(size):
            variant = list(original)
            for _ in range(rng.randrange(5)):
                variant[rng.randrange(150)] = f"edit{rng.randrange(1000)}"
            texts.append(" ".join(variant))
    texts += [
        generate_text("shared passage", 60) + " " + generate_text(f"own {i}", 30)
        for i in range(20)
    ]
    texts += [
        generate_text("long", 30_000).upper() + " more",
        "WORD",
        "two words",
        "la " * 300,
        "la " * 280,
        "la " * 9,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    hashes = mix64(np.arange(1500))
    for sigma in (0.0, 0.3, 1.5):
        left_weights = rng.uniform(0.5, 9, len(hashes))
        right_weights = left_weights * np.exp(rng.normal(0, sigma, len(hashes)))
        samples = weighted_samples(
            np.tile(hashes, 2),
            np.append(left_weights, right_weights),
            np.full(2, len(hashes)),
            800,
            0,
        )
        similarity = (
            np.minimum(left_weights, right_weights).sum()
            / np.maximum(left_weights, right_weights).sum()
        )
        assert (samples[0] == samples[1]).mean() == pytest.approx(similarity, abs=0.05)


@pytest.mark.parametrize("tiled", [False, True])
def test_groups_match_brute_force(spark, request, monkeypatch, sample_documents, tiled):
    if tiled:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(near_dedup, "_BLOCK_ELEMENTS", 3000)
    rows = make_corpus() + [
        (10_000 + row[0], row[1]) for row in sample_documents if not tiled
    ]
    actual = near_dedup.find_near_duplicate_groups(frame(spark, rows)).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(reference_groups(rows))
    assert sum(row.group_size for row in actual if row.kept) == len(rows)
    assert all(row.doc_id == row.group_id for row in actual if row.kept)


def test_keeps_one_row_per_group(spark):
    text = generate_text("twice", 80)
    docs_df = frame(
        spark,
        [
            *make_edge_case_documents(),
            (9006, text, "de", "z"),
            (None, text + " end"),
            (9100, text),
        ],
    )
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[0] for row in deduped_df.collect()) == Counter(
        [9001, 9003, 9004, 9005, 9006, 9007, 9007, None, -5]
    )


def test_empty_input(spark):
    assert near_dedup.drop_near_duplicates(frame(spark, [])).count() == 0
