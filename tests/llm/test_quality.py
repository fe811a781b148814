import random
from collections import Counter

import pytest

from plinth.llm import jobs
from plinth.llm.quality import BAD, fit_label_model, filter_by_quality, score_quality
from tests.llm.support import (
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    words,
)


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_statistics_match_brute_force(spark, sample_documents):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab|é \n\t\v\f\r\xa0", k=rng.randrange(400)))
        for _ in range(150)
    ]
    texts = [
        *random_texts,
        "a a a",
        "a a a a",
        "x y z\nx y z\n\n \n \nx y z ",
        "la " * 50_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(), *sample_documents]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    actual = score_quality(frame(spark, rows)).rows.select(columns).collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        (row[0], *reference_statistics(row[1])) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.6]
    vote_counts = Counter()
    for _ in range(40_000):
        label = 1 if rng.random() < 0.7 else -1
        vote_counts[
            tuple(
                (rng.random() < 0.8) * (label if rng.random() < accuracy else -label)
                for accuracy in accuracies
            )
        ] += 1
    model = fit_label_model(vote_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for estimated, accuracy in zip(model.accuracies, accuracies):
        assert estimated == pytest.approx((accuracy, accuracy), abs=0.03)


def test_predictions_match_unseen_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        jobs.score_quality(spark, data_dir)
        .join(jobs.load(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    good_kept, bad_kept = (
        [row.kept for row in rows if row.quality == label and row.n_words >= 50]
        for label in (1, 0)
    )
    assert sum(good_kept) >= 0.98 * len(good_kept) and sum(bad_kept) <= 0.05 * len(
        bad_kept
    )


def test_filter_keeps_clean_rows_and_tolerates_one_negative_vote(spark, no_broadcasts):
    clean_rows = [(i, generate_text(i, 120)) for i in range(100)]
    # Synthetic low-quality rows, plus a good document that fails only the duplicate-line rule.
    low_quality_rows = [
        (100 + i, generate_text(i, 90).upper().replace(" ", "!!! ")) for i in range(15)
    ]
    repeated_lines_row = (200, generate_text("song", 150).replace("\n", "\nOh.\n"))
    docs_df = frame(
        spark,
        [
            *clean_rows,
            *low_quality_rows,
            repeated_lines_row,
            *make_edge_case_documents(),
        ],
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[0] for row in filtered_df.collect()) == Counter(
        [*range(100), 200, 9004, 9006, 9006, 9007, 9007, None]
    )
    assert (
        score_quality(docs_df).rows.filter("doc_id = 200").first().votes.count(BAD) == 1
    )


def test_clean_corpus_and_empty_input(spark, samples):
    data_dir = str(samples / "sf0.01")
    clean_df = jobs.load(spark, data_dir).join(
        jobs.load(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    assert (
        score_quality(clean_df).rows.filter("NOT kept AND NOT base_failed").count() == 0
    )
    assert filter_by_quality(frame(spark, [])).count() == 0
