import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plinth.llm import line_dedup
from plinth.llm.arrays import to_code_points
from plinth.llm.edit_distance import ContentFilter, is_within_edit_distance
from tests.llm.support import (
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
)


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, line, n_edits, alphabet="abxy"):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice([*alphabet, "", ""])
            + line[pos + rng.randrange(2) :]
        )
    return line


def reference_dedup(rows, max_edits=3, min_chars=24):
    """Deduplicate lines by comparing each with every earlier line, using DuckDB's Levenshtein distance."""
    documents = sorted(
        {row[:2] for row in rows if row[1]},
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    line_records = [
        (row, i, line.strip(" \t\v\f\r"))
        for row in documents
        for i, line in enumerate(row[1].split("\n"))
    ]
    connection = duckdb.connect()
    connection.register(
        "lines",
        pa.table(
            {
                "n": range(len(line_records)),
                "line": [line for _, _, line in line_records],
            }
        ),
    )
    duplicates = connection.execute(
        """SELECT a.n, bool_or(a.line = b.line) FROM lines a JOIN lines b ON b.n < a.n
           WHERE a.line != '' AND CASE WHEN a.line = b.line THEN true
               WHEN least(length(a.line), length(b.line)) < $2 OR abs(length(a.line) - length(b.line)) > $1 THEN false
               ELSE levenshtein(a.line, b.line) <= $1 END GROUP BY a.n""",
        [max_edits, min_chars],
    )
    is_exact_by_line = {
        line_records[n][:2]: is_exact for n, is_exact in duplicates.fetchall()
    }
    for doc_id, text, *_ in rows:
        flagged_lines = [
            (line, is_exact_by_line.get(((doc_id, text), i)))
            for i, line in enumerate(text.split("\n") if text else [])
        ]
        deduped_text = text and "\n".join(
            line for line, is_exact in flagged_lines if is_exact is None
        )
        yield doc_id, deduped_text, len(flagged_lines), *(
            sum(is_exact is flag for _, is_exact in flagged_lines)
            for flag in (True, False)
        )


def make_corpus():
    rng = random.Random(0)
    base_lines = [generate_text(i, 3 + i % 9) for i in range(25)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(6))
        for _ in range(500)
    ]
    lines += [
        f"This page was printed from the archive as number {rng.randrange(10**6)}"
        for _ in range(150)
    ]
    keys = [f"{rng.getrandbits(64):x}" for _ in range(60)]
    lines += [
        f"Sée the made-up list of all entries at {apply_random_edits(rng, rng.choice(keys), 2)} for more 🙂"
        for _ in range(150)
    ]
    lines += ["=" * (40 + 2 * i) for i in range(40)]
    lines += ["", "  ", "ok", "ok", "no", f"  {base_lines[8]}\r"] * 3
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    return [
        *rows,
        (8000, rows[0][1]),
        *(row for row in make_edge_case_documents() if row[0] != 9004),
    ]


@settings(max_examples=600, deadline=None)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 6))
def test_banded_edit_distance_matches_reference(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 4])
def test_segment_buckets_and_content_filter_have_no_false_negatives(max_edits):
    rng = random.Random(max_edits)
    lines = [
        "".join(rng.choices("abcdefg🙂", k=rng.randrange(12, 150))) for _ in range(2000)
    ]
    lines += [apply_random_edits(rng, line, max_edits, "xé") for line in lines]
    buckets = line_dedup.compute_segment_buckets(
        to_code_points(lines), np.array([*map(len, lines)]), max_edits, 8
    ).to_pylist()
    for left, right in zip(buckets, buckets[2000:] + buckets[:2000]):
        assert set(left[: max_edits + 1]) & set(right)
    assert (
        len(
            ContentFilter(lines, max_edits).passing(
                np.arange(2000), np.arange(2000, 4000)
            )[0]
        )
        == 2000
    )
    assert all(
        is_within_edit_distance(left, right, max_edits)
        for left, right in zip(lines, lines[2000:])
    )


@pytest.mark.parametrize("tiled", [False, True])
def test_matches_brute_force(spark, request, monkeypatch, tiled):
    if tiled:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(line_dedup, "_BLOCK_CHARS", 30_000)
    actual = line_dedup.dedup_lines(frame(spark, make_corpus())).collect()
    assert to_multiset(actual) == to_multiset(reference_dedup(make_corpus()))
    assert sum(row.n_near for row in actual) > 200


def test_compares_long_lines_in_full_and_drops_emptied_documents(spark):
    line = generate_text("long", 30_000, 30_000)
    rows = [
        (1, line),
        (2, f"x{line[:90_000]}y{line[90_000:]}z\nown"),
        (3, line + "four"),
        (4, f"\n{line}\n"),
        (5, ""),
        (6, None),
    ]
    docs_df = frame(spark, rows)
    deduped_df = line_dedup.remove_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in deduped_df.collect()) == to_multiset(
        [rows[0], (2, "own"), rows[2], (5, ""), (6, None)]
    )


def test_line_is_not_a_duplicate_of_itself(spark):
    prefix = generate_text("shared start", 12)
    rows = [
        (1, "-" * 60),
        (2, "ab" * 50),
        *[(3, prefix + " then one way")] * 3,
        (4, prefix + " and another!"),
    ]
    assert to_multiset(
        row[:2] for row in line_dedup.dedup_lines(frame(spark, rows)).collect()
    ) == to_multiset(rows)


def test_empty_input(spark):
    assert line_dedup.dedup_lines(frame(spark, [])).count() == 0
