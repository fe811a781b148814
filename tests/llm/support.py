"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import struct
from collections import Counter
from functools import cache
from itertools import product

import pyarrow as pa
from tokenizers import Tokenizer

from plinth.llm.tokenization import resolve_tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns or need special handling in expressions.
CONFLICTING_COLUMN_NAMES = "key digest size row copies kept lines version target node votes position _0 _copies TEXT a.b".split()
VOCABULARY = [
    "".join(syllables)
    for n in (1, 2, 3)
    for syllables in product("ta ne ri so lu ke mi do pa vu".split(), repeat=n)
]


def frame(spark, rows, schema=DOCUMENT_SCHEMA, clashing=True):
    """Build a three-partition DataFrame from null-padded tuples. If `clashing`, add columns with conflicting names."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMN_NAMES if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    renamed_table = table.rename_columns([f"c{i}" for i in range(table.num_columns)])
    return spark.createDataFrame(renamed_table).repartition(3).toDF(*table.column_names)


def generate_text(seed, n_words, words_per_line=15):
    rng = random.Random(seed)
    sampled_words = [
        rng.choice(VOCABULARY[:10] if rng.random() < 0.35 else VOCABULARY)
        for _ in range(n_words)
    ]
    lines = (
        sampled_words[i : i + words_per_line] for i in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_edge_case_documents():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "en", "a"),
        (9002, "", None, "b"),
        (9003, " \t\n\r\n", "en", None),
        (9004, generate_text("long", 30_000), "en", "a"),
        (9005, "Ünïcödé 漢字 🙂 nul\0 line break\x85 no\xa0break  é İΣ", None, None),
        (9006, generate_text("twice", 80), "en", "b"),
        (9006, generate_text("twice", 80), "en", "b"),
        (9007, generate_text("one", 70), "en", "b"),
        (9007, generate_text("other", 70), "en", "c"),
        (None, generate_text("no id", 60), "en", "c"),
        (None, None, None, None),
        (-5, "word", "en", "a"),
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows):
    return Counter(map(tuple, rows))


def find_connected_components(n_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


@cache
def _load_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def tokenize_text(name, text, eos_id):
    return (
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    )


def unpacked(packed_ids):
    return struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids)
