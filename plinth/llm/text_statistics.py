"""Per-row text statistics, computed with built-in Spark functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.documents import WORD

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a three-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_letters": "letters and combining marks",
    "n_plain_words": "words of letters, with at most one mark before, inside and after",
    "n_short_words": "plain words of one to three lower-case letters",
    "n_capital_runs": "runs of two or more capital letters",
    "n_mark_runs": "runs of two or more ASCII punctuation marks",
}

_LETTERS = r"[\p{L}\p{M}]++"
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_short_words": r"\s\p{Ll}{1,3}+(?=[.,]?\s)",
    "n_capital_runs": r"\p{Lu}\p{Lu}++",
    "n_mark_runs": r"\p{Punct}\p{Punct}++",
}
_IRREGULAR_WORD_PATTERN = (
    rf"""\s(?!["(]?{_LETTERS}(?:['’-]{_LETTERS})?[.,;:!?")]?\s)\S++"""
)
_NOT_LETTERS = r"[^a-z\s\p{L}\p{M}]++"


def with_statistics(df: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for a non-null ``text`` column. Takes O(n log n) time for a text of n words."""
    temp_columns = {
        "_words": F.regexp_extract_all("text", F.lit(WORD), 0),
        "_lines": F.filter(
            F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
        ),
        "_padded": F.concat(F.lit(" "), "text", F.lit(" ")),
    }
    df = _with_repeated_windows(df.withColumns(temp_columns))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.concat_ws("", "_words")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.expr(
            "size(array_distinct(flatten(transform(_repeated, at -> sequence(at, at + 2)))))"
        ),
        **{
            name: F.regexp_count("_padded", F.lit(pattern))
            for name, pattern in _PATTERNS.items()
        },
    }
    derived_counts = {
        "n_letters": F.col("word_chars") - _count_matched_chars("text", _NOT_LETTERS),
        "n_plain_words": F.col("n_words")
        - F.regexp_count("_padded", F.lit(_IRREGULAR_WORD_PATTERN)),
    }
    counts_df = df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return counts_df.withColumns(derived_counts).drop(*temp_columns, "_repeated")


def _count_matched_chars(text_col: str, pattern: str) -> Column:
    return F.length(F.concat_ws("", F.regexp_extract_all(text_col, F.lit(pattern), 0)))


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``_repeated``, the start positions in ``_words`` of trigrams that occur more than once.

    Each trigram is packed into one integer, with its hash in the high bits and its position in the low
    bits, so a cheap sort groups duplicates. Only trigrams with matching hashes are then compared as strings.
    """
    column_exprs = {
        "_packed": """sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)),
            (word, at) -> shiftleft(xxhash64(word, _words[at + 1], _words[at + 2]), 32) | at))""",
        "_alike": _adjacent_duplicates_sql("_packed", "shiftright({}, 32)"),
        "_windows": """sort_array(transform(transform(_alike, packed -> int(packed & 4294967295)),
            at -> named_struct('phrase', concat_ws(' ', _words[at], _words[at + 1], _words[at + 2]), 'at', at)))""",
        "_repeated": _adjacent_duplicates_sql("_windows", "{}.phrase") + ".at",
    }
    for name, expr in column_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    return df.drop("_packed", "_alike", "_windows")


def _adjacent_duplicates_sql(array_col: str, key_template: str) -> str:
    current_key, prev_key, next_key = (
        key_template.format(item)
        for item in ("item", f"get({array_col}, i - 1)", f"get({array_col}, i + 1)")
    )
    return f"filter({array_col}, (item, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
