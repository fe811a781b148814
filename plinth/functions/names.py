"""Column functions for parsing file names, formatting output names and normalizing place names for search."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plinth.functions.batch import batch_udf

# The publisher includes this marker in the names of sources that may not be redistributed.
RESTRICTED_LICENSE_MARKER = "OTHER-LICENSE"


def is_openly_licensed(source_name: str) -> Column:
    return ~F.col(source_name).contains(RESTRICTED_LICENSE_MARKER)


def extract_country_code(file_name: Column | str) -> Column:
    """Extract the second dash-separated token, up to its first dot: ``v0_1-FRA.gpkg`` gives ``FRA``."""
    return F.substring_index(F.get(F.split(file_name, "-", 3), 1), ".", 1)


def sanitize_name(name: Column | str) -> Column:
    """Replace every character other than letters, numbers, dashes and underscores with an underscore."""
    return F.regexp_replace(name, r"[^\p{L}\p{N}_-]", "_")


def stem(file_name: Column | str) -> Column:
    """Strip all extensions from a file name, preserving leading dots."""
    return F.regexp_extract(file_name, r"^\.*[^.]*", 0)


def parse_template_keys(template: str) -> list[str]:
    return [key for _, key, _, _ in string.Formatter().parse(template) if key]


def format_output_name(template: str) -> Column:
    """Render a template such as ``country={country}`` from the row's column values.

    Unsafe or overlong values are sanitized, truncated and suffixed with a hash to prevent
    path traversal and name collisions.
    """
    parts = [F.lit("")]
    for literal, key, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if key:
            value = f"string({key})"
            sanitized = f"regexp_replace(string({key}), '[^A-Za-z0-9-]', '-')"
            safe_value = f"""CASE WHEN {key} IS NULL THEN '__HIVE_DEFAULT_PARTITION__'
                WHEN {value} RLIKE r'\\A[A-Za-z0-9-][A-Za-z0-9_-]{{0,99}}\\z' THEN {value}
                ELSE concat(left({sanitized}, 40), '~', md5({value})) END"""
            parts.append(F.expr(safe_value))
    return F.concat(*parts)


@batch_udf(pa.string())
def search_key(texts: pa.Array) -> pa.Array:
    """Normalize text to Unicode NFC, lowercase it and trim spaces. Accents are preserved."""
    keys = [
        text and unicodedata.normalize("NFC", text).lower().strip(" ")
        for text in texts.to_pylist()
    ]
    return pa.array(keys, pa.string())
