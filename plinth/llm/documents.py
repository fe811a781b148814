"""Shared definitions of documents, words and duplicates, and helpers for applying operator results to a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.steps import save
from plinth.session import prepare_session

WORD = r"[^\x20\x09-\x0D]+"

_MAX_ID = (1 << 63) - 1


def alias_columns(df: DataFrame, **names: str) -> DataFrame:
    """Add aliases for the given columns, moving all original columns to internal names to avoid collisions."""
    prepare_session(df.sparkSession)
    internal_names = _internal_column_names(df)
    return df.toDF(*internal_names).withColumns(
        {
            alias: F.col(internal_names[df.columns.index(name)])
            for alias, name in names.items()
        }
    )


def as_documents(
    df: DataFrame, id_col: str, text_col: str, **extra_aliases: str
) -> DataFrame:
    """Apply ``alias_columns``, cast ``doc_id`` to long and replace null ``text`` with an empty string."""
    aliased = alias_columns(df, doc_id=id_col, text=text_col, **extra_aliases)
    return aliased.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": null_to_empty("text")}
    )


def restore_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Undo ``alias_columns(original_df, ...)``."""
    return df.select(*_internal_column_names(original_df)).toDF(*original_df.columns)


def internal_column_name(df: DataFrame, name: str) -> str:
    """Return the internal name that ``alias_columns`` gives an original column."""
    return _internal_column_names(df)[df.columns.index(name)]


def _internal_column_names(df: DataFrame) -> list[str]:
    return [f"_{index}" for index in range(len(df.columns))]


def null_to_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def digest(text_col: str) -> Column:
    """Return the text's 128-bit MD5 digest, wide enough to make accidental collisions in a corpus negligible."""
    return F.unhex(F.md5(text_col))


def seniority(id_col: str) -> Column:
    """Return the sort key that decides which document keeps duplicated content: ascending id, nulls last."""
    return F.coalesce(id_col, F.lit(_MAX_ID))


def replicate_rows(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Replicate rows by joining on ``key`` to ``decisions``, which has one (``key``, ``copies``) per input row.

    Rows that share a key are indistinguishable, so one representative is replicated for their combined count.
    """
    copy_counts = decisions.groupBy("key").agg(
        F.sum("copies").alias("_copies"), (F.count("*") > 1).alias("_shared")
    )
    copy_counts = save(
        copy_counts.filter("_copies > 0"), n_shared=F.count_if("_shared")
    )
    selected = df.join(copy_counts.for_join(), "key")
    if copy_counts.totals["n_shared"]:
        record = F.struct(*selected.columns)
        deduplicated = (
            selected.filter("_shared")
            .groupBy("key")
            .agg(F.min_by(record, F.to_json(record)).alias("whole"))
        )
        selected = selected.filter("NOT _shared").unionByName(
            deduplicated.select("whole.*")
        )
    return selected.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    ).select(*df.columns)
