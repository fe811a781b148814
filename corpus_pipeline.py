"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns, regardless of name. Empty input produces empty output; see the
operators' docstrings for how null ids, duplicate rows and very long texts are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import jobs, line_dedup, mixing, near_dedup, quality
from plinth.llm.steps import ScratchSpace, save


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, drop documents with no remaining lines, and recompute ``n_chars``."""
    deduped_df = line_dedup.remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard mix. Each appears zero, one or two times with its original id."""
    return mixing.mix_documents(docs, **jobs.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into training sequences. A document sampled twice is packed twice."""
    return jobs.build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = jobs.load(spark, sf_dir)
    with ScratchSpace() as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir)).rows
        return save(packing_stage(spark, docs, sf_dir)).rows
