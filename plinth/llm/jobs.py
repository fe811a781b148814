"""Predefined jobs that read the ``documents``, ``embeddings`` and ``pages`` tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import (
    embedding_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    token_store,
    warc,
)
from plinth.llm.text_statistics import STATISTICS
from plinth.llm.tokenization import resolve_tokenizer_path
from plinth.session import resolve_output_folder, prepare_session

# Default mix: source weights cycle through 3, 1, 2, with a total budget of 1.5x the corpus and at most two epochs.
MIX_CONFIG = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
# One of these folds is held out when training the language identification model.
N_FOLDS = 5


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    return mixing.plan_mix(load(spark, data_dir), **MIX_CONFIG).shares


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return line_dedup.dedup_lines(load(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_dedup.find_near_duplicate_groups(load(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return embedding_dedup.find_embedding_groups(load(spark, data_dir, "embeddings"))


def store_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read it back and return each document's offset and checksum."""
    store_dir = resolve_output_folder(spark, output)
    tokenizer = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_store.write_tokens(load(spark, data_dir), store_dir, tokenizer, end_id=2)
    stored = token_store.read_tokens(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages. The held-out fold and rows with a null id are excluded from training."""
    docs = load(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(fold != 0))
    )
    return predictions.select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "lang_pred",
        "score",
        "languages",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return each page's record metadata."""
    output_dir = resolve_output_folder(spark, output)
    warc.write_archives(load(spark, data_dir, "pages"), output_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, output_dir, payloads=False)
    )
    unprefixed_digest = F.substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    return records.select(
        "page_id", "payload_bytes", unprefixed_digest, "record_type", "refers_to"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its probability of being high quality, and whether it is kept."""
    base_stats = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    extra_stats = [name for name in STATISTICS if name not in base_stats]
    scores = quality.score_quality(load(spark, data_dir)).rows
    return scores.select(
        "doc_id", *base_stats, "base_failed", "kept", "p_good", *extra_stats
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(load(spark, data_dir), tokenizer_dir)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each piece with a checksum in place of its token ids."""
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=0
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )
