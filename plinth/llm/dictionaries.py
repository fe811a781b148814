"""Zstandard dictionaries for compressing small records individually at close to the batch compression ratio."""

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import Batches
from plinth.functions.values import uniform

DICTIONARY_BYTES = 112 << 10
# Maximum number of texts, and of characters per text, used to train a dictionary.
SAMPLE_TEXTS, SAMPLE_CHARS = 2000, 8192


def sample_training_texts(texts: DataFrame) -> DataFrame:
    """Return a bounded, deterministic sample as a single partition, with ``text`` truncated to ``SAMPLE_CHARS``."""
    fraction = 1.5 * SAMPLE_TEXTS / max(texts.count(), 1)
    sampled = texts.withColumn("draw", uniform(0, *texts.columns)).filter(
        F.col("draw") < fraction
    )
    truncated = sampled.withColumn("text", F.substring("text", 1, SAMPLE_CHARS))
    return truncated.orderBy("draw").limit(SAMPLE_TEXTS).drop("draw").coalesce(1)


def train_dictionary(samples: DataFrame) -> bytes:
    """Train a dictionary on a ``sample_training_texts`` sample projected to a single binary column.

    Return empty bytes if there are too few samples.
    """
    trained = samples.mapInArrow(_train_partition, "dictionary binary").collect()
    return bytes(trained[0].dictionary) if trained else b""


def _train_partition(batches: Batches) -> Batches:
    samples = [sample for batch in batches for sample in batch.column(0).to_pylist()]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        dictionary = zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return
    yield pa.record_batch({"dictionary": [dictionary]})


def make_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )


def make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(_load_dictionary(dictionary))


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
