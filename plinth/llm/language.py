"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed character n-grams, counted over all training texts. A
document is modelled as a mixture in which each short span comes from one language.
Expectation-maximisation estimates the mixture weights, and a language is added to the document's set
only if the gain in log likelihood exceeds a penalty.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import Batches, split_batches_by_size
from plinth.kernels.ragged import counts_to_offsets, parent_indices
from plinth.llm.arrays import to_code_points, decode_utf8, to_list_array
from plinth.llm.documents import alias_columns, as_documents

UNDETERMINED = "und"
# Model size is bounded by MAX_LANGUAGES * N_FEATURES, regardless of corpus size.
MAX_LANGUAGES, N_FEATURES = 256, 1 << 17

_MAX_NGRAM_ORDER = 3
_SPAN_CHARS = 48
_SMOOTHING = 0.01
# Cap on a span's log-likelihood ratio between languages. An additional language must gain more than this to be added.
_SPAN_EVIDENCE = 15.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EM_ITERATIONS = 12
_BATCH_BYTES = 512 << 10
_PREDICTIONS_SCHEMA = "doc_id bigint, lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """Language labels in code-point order and a log probability matrix of shape (features, languages)."""

    languages: Sequence[str]
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train on per-language n-gram counts over all full texts. Rows with no label or no letters are ignored."""
    labelled = (
        alias_columns(docs, text=text_col, lang=lang_col)
        .selectExpr("string(text)", "string(lang)")
        .dropna()
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the training rows name more than {MAX_LANGUAGES} languages")
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, languages), "language int, feature int, n bigint"
    )
    totals = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((N_FEATURES, len(languages)), np.float32)
    counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    counts[0] = 0
    observed = counts.any(axis=0)
    frequencies = counts[:, observed] / counts[:, observed].sum(
        axis=0, dtype=np.float64
    ).astype(np.float32)
    log_probabilities = np.ascontiguousarray(
        np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / N_FEATURES)
    )
    return LanguageModel(
        [lang for lang, has_text in zip(languages, observed) if has_text],
        log_probabilities,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    max_languages: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict each document's languages using only its full text.

    Returns one row per input row with ``doc_id``, ``lang_pred``, ``score`` and ``languages``.

    ``languages`` lists the selected languages by descending ``share``, with ties broken in code-point
    order, and ``lang_pred`` is the first of them. ``score`` is that language's weight in a mixture of all
    languages, so it is low for multilingual or ambiguous texts. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if the model has no languages. Ids may be null or
    duplicated, other columns are ignored, and empty input returns no rows.
    """
    inputs = as_documents(docs, id_col, text_col).select("doc_id", "text")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return inputs.mapInArrow(
        partial(_predict, broadcast_model, max_languages), _PREDICTIONS_SCHEMA
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase and everything else to zero."""
    categories = map(unicodedata.category, map(chr, range(0x40000)))
    letters = [
        code_point
        for code_point, category in enumerate(categories)
        if category[0] in "LM"
    ]
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[letters] = [ord(chr(code_point).lower()[0]) for code_point in letters]
    return table


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram features of shape (order, span, position) and each span's text index.

    Spans without letters are dropped. An n-gram without letters maps to feature 0, which is equally
    likely in all languages.
    """
    n_spans = np.array(
        [-(-(len(text) + _MAX_NGRAM_ORDER - 1) // _SPAN_CHARS) for text in texts],
        np.int64,
    )
    letters = _build_lowercase_table().take(
        to_code_points(map(str.ljust, texts, (n_spans * _SPAN_CHARS).tolist()))
    )
    features = np.empty((_MAX_NGRAM_ORDER, len(letters)), np.uint32)
    hashes = np.zeros_like(letters)
    for order in range(_MAX_NGRAM_ORDER):
        hashes = np.roll(hashes ^ hashes >> 15, 1) + letters
        hashes *= _HASH_MULTIPLIER + np.uint32(2 * order)
        np.right_shift(hashes, 33 - N_FEATURES.bit_length(), out=features[order])
    nonempty = letters.reshape(-1, _SPAN_CHARS).any(axis=1)
    return (
        features.reshape(_MAX_NGRAM_ORDER, -1, _SPAN_CHARS).compress(nonempty, axis=1),
        parent_indices(n_spans)[nonempty],
    )


def _count_ngrams(languages: Sequence[str], batches: Batches) -> Batches:
    counts_by_lang = {}
    for batch in split_batches_by_size(batches, "text", 4 * _BATCH_BYTES):
        for lang in batch["lang"].unique().to_pylist():
            texts = decode_utf8(batch["text"].filter(pc.equal(batch["lang"], lang)))
            features, _ = _features(list(filter(_has_letter, texts)))
            counts_by_lang[lang] = counts_by_lang.get(lang, 0) + np.bincount(
                features.ravel(), minlength=N_FEATURES
            )
    for lang, counts in counts_by_lang.items():
        seen = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(seen, languages.index(lang)),
                "feature": seen,
                "n": counts[seen],
            }
        )


def _predict(shared: Broadcast, max_languages: int, batches: Batches) -> Batches:
    model = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    top_k = max(min(max_languages, len(model.languages)), 1)
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        texts = decode_utf8(batch["text"])
        valid_rows = [
            i for i, text in enumerate(texts) if model.languages and _has_letter(text)
        ]
        selected = np.full((len(batch), top_k), len(model.languages))
        shares = np.zeros((len(batch), top_k))
        score = np.zeros(len(batch))
        if valid_rows:
            likelihoods, n_spans = _compute_span_likelihoods(
                model, [texts[i] for i in valid_rows]
            )
            selected[valid_rows], shares[valid_rows], score[valid_rows] = (
                _select_languages(likelihoods, n_spans, top_k)
            )
        entries = pa.StructArray.from_arrays(
            [labels.take(selected[shares > 0]), shares[shares > 0]], ["lang", "share"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(selected[:, 0]),
                "score": score,
                "languages": to_list_array(entries, (shares > 0).sum(axis=1)),
            }
        )


def _compute_span_likelihoods(
    model: LanguageModel, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (language, span) likelihoods relative to each span's best language, and the span count per text."""
    features, text_indices = _features(texts)
    log_probs = np.zeros((len(text_indices), len(model.languages)), np.float32)
    for feature_ids in features.transpose(0, 2, 1).reshape(-1, len(text_indices)):
        log_probs += model.log_probabilities.take(feature_ids, axis=0)
    # The n-gram orders overlap, so each character has been counted once per order.
    log_probs = np.ascontiguousarray(log_probs.T, np.float64) / _MAX_NGRAM_ORDER
    return np.exp(
        np.maximum(log_probs - log_probs.max(axis=0), -_SPAN_EVIDENCE)
    ), np.bincount(text_indices)


def _select_languages(
    likelihoods: np.ndarray, n_spans: np.ndarray, top_k: int
) -> tuple[np.ndarray, ...]:
    """Refit each text with its top 1 to ``top_k`` languages and select the set with the best penalised likelihood."""
    full_mixture, _ = _fit_mixtures(likelihoods, n_spans)
    top_languages = np.argsort(-full_mixture, axis=0, kind="stable")[:top_k]
    likelihoods = np.take_along_axis(
        likelihoods, np.repeat(top_languages, n_spans, axis=1), axis=0
    )
    best = np.full(len(n_spans), -np.inf)
    shares = np.zeros((top_k, len(n_spans)))
    for k in range(1, top_k + 1):
        fitted, log_likelihood = _fit_mixtures(likelihoods[:k], n_spans)
        penalised = log_likelihood - k * (_SPAN_EVIDENCE + np.log(n_spans) / 2)
        shares[:k, penalised > best] = fitted[:, penalised > best]
        best = np.maximum(best, penalised)
    order = np.argsort(-shares, axis=0, kind="stable")
    selected = np.take_along_axis(top_languages, order, axis=0)
    shares = np.take_along_axis(shares, order, axis=0)
    return (
        selected.T,
        shares.T,
        np.take_along_axis(full_mixture, selected[:1], axis=0)[0].clip(0, 1),
    )


def _fit_mixtures(
    likelihoods: np.ndarray, n_spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit mixture weights by EM. Returns the weights (one column per text) and each text's log likelihood."""
    starts = counts_to_offsets(n_spans)[:-1]
    shares = np.full((len(likelihoods), len(n_spans)), 1 / len(likelihoods))
    for _ in range(_EM_ITERATIONS if len(likelihoods) > 1 else 0):
        joint = likelihoods * np.repeat(shares, n_spans, axis=1)
        shares = np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / n_spans
    marginal = (likelihoods * np.repeat(shares, n_spans, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(marginal), starts)
