"""Batch text encoding within a Spark task, using a tokenizer file from the ``tokenizers`` library.

Pre-tokenization dominates a tokenizer's runtime, and most words repeat. Texts are therefore split with
vectorized operations at boundaries that no token spans, and each distinct piece is encoded once. A probe
text checks that this fast path matches the tokenizer's own output; if not, texts are encoded whole.
"""

import os
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from plinth import storage
from plinth.functions.batch import numbers
from plinth.kernels.binary import to_buffers, from_buffers
from plinth.kernels.ragged import counts_to_offsets
from plinth.llm.arrays import to_list_array

BATCH_BYTES = 3 << 20

_REMEMBERED_PIECES = 500_000
_REMEMBERED_BYTES = 16 << 20
_IS_WHITE_SPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    ],
)
_IS_LETTER, _IS_GAP, _IS_STOP = (
    np.isin(np.arange(256), [*chars])
    for chars in (ascii_letters.encode(), b" \n", b".,;:!?")
)
_IS_ACCENTED_LETTER_LAST_BYTE = np.isin(
    np.arange(256),
    [codepoint - 0x40 for codepoint in range(0xC0, 0x100) if chr(codepoint).isalpha()],
)
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = (
    "Of the  New York rooms, it's 12 345 (é) wide.\nIn a\n\nb  c! ?\n \tso.. "
    + " ".join(f"{char} a{char}b" for char in map(chr, range(256)))
)
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> "Encoder":
        return cls(
            spark.sparkContext.broadcast(storage.read_bytes(path).decode()), end_id
        )

    def id_type(self) -> np.dtype:
        """Return the smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype(
            "<u2"
            if max(_load(self.definition.value).largest_id, self.end_id) < 1 << 16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts without truncation, appending the end id to each.

        Returns the concatenated token ids and the token count of each text.
        """
        ids, counts = _load(self.definition.value).encode(texts)
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1


def _to_byte_level(word: str) -> str:
    if word.isascii():
        return word.replace(" ", chr(_BYTE_CHARACTERS[0x20]))
    return word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)


def _to_lowercase_byte_level(word: str) -> str:
    return _to_byte_level(word.lstrip().lower())


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets at which UTF-8 text can be split.

    These lie between a word and a following space, newline or punctuation mark, or after a single newline.
    """
    split_mask = np.zeros(len(data) + 1, bool)
    is_letter = _IS_LETTER.take(data)
    accented_offsets = np.flatnonzero(data[:-1] == 0xC3)
    accented_offsets = accented_offsets[
        _IS_ACCENTED_LETTER_LAST_BYTE[data[accented_offsets + 1]]
    ]
    is_letter[accented_offsets] = is_letter[accented_offsets + 1] = True
    is_non_whitespace = is_letter | ~_IS_WHITE_SPACE_LAST_BYTE.take(data)
    split_mask[1:-1] = (_IS_GAP.take(data[1:]) & is_non_whitespace[:-1]) | (
        _IS_STOP.take(data[1:]) & is_letter[:-1]
    )
    split_mask[1:-1] |= split_mask[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    return split_mask


class _CachedTokenizer:
    """A per-process tokenizer that caches the token ids of recently seen pieces.

    ``spelling``, if set, reproduces the normaliser and pre-tokenizer output for a plain word, so the
    word can be passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        can_split = (
            tokenizer.pre_tokenizer is not None
            and len(tokenizer.pre_tokenizer.pre_tokenize_str("of the.")) > 2
        )
        for token in tokenizer.get_added_tokens_decoder().values():
            spans_boundary = _safe_split_mask(
                np.frombuffer(token.content.encode(), np.uint8)
            ).any()
            can_split &= not (
                spans_boundary
                or token.lstrip
                or token.rstrip
                or _PLAIN_WORD.fullmatch(token.content)
            )
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        fast_paths = (
            [(True, _to_byte_level), (True, _to_lowercase_byte_level), (True, None)]
            if can_split
            else []
        )
        for by_words, word_transform in [*fast_paths, (False, None)]:
            self.by_words = by_words
            self.spelling = word_transform
            self.remembered = {}
            self.remembered_bytes = 0
            if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids:
                break

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_buffers(texts)
        split_mask = _safe_split_mask(data) & self.by_words
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        pieces = from_buffers(data, split_offsets).dictionary_encode()
        id_bytes, id_offsets = to_buffers(
            self._piece_ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        )
        encoded = to_list_array(id_bytes.view("<u4"), np.diff(id_offsets) // 4).take(
            pieces.indices
        )
        token_offsets = counts_to_offsets(numbers(encoded.value_lengths()))[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return numbers(encoded.flatten()), np.diff(token_offsets)

    def _piece_ids(self, pieces: Sequence[bytes]) -> pa.Array:
        if (
            len(self.remembered) > _REMEMBERED_PIECES
            or self.remembered_bytes > _REMEMBERED_BYTES
        ):
            self.remembered, self.remembered_bytes = {}, 0
        cache_misses = [piece for piece in pieces if piece not in self.remembered]
        self.remembered_bytes += sum(map(len, cache_misses))
        tokenize = self.tokenizer.model.tokenize
        for piece in cache_misses:
            text = piece.decode(errors="replace")
            if self.spelling and _PLAIN_WORD.fullmatch(text):
                ids = [token.id for token in tokenize(self.spelling(text))]
            else:
                ids = self.tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )[0].ids
            self.remembered[piece] = array("I", ids).tobytes()
        return pa.array([self.remembered[piece] for piece in pieces], pa.large_binary())


@lru_cache(maxsize=1)
def _load(definition: str) -> _CachedTokenizer:
    return _CachedTokenizer(definition)
