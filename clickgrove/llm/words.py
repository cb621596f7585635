"""Vectorized tokenization of text batches into 64-bit word hashes, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickgrove.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    text_bytes,
)

# Lookup tables that mark which byte values are part of a word.
_NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Unicode's Latin-1, general and CJK punctuation and spaces.
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as byte spans of ``data``. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word: the sum of its 8-byte chunks, each mixed with its distance from the word's end."""
        lengths = self.ends - self.starts
        hashes = self._piece_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        positions = np.repeat(self.starts[long_words], n_extra) + 8 * concat_ranges(
            np.ones_like(n_extra), n_extra
        )
        hashes[long_words] += segment_sums(
            self._piece_hashes(
                positions, np.repeat(self.ends[long_words], n_extra) - positions
            ),
            sizes_to_offsets(n_extra),
        )
        return hashes

    def read(self, positions: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position in ``data`` as a little-endian uint64."""
        return (
            np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[positions]
            & _LOW_BYTE_MASKS[n_bytes]
        )

    def _piece_hashes(
        self, positions: np.ndarray, n_remaining: np.ndarray
    ) -> np.ndarray:
        return mix64(
            self.read(positions, np.minimum(n_remaining, 8))
            ^ n_remaining.view(np.uint64) * ODD_MULTIPLIER
        )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace. Punctuation stays attached to its word."""
    return _split_words(pc.ascii_lower(texts), _NOT_WHITE_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercased runs of letters and digits in any script, discarding punctuation."""
    return _split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _LETTER_OR_DIGIT,
    )


def ngram_hash_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes in one flat array, along with the count per text."""
    words = tokenize_whitespace(texts)
    counts = np.maximum(words.counts - n_words + 1, np.minimum(words.counts, 1))
    offsets = sizes_to_offsets(counts)
    text_starts = words.offsets[:-1]
    window_hashes = np.zeros(len(words.hashes), np.uint64)
    text_hashes = np.zeros(len(counts), np.uint64)
    for shift in range(n_words):
        shifted_hashes = words.hashes[shift:]
        at_text_end = words.counts == shift + 1
        window_hashes[: len(shifted_hashes)] = mix64(
            window_hashes[: len(shifted_hashes)] + shifted_hashes
        )
        text_hashes[at_text_end] = window_hashes[text_starts[at_text_end]]
    window_hashes[text_starts[counts == 1]] = text_hashes[counts == 1]
    ngrams = window_hashes[concat_ranges(text_starts, counts)]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        ngrams[start:end].sort()
    is_first = np.ones(len(ngrams), bool)
    is_first[1:] = ngrams[1:] != ngrams[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return ngrams[is_first], segment_sums(is_first.astype(np.int64), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    scratch = values >> np.uint64(30)
    values = values ^ scratch
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= np.right_shift(values, np.uint64(27), out=scratch)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= np.right_shift(values, np.uint64(31), out=scratch)
    return values


def _split_words(texts: pa.Array, is_word_byte: bytes) -> Words:
    data, offsets = text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    padded = data.tobytes() + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(padded.translate(is_word_byte), bool), prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        np.frombuffer(padded, np.uint8), starts, ends, np.searchsorted(starts, offsets)
    )
