"""Greedy string tiling of two word sequences using rolling Karp-Rabin hashes (Wise, 1993)."""

from __future__ import annotations

import bisect
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from clickgrove.llm.batches import SortedHashIndex, sizes_to_offsets
from clickgrove.llm.words import ODD_MULTIPLIER

_INVERSE_MULTIPLIER = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class RollingHash:
    """Computes the Karp-Rabin hash of any window of a sequence from two prefix sums."""

    def __init__(self, words: np.ndarray):
        weights = np.cumprod(np.full(len(words), ODD_MULTIPLIER))
        self._prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(words * weights)]
        )
        self._rescale = np.cumprod(np.full(len(words), _INVERSE_MULTIPLIER))

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (
            self._prefix_sums[starts + length] - self._prefix_sums[starts]
        ) * self._rescale[starts]


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked words until no run has at least ``min_match`` words.

    Ties are broken by position in the item, then in the document. The longest length is found by binary search
    and matches are never enumerated pairwise, so highly repetitive sequences cost no more than others.
    """
    sequences = (_TiledSequence(item), _TiledSequence(doc))
    tiles = []
    lengths = range(min_match, min(len(item), len(doc)) + 1)
    while n_matching_lengths := bisect.bisect(
        lengths, False, key=lambda length: not _has_common_window(*sequences, length)
    ):
        tiles += _mark_tiles(*sequences, lengths[n_matching_lengths - 1])
        lengths = lengths[: n_matching_lengths - 1]
    return tiles


class _TiledSequence:
    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._hash = RollingHash(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows that contain no marked words."""
        n_marked = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        return starts, self._hash.at(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        """Check whether a window is unmarked. Testing its ends suffices: no tile so far is shorter than ``length``."""
        return not (self.marked[start] or self.marked[start + length - 1])


def _has_common_window(item: _TiledSequence, doc: _TiledSequence, length: int) -> bool:
    return bool(
        _is_known_hash(item.free_windows(length)[1], doc.free_windows(length)[1]).any()
    )


def _is_known_hash(known_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return SortedHashIndex(np.unique(known_hashes)).find(hashes) >= 0


def _mark_tiles(item: _TiledSequence, doc: _TiledSequence, length: int) -> list[Tile]:
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.free_windows(
        length
    ), doc.free_windows(length)
    is_shared = _is_known_hash(item_hashes, doc_hashes)
    doc_starts_by_hash, tiles = defaultdict(deque), []
    for start, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        doc_starts_by_hash[window_hash].append(start)
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        while doc_starts_by_hash.get(window_hash) and item.is_free(start, length):
            doc_start = doc_starts_by_hash[window_hash].popleft()
            item_slice = slice(start, start + length)
            doc_slice = slice(doc_start, doc_start + length)
            if doc.is_free(doc_start, length) and np.array_equal(
                item.words[item_slice], doc.words[doc_slice]
            ):
                item.marked[item_slice] = doc.marked[doc_slice] = True
                tiles.append(Tile(start, doc_start, length))
    return tiles
