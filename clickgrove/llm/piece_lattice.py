"""Segment words into vocabulary pieces using a batched Viterbi search."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, cached_property

import numpy as np

from clickgrove.llm.batches import SortedHashIndex
from clickgrove.llm.words import ODD_MULTIPLIER

NO_PIECE = -2
UNKNOWN = -1

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2_097_143
_MAX_BATCHED_WORD_LENGTH = 512


class PieceLattice:
    """Finds the highest-scoring segmentation of words into the pieces in ``ids``, with ``scores`` indexed by ID.

    If ``by_merges`` is set, the scores are BPE merge priorities rather than log probabilities. A segmentation matches
    the BPE output if and only if every pair of adjacent pieces is the BPE encoding of its concatenated text (Berglund
    and van der Merwe, 2023). The search disallows all other transitions, so it finds that unique segmentation.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, by_merges: bool):
        self._scores = scores
        self._unknown_score = scores.min() - _UNKNOWN_PENALTY
        self._merges = _MergeHistories(ids, scores) if by_merges else None
        self._usable = usable = self._merges.reachable if by_merges else ids
        self._longest_piece = max(map(len, usable))
        # Index piece prefixes too, so a substring is extended only while it can still match a piece.
        entries = {
            piece[:size]: NO_PIECE for piece in usable for size in range(1, len(piece))
        } | dict(usable)
        keys = np.array(list(map(_hash, entries)), np.uint64)
        self._keys = SortedHashIndex(np.sort(keys))
        self._pieces = np.append(
            np.array(list(entries.values()))[np.argsort(keys)], NO_PIECE
        )

    def cut(self, words: np.ndarray) -> np.ndarray:
        """Segment a batch of words, returning the ID of the piece that ends at each character, or ``NO_PIECE``.

        ``words`` holds equal-length words as columns of code points, and the search is vectorized across them. Ties
        between paths to a position are broken in favor of the longest last piece.
        """
        length, n_words = words.shape
        if length > _MAX_BATCHED_WORD_LENGTH:
            return np.column_stack(
                [self._cut_alone("".join(map(chr, word))) for word in words.T.tolist()]
            )
        word_indices = np.arange(n_words)
        zeros = np.zeros(n_words, np.int64)
        best_scores = np.zeros((length + 1, n_words))
        last_piece, last_size = (
            np.full((length + 1, n_words), value, np.int32) for value in (UNKNOWN, 0)
        )
        word, size, hashes = zeros[:0], zeros[:0], zeros[:0].view(np.uint64)
        for end in range(1, length + 1):
            word, size = (
                np.concatenate([word, word_indices]),
                np.concatenate([size, zeros]) + 1,
            )
            hashes = (
                np.concatenate([hashes, zeros.view(np.uint64)])
                + words[end - 1, word]
                + 1
            ) * ODD_MULTIPLIER
            key_indices = self._keys.find(hashes)
            active = np.flatnonzero(key_indices >= 0)
            word, size, hashes, piece = (
                word[active],
                size[active],
                hashes[active],
                self._pieces[key_indices[active]],
            )

            edge = np.flatnonzero(piece >= 0)
            piece = piece[edge]
            origin = (end - size[edge], word[edge])
            max_size = size[edge].max(initial=1)
            path_scores = best_scores[origin] + self._scores[piece]
            if self._merges:
                path_scores[~self._may_follow(last_piece[origin], piece)] = -np.inf
            totals = np.full((n_words, max_size), -np.inf)
            pieces = np.full((n_words, max_size), UNKNOWN, np.int32)
            totals[:, -1] = best_scores[end - 1] + self._unknown_score
            cell = word[edge], max_size - size[edge]
            totals[cell], pieces[cell] = path_scores, piece
            best_index = totals.argmax(axis=1)
            best_scores[end], last_piece[end] = (
                totals[word_indices, best_index],
                pieces[word_indices, best_index],
            )
            last_size[end] = max_size - best_index

        ids_by_end, word, end = (
            np.full((length, n_words), NO_PIECE, np.int32),
            word_indices,
            np.full(n_words, length),
        )
        while len(word):
            ids_by_end[end - 1, word] = last_piece[end, word]
            end = end - last_size[end, word]
            word, end = word[end > 0], end[end > 0]
        return ids_by_end

    def _cut_alone(self, word: str) -> np.ndarray:
        """Run a scalar Viterbi search on a very long word, as too few share its length to amortize NumPy overhead."""

        @cache
        def score_transition(left: int, piece: int) -> float:
            if piece == UNKNOWN:
                return float(self._unknown_score)
            is_allowed = (
                not self._merges
                or self._may_follow(np.array([left]), np.array([piece]))[0]
            )
            return float(self._scores[piece]) if is_allowed else -np.inf

        best_paths = [(0.0, 0, UNKNOWN)]
        for end in range(1, len(word) + 1):
            candidates = []
            for size in range(1, min(end, self._longest_piece) + 1):
                if (
                    piece := self._usable.get(word[end - size : end], UNKNOWN)
                ) != UNKNOWN or size == 1:
                    total, _, left = best_paths[end - size]
                    candidates.append(
                        (total + score_transition(left, piece), size, piece)
                    )
            best_paths.append(max(candidates))
        ids_by_end = np.full(len(word), NO_PIECE, np.int32)
        end = len(word)
        while end:
            _, size, ids_by_end[end - 1] = best_paths[end]
            end -= size
        return ids_by_end

    @cached_property
    def _remembered(self) -> np.ndarray:
        """Direct-mapped cache storing ``2 * pair_key + is_compatible`` at index ``pair_key % _PAIR_CACHE_SIZE``."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = (left.astype(np.int64) + 1) * len(self._scores) + right
        entries = self._remembered[pair_keys % _PAIR_CACHE_SIZE]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = 2 * new_keys + self._stay_apart(
                new_keys // len(self._scores) - 1, new_keys % len(self._scores)
            )
            self._remembered[new_keys % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order and check that no cross-boundary merge takes precedence."""
        merges = self._merges
        is_compatible = np.ones(len(left), bool)
        pair = np.flatnonzero(left != UNKNOWN)
        left_state = merges.first_states[left[pair]]
        right_state = merges.first_states[right[pair]]
        while len(pair):
            hashes = (
                merges.last_hashes[left_state] * merges.first_shifts[right_state]
                + merges.first_hashes[right_state]
            )
            piece = self._pieces[self._keys.find(hashes)]
            boundary_score = np.where(
                piece >= 0, self._scores.take(piece, mode="clip"), -np.inf
            )
            left_score = merges.next_scores[left_state]
            right_score = merges.next_scores[right_state]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pair[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_state = left_state + (left_score >= right_score)
            right_state = right_state + (left_score < right_score)
            pair = pair[is_active]
            left_state = left_state[is_active]
            right_state = right_state[is_active]
        return is_compatible


class _MergeHistories:
    """The sequence of BPE merge states for each piece, applying the highest-priority merge first (leftmost on ties).

    Each state records its first symbol, its last symbol and the score of the next merge.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        priorities = {piece: float(scores[piece_id]) for piece, piece_id in ids.items()}
        self.reachable = {}
        self.first_states = np.zeros(len(scores), np.int64)
        states = []
        for piece, piece_id in ids.items():
            symbols, self.first_states[piece_id] = list(piece), len(states)
            while True:
                merge_scores = [
                    priorities.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
                ]
                score = max(merge_scores, default=-np.inf)
                states.append((symbols[0], symbols[-1], score))
                if score == -np.inf:
                    break
                index = merge_scores.index(score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            if len(symbols) == 1:
                self.reachable[piece] = piece_id
        first_symbols, last_symbols, next_scores = zip(*states)
        self.first_hashes, self.last_hashes = (
            np.array(list(map(_hash, side)), np.uint64)
            for side in (first_symbols, last_symbols)
        )
        self.first_shifts = ODD_MULTIPLIER ** np.array(
            list(map(len, first_symbols)), np.uint64
        )
        self.next_scores = np.array(next_scores)


def _hash(text: str) -> int:
    value, multiplier = 0, int(ODD_MULTIPLIER)
    for character in text:
        value = (value + ord(character) + 1) * multiplier % 2**64
    return value
