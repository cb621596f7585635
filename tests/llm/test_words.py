"""Tests that NumPy tokenization and n-gram extraction on Arrow batches match a pure-Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickgrove.llm.batches import SortedHashIndex, iter_slices
from clickgrove.llm.words import (
    tokenize_alphanumeric,
    ngram_hash_sets,
    tokenize_whitespace,
)

TEXTS = st.lists(st.text("aAb é\u00a0\n\x00.", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts
    ]
    tokens = tokenize_whitespace(pa.array(["skipped", *texts])[1:])
    assert tokens.counts.tolist() == list(map(len, expected))
    flat_tokens = [token for text_tokens in expected for token in text_tokens]
    assert (
        len(set(zip(flat_tokens, tokens.hashes.tolist())))
        == len(set(flat_tokens))
        == len(set(tokens.hashes.tolist()))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_ngram_hash_set_sizes_match_python_sets(texts):
    def count_distinct_trigrams(text):
        tokens = text.encode().lower().split()
        return len(
            {
                tuple(tokens[i : i + 3])
                for i in range(max(len(tokens) - 2, bool(tokens)))
            }
        )

    assert ngram_hash_sets(pa.array(texts, pa.string()), 3)[1].tolist() == list(
        map(count_distinct_trigrams, texts)
    )


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    tokens = tokenize_alphanumeric(pa.array(["«Élan», d’Été—ЖУК!", "élan d été жук"]))
    assert tokens.hashes[:4].tolist() == tokens.hashes[4:].tolist()


def test_slices_cover_all_texts_without_splitting_long_text():
    assert list(iter_slices(pa.array(["ab", "c" * 50, "d", ""]), 10)) == [
        slice(0, 2),
        slice(2, 4),
    ]
    assert list(iter_slices(pa.array([], pa.string()))) == []


def test_sorted_hash_index_handles_boundary_and_missing_keys():
    probes = np.array([0, 1, 2, 5, 2**64 - 1], np.uint64)
    assert SortedHashIndex(probes[[0, 1, 3, 4]]).find(probes).tolist() == [
        0,
        1,
        -1,
        2,
        3,
    ]
    assert SortedHashIndex(probes[:0]).find(probes).tolist() == [-1] * 5
