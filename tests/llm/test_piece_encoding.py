"""Tests comparing the batched Viterbi search with brute force and the reference SentencePiece encoder."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clickgrove.llm import jobs
from clickgrove.llm.piece_encoding import decode_ids, encode_texts
from clickgrove.llm.piece_lattice import NO_PIECE, PieceLattice
from clickgrove.llm.tables import read_corpus_table
from clickgrove.sources.small import from_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, records, collect_tuples

MULTI_CHAR_PIECES = st.lists(
    st.text("ab", min_size=2, max_size=5), unique=True, max_size=14
)
WORDS = st.lists(st.text("ab", min_size=9, max_size=9), min_size=1, max_size=8)


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_piece_vocabulary()


@pytest.fixture(scope="module")
def package():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    )


def segment_words(scores, words, by_merges):
    pieces = list(scores)
    lattice = PieceLattice(
        {piece: n for n, piece in enumerate(pieces)},
        np.array(list(scores.values())),
        by_merges,
    )
    ids_by_end_pos = lattice.cut(
        np.array([list(map(ord, word)) for word in words], np.uint32).T
    )
    return [
        [pieces[piece_id] for piece_id in column if piece_id != NO_PIECE]
        for column in ids_by_end_pos.T
    ]


@settings(deadline=None, database=None)
@given(MULTI_CHAR_PIECES, WORDS, st.randoms())
def test_unigram_segmentation_maximizes_score(pieces, words, rng):
    scores = {piece: -rng.uniform(1, 9) for piece in ["a", "b", *pieces]}

    def best_score(word):
        return max(
            (
                score + best_score(word[len(piece) :])
                for piece, score in scores.items()
                if word.startswith(piece)
            ),
            default=0,
        )

    for word, segments in zip(words, segment_words(scores, words, by_merges=False)):
        assert "".join(segments) == word and sum(
            map(scores.get, segments)
        ) == pytest.approx(best_score(word))


@settings(deadline=None, database=None, max_examples=300)
@given(MULTI_CHAR_PIECES, WORDS, st.randoms())
def test_bpe_segmentation_matches_naive_merging_with_tied_and_unordered_ranks(
    pieces, words, rng
):
    scores = {piece: -float(rng.randrange(5)) for piece in ["a", "b", *pieces]}

    def apply_merges(symbols):
        candidates = [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if a + b in scores
        ]
        if not candidates:
            return symbols
        pos = min(candidates)[1]
        return apply_merges(
            [*symbols[:pos], symbols[pos] + symbols[pos + 1], *symbols[pos + 2 :]]
        )

    assert segment_words(scores, words, by_merges=True) == [
        apply_merges(list(word)) for word in words
    ]


def test_ids_match_sentencepiece_on_edge_case_texts(vocabulary, package):
    rng = random.Random(0)
    texts = [
        "",
        " ",
        "  a   b" + " " * 41 + "c ",
        "\n\t\r\x00",
        "漢字と😀𐍈",
        "a▁b",
        "<s><0x41>",
        "=" * 300,
        "a" * 2000,
    ]
    texts += ["x" * 200_001, "".join(rng.choices("acgt", k=20_000))]
    texts += [
        package.decode([rng.randrange(259, 32_000) for _ in range(20)])
        for _ in range(500)
    ]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == package.encode(texts)
    assert [text.decode() for text in vocabulary.decode(ids).to_pylist()] == list(
        map(package.decode, ids.to_pylist())
    )


def test_job_matches_sentencepiece_on_sample_corpus(spark, small_dir, package):
    texts = dict(
        collect_tuples(
            read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    encoded_df = jobs.sentencepiece_encoding(spark, small_dir)
    assert "Exchange" not in get_physical_plan(encoded_df)
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(texts, package.encode(list(texts.values())))
    ]
    assert_same_rows(collect_tuples(encoded_df), expected)


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (1, random_text(200_000, 1))]
    decoded_df = decode_ids(
        encode_texts(with_clashing_columns(documents(spark, rows)), vocabulary),
        vocabulary,
    )
    expected = [(doc_id, text or "", True, "extra") for doc_id, text in rows]
    assert_same_rows(
        collect_tuples(decoded_df.select("doc_id", "text", "round_trip", "_working")),
        expected,
    )
    assert not encode_texts(documents(spark, ["a▁b"]), vocabulary).first().round_trip
    assert encode_texts(documents(spark, [None]), vocabulary).first().piece_ids == []
    assert (
        collect_tuples(
            decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_decodes_null_control_and_invalid_ids(spark, vocabulary, package):
    invalid_byte_id = package.piece_to_id("<0xFF>")
    ids_df = from_rows(
        spark,
        [(None,), ([],), ([1, 2],), ([None, -1, 99_999],), ([invalid_byte_id],)],
        "piece_ids array<int>",
    )
    assert [row["text"] for row in records(decode_ids(ids_df, vocabulary))] == [
        None,
        "",
        "",
        " ⁇ " * 3,
        "\ufffd",
    ]
