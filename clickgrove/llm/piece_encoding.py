"""Encode text to SentencePiece IDs and decode IDs back to text.

The ``sentencepiece`` package is used only to load the model file and normalize text. ``PieceLattice`` performs the
segmentation, once per distinct word in each batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, make_valid_utf8, when
from sentencepiece import SentencePieceProcessor

from clickgrove.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    prepare_workers,
    segment_sums,
    to_struct_array,
    text_bytes,
)
from clickgrove.llm.piece_lattice import NO_PIECE, UNKNOWN, PieceLattice
from clickgrove.llm.rows import with_struct_fields

# SentencePiece's whitespace marker, and the decoded text of an unknown piece.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

_LATTICE_CHARACTERS = 2**16


class PieceVocabulary:
    """A vocabulary loaded from a unigram or BPE model file.

    If all scores are integers, they are treated as merge ranks and the model as BPE.
    """

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=str(model_path))
        piece_ids = list(range(model.vocab_size()))
        pieces = model.id_to_piece(piece_ids)
        scores = np.array(model.get_score(piece_ids))
        self._unknown_id = model.unk_id()
        self._byte_ids = np.full(256, NO_PIECE, np.int32)
        ids, surfaces = {}, []
        for piece_id, piece in enumerate(pieces):
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif (
                model.is_unknown(piece_id)
                or model.is_control(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                ids[piece] = piece_id
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
        self._lattice = PieceLattice(
            ids, scores, by_merges=bool((scores == scores.round()).all())
        )
        # The second half of ``_surfaces`` decodes a text's first piece, without the space prepended by normalization.
        adds_space = model.normalize("a").startswith(SPACE_MARK)
        first_surfaces = [
            text[adds_space and piece.startswith(SPACE_MARK) :]
            for piece, text in zip(pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + first_surfaces, pa.large_binary())
        self._within_a_piece = np.zeros(2**16, bool)
        self._within_a_piece[
            [
                a << 8 | b
                for text in map(str.encode, ids)
                for a, b in zip(text, text[1:])
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            [self._model.normalize(text).encode() for text in texts.to_pylist()],
            pa.large_binary(),
        )
        data, offsets = text_bytes(normalized)
        # Split into words at character boundaries where the adjacent byte pair does not occur in any piece.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._within_a_piece.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ) & _is_utf8_lead_byte(data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, boundaries).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids_by_word.values,
            np.diff(
                ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
            ),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of IDs to bytes. A null list decodes to empty bytes."""
        n_pieces = len(self._surfaces) // 2
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, self._unknown_id)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids[offsets[:-1][np.diff(offsets) > 0]] += n_pieces
        data, piece_offsets = text_bytes(self._surfaces.take(ids))
        return _to_binary_array(data, piece_offsets[offsets]).cast(pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        character_starts = np.flatnonzero(_is_utf8_lead_byte(data))
        word_starts = np.searchsorted(character_starts, offsets)
        lengths = np.diff(word_starts)
        ids_by_end = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            bucket_starts = word_starts[:-1][lengths == length]
            batch_size = max(_LATTICE_CHARACTERS // length, 1)
            for start in range(0, len(bucket_starts), batch_size):
                indices = (
                    np.arange(length)[:, None]
                    + bucket_starts[start : start + batch_size]
                )
                ids_by_end[indices] = self._lattice.cut(code_points[indices])

        ids_by_byte = np.full(len(data), NO_PIECE, np.int32)
        ids_by_byte[character_starts] = np.where(
            ids_by_end == UNKNOWN, self._unknown_id, ids_by_end
        )
        if (self._byte_ids >= 0).all():
            is_unknown = np.repeat(
                ids_by_end == UNKNOWN, np.diff(character_starts, append=len(data))
            )
            ids_by_byte[is_unknown] = self._byte_ids[data[is_unknown]]
        return to_list_array(
            ids_by_byte[ids_by_byte >= 0],
            segment_sums((ids_by_byte >= 0).astype(np.int32), offsets),
        )


def encode_texts(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Tokenize ``text``, adding ``piece_ids``, ``n_pieces`` and ``round_trip``.

    Each text is encoded in full, without BOS or EOS IDs. Null or empty text has no pieces. Out-of-vocabulary
    characters use byte fallback, or map to one unknown piece if the model has no byte pieces. ``round_trip`` indicates
    whether the IDs decode to the original text. It is false only where the model is lossy, such as for U+2581, its
    whitespace marker. Duplicate texts get identical IDs, existing columns with the output names are overwritten, and
    empty input produces empty output. No shuffle is required.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        is_lossless = pc.equal(
            broadcast_vocab.value.decode(ids), texts.cast(pa.binary())
        )
        return to_struct_array(
            piece_ids=ids,
            n_pieces=ids.value_lengths().cast(pa.int64()),
            round_trip=is_lossless,
        )

    schema = "piece_ids array<int>, n_pieces bigint, round_trip boolean"
    return with_struct_fields(docs, apply_text_udf(docs.sparkSession, encode, schema))


def decode_ids(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``piece_ids`` into ``text``, overwriting the column if it exists.

    A null list produces null text. Null and out-of-vocabulary IDs decode as the unknown piece, control IDs produce
    no output, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_workers(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_vocab.value.decode, batches)

    decoded = make_valid_utf8(arrow_udf(decode, "binary")("piece_ids").cast("string"))
    return df.withColumn("text", when(isnotnull("piece_ids"), decoded))


def _is_utf8_lead_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
