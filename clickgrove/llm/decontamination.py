"""Detect benchmark items in documents, even when their parts have been reordered or lightly edited.

Documents and items are matched on seeds (word n-gram hashes) in a map-side join. If the shared seeds could cover
enough of an item, greedy string tiling runs on the document spans that contain them. Coverage is the fraction of
the item's words matched by tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clickgrove.llm.batches import (
    SortedHashIndex,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from clickgrove.llm.expressions import text_or_empty
from clickgrove.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    checkpoint_step,
    anti_join_documents,
)
from clickgrove.llm.tiling import RollingHash, Tile, greedy_tiles
from clickgrove.llm.words import Words, tokenize_alphanumeric
from clickgrove.operators.joins import join_null_safe
from clickgrove.operators.ordering import accumulate

MAX_BLOCK_BYTES = 16 * 2**20

# Sentinel inserted between document spans. No word hashes to it, so tiles cannot cross span boundaries.
_GAP = 0

_TILES = "array<struct<item_start int, doc_start int, length int>>"
_LEAKS = f"array<struct<item_id bigint, coverage double, tiles {_TILES}>>"


@dataclass(frozen=True)
class ContaminationRule:
    """An item has leaked if tiles of at least ``min_match`` words cover at least ``min_coverage`` of its words.

    Matching ignores case and punctuation. Texts shorter than ``min_match`` words, including null or empty ones,
    never match.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "A tile needs a word, and the coverage must be above 0 and at most 1."
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document row and leaked item: ``DOCUMENT_KEY``, ``item_id``, ``coverage`` and ``tiles``.

    ``benchmark`` is deduplicated on ``item_id`` and ``text``. Tiles use zero-based word offsets and are ordered
    longest first. Texts are never truncated, null IDs are preserved, and other columns are not read. The result is
    empty if either input is empty.

    Documents are never shuffled. The benchmark is measured and broadcast in blocks of ``max_block_bytes`` of text,
    plus at most one item, and the documents are scanned once per block.
    """
    spark = docs.sparkSession
    leaks_type = to_arrow_type(DataType.fromDDL(_LEAKS))

    def find_block_leaks(block: pa.Table) -> DataFrame:
        index = spark.sparkContext.broadcast(_SeedIndex(block, rule))
        leaks = apply_text_udf(
            spark, lambda texts: pa.array(index.value.leaks(texts), leaks_type), _LEAKS
        )
        return docs.select(*document_key(), inline(leaks))

    return reduce(
        DataFrame.union,
        map(find_block_leaks, _iter_benchmark_blocks(benchmark, max_block_bytes)),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leaked item count ``n_items`` and the best match for each input row.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, breaking ties by lowest ID.
    For clean documents they are null, 0 and an empty array. Edge cases are handled as in ``find_leaks``.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("order"), "item_id", "coverage", "tiles")
    ).alias("best")
    leaks = (
        find_leaks(docs, benchmark, rule)
        .distinct()
        .groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("n"), best_match)
    )
    return join_null_safe(
        docs.select(*document_key()), checkpoint_step(leaks), DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.tiles", array()).alias("tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``, leaving all other rows unchanged, including duplicates."""
    return anti_join_documents(docs, find_leaks(docs, benchmark, rule))


def _iter_benchmark_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    ).distinct()
    items = items.withColumn("n_bytes", octet_length("text") + 8)
    n_blocks = math.ceil((items.agg(F.sum("n_bytes")).first()[0] or 0) / max_bytes)
    if n_blocks <= 1:
        yield items.toArrow()
        return
    items_with_offsets = checkpoint_step(
        accumulate(items, [], ["item_id", "text"], sums=["n_bytes"])
    )
    for block in range(n_blocks):
        yield items_with_offsets.where(
            floor(col("n_bytes_before") / max_bytes) == block
        ).toArrow()


def _seeds(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of every n-gram of ``length`` words within each text."""
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - length + 1, 0))
    return starts, RollingHash(words.hashes).at(starts, length)


def _tiles_at_seeds(
    item: np.ndarray, doc: np.ndarray, starts: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile a document using only the words covered by the seeds at ``starts``, since no tile can lie outside them.

    This avoids rescanning the whole document for every item it contains.
    """
    positions = np.unique(starts[:, None] + np.arange(min_match))
    positions = np.insert(positions, np.flatnonzero(np.diff(positions) > 1) + 1, -1)
    tiles = greedy_tiles(
        item, np.where(positions >= 0, doc[positions], _GAP), min_match
    )
    return [tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles]


class _SeedIndex:
    """A tokenized block of benchmark items with an inverted index from seeds to their positions."""

    def __init__(self, items: pa.Table, rule: ContaminationRule):
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        starts, seeds = _seeds(words, rule.min_match)
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._offsets = words.offsets
        self._places = starts[np.argsort(seeds, kind="stable")]
        unique_seeds, counts = np.unique(seeds, return_counts=True)
        self._seeds = SortedHashIndex(unique_seeds)
        self._seed_offsets = sizes_to_offsets(counts)
        self._seed_at = np.full(len(self._words), -1, np.int32)
        self._seed_at[starts] = self._seeds.find(seeds)

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        words = tokenize_alphanumeric(texts)
        starts, seeds = _seeds(words, self._rule.min_match)
        seed_ids = self._seeds.find(seeds)
        starts = starts[seed_ids >= 0]
        matched_ids = seed_ids[seed_ids >= 0]
        match_offsets = np.searchsorted(starts, words.offsets)
        leaks = [[] for _ in range(len(texts))]
        for doc_idx in np.flatnonzero(np.diff(match_offsets)):
            (start, end), span = words.offsets[doc_idx : doc_idx + 2], slice(
                *match_offsets[doc_idx : doc_idx + 2]
            )
            leaks[doc_idx] += self._tiled(
                words.hashes[start:end], starts[span] - start, matched_ids[span]
            )
        return leaks

    def _tiled(
        self, doc: np.ndarray, starts: np.ndarray, seed_ids: np.ndarray
    ) -> Iterator[dict]:
        """Yield the leaked items in a document, given its matched ``seed_ids`` and their word offsets ``starts``."""
        starts, seed_ids = starts[np.argsort(seed_ids)], np.sort(seed_ids)
        for item in self._promising_items(np.unique(seed_ids)):
            span = slice(*self._offsets[item : item + 2])
            words, item_seed_ids = self._words[span], np.unique(self._seed_at[span])
            low, high = (
                np.searchsorted(seed_ids, item_seed_ids, side)
                for side in ("left", "right")
            )
            tiles = _tiles_at_seeds(
                words, doc, starts[concat_ranges(low, high - low)], self._rule.min_match
            )
            coverage = sum(tile.length for tile in tiles) / len(words)
            if coverage >= self._rule.min_coverage:
                yield {
                    "item_id": self._item_ids[item],
                    "coverage": coverage,
                    "tiles": tiles,
                }

    def _promising_items(self, seed_ids: np.ndarray) -> np.ndarray:
        """Return the indices of candidate items that could reach ``min_coverage``.

        Every tiled word lies in a shared seed, so seed coverage is an upper bound on tile coverage.
        """
        starts = self._seed_offsets[seed_ids]
        positions = np.sort(
            self._places[
                concat_ranges(starts, self._seed_offsets[seed_ids + 1] - starts)
            ]
        )
        n_new_words = np.minimum(
            np.diff(positions, append=positions[-1] + self._rule.min_match),
            self._rule.min_match,
        )
        items, starts = np.unique(
            np.searchsorted(self._offsets, positions, "right") - 1, return_index=True
        )
        upper_bounds = np.add.reduceat(n_new_words, starts) / (
            self._offsets[items + 1] - self._offsets[items]
        )
        return items[upper_bounds >= self._rule.min_coverage]
