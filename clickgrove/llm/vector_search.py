"""Exact top-k search by inner product, using vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into shards and queries into blocks, and every block is searched against every shard.
This bounds each task's input regardless of how similar the vectors are, and a task emits only k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from clickgrove.llm.rows import checkpoint_step
from clickgrove.session import ship_package

CELL_BITS = 6
SHARD_SIZE = 16_384
BLOCK_SIZE = 4_096

_QUERIES_PER_SCAN = 64
_LONG = np.iinfo(np.int64)


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null, NaN or infinite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` top vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector`` (an integer array); other columns are ignored. Rows with a null id,
    vector or component are dropped, and the result is empty if either input is. Vectors with the query's own id
    are excluded, and ties are broken by the smaller id. Duplicate vectors count as separate candidates, while
    queries are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. Scores are
    clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ship_package(vectors.sparkSession)
    vectors = checkpoint_step(
        _usable(vectors).withColumn("row_no", monotonically_increasing_id())
    )
    queries = checkpoint_step(
        _usable(queries)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("query"))
    )
    n_shards = vectors.count() // shard_size + 1
    n_blocks = queries.count() // block_size + 1
    shards = vectors.select(
        "vec_id",
        "vector",
        _hash_bucket(n_shards, "row_no").alias("shard"),
        _explode_range(n_blocks, "block"),
    )
    blocks = queries.select(
        "*",
        _explode_range(n_shards, "shard"),
        _hash_bucket(n_blocks, "query_id").alias("block"),
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.zeros((0, 3), np.int64)]
        if len(shard) and len(block):
            shard_matrix = _to_padded_matrix(shard["vector"])
            index = ApproximationFile(shard["vec_id"].to_numpy(), shard_matrix)
            results += index.search(
                block["query_id"].to_numpy(),
                _to_padded_matrix(block["query"], shard_matrix.shape[1]),
                k,
            )
        return pa.table(
            list(np.concatenate(results).T), ["query_id", "vec_id", "score"]
        )

    cogrouped = shards.groupBy("shard", "block").cogroup(
        blocks.groupBy("shard", "block")
    )
    local_top_k = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class ApproximationFile:
    """A VA-file index: exact vectors plus their quantization into equal-frequency cells per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._marks = np.quantile(
            vectors.astype(float), np.linspace(0, 1, 2**CELL_BITS + 1), axis=0
        )
        self._cells = np.empty(vectors.shape, np.uint8)
        for dimension, boundaries in enumerate(self._marks.T):
            self._cells[:, dimension] = np.searchsorted(
                boundaries[1:-1], vectors[:, dimension]
            )
        self.n_vectors_read = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield the top-k (query id, vector id, score) rows for each query.

        Distance is the negated score. It is bounded by the cell's corners: the centre's distance plus or minus
        the query-weighted radii. The radii are widened slightly to absorb floating-point error in the products.
        """
        low, high = (
            np.take_along_axis(self._marks, self._cells + side, axis=0)
            for side in (0, 1)
        )
        centres = (high + low) / 2
        radii = (high - low) / 2 + 1e-11 * (np.abs(high) + np.abs(low))
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            batch = slice(start, start + _QUERIES_PER_SCAN)
            query_matrix = queries[batch].astype(float)
            distances = -query_matrix @ centres.T
            margins = np.abs(query_matrix) @ radii.T
            for query_id, query, distance, margin in zip(
                query_ids[batch], queries[batch], distances, margins
            ):
                indices, scores = self._refine(
                    query_id, query, distance - margin, distance + margin, k
                )
                yield np.column_stack(
                    [np.full(len(indices), query_id), self._ids[indices], scores]
                )

    def _refine(
        self,
        query_id: int,
        query: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ):
        """Score candidates exactly in lower-bound order, stopping once the next cannot reach the k-th score."""
        candidates = np.flatnonzero(self._ids != query_id)
        if len(candidates) > k:
            candidates = candidates[
                lower[candidates] <= np.partition(upper[candidates], k - 1)[k - 1]
            ]
        candidates = candidates[np.argsort(lower[candidates])]
        may_overflow = (
            max(upper[candidates].max(initial=0), -lower[candidates].min(initial=0))
            >= _LONG.max
        )
        best = candidates[:0]
        scores = np.zeros(0, np.int64)
        batch_size = 2 * k
        while len(candidates) and (
            len(best) < k or lower[candidates[0]] <= -float(scores[-1])
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            best = np.append(best, batch)
            scores = np.append(scores, self._scores(batch, query, may_overflow))
            top_k = np.lexsort((self._ids[best], ~scores))[:k]
            best, scores = best[top_k], scores[top_k]
        return best, scores

    def _scores(
        self, indices: np.ndarray, query: np.ndarray, may_overflow: bool
    ) -> np.ndarray:
        self.n_vectors_read += len(indices)
        if not may_overflow:
            return self._vectors[indices] @ query
        return (
            (self._vectors[indices].astype(object) @ query.astype(object))
            .clip(_LONG.min, _LONG.max)
            .astype(np.int64)
        )


def _usable(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.filter(isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull()))


def _hash_bucket(n_buckets: int, key: str) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def _explode_range(count: int, name: str) -> Column:
    return explode(sequence(lit(0), lit(count - 1))).alias(name)


def _to_padded_matrix(lists: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix, truncated to ``width`` if given."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]
