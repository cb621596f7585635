"""A fitted random forest stored as flat arrays for batch inference on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from clickgrove.operators.custom import map_batches
from clickgrove.sources.small import SizeLimitError
from clickgrove.sources.tables import TREE_NODES

# Forest size is bounded by hyperparameters, not by data volume. This limit allows 300 full trees of depth 15.
MAX_NODES = 20_000_000

LEAF = -1

_NODES_PER_TASK = 250_000


@dataclass(frozen=True, eq=False)
class Forest:
    """The concatenated nodes of all trees, with ``roots`` holding each tree's start offset.

    A row goes to the first of a node's two ``children`` when its feature is at most the threshold. Class
    probabilities are the normalized ``class_counts`` of the leaf reached, averaged over all trees.
    """

    feature_names: tuple[str, ...]
    roots: np.ndarray
    feature_no: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def from_nodes(
        cls, nodes: DataFrame, feature_names: Sequence[str], n_nodes: int
    ) -> Forest:
        """Collect a forest from ``n_nodes`` rows keyed by ``tree_id`` and ``node_no`` (0-based within each tree)."""
        require_broadcast_size(n_nodes)
        table = nodes.toArrow().sort_by(
            [("tree_id", "ascending"), ("node_no", "ascending")]
        )
        node_no = table["node_no"].to_numpy()
        root_offsets = np.arange(len(table)) - node_no
        children = np.column_stack(
            [table["left_child"].to_numpy(), table["right_child"].to_numpy()]
        )
        return cls(
            feature_names=tuple(feature_names),
            roots=np.flatnonzero(node_no == 0),
            feature_no=table["feature_no"].to_numpy(),
            threshold=table["threshold"].to_numpy(),
            children=np.where(
                children == LEAF, LEAF, children + root_offsets[:, None]
            ).astype(np.int32),
            class_counts=table["class_counts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1),
        )

    @classmethod
    def from_trees(
        cls, trees: DataFrame, feature_names: Sequence[str], n_nodes: int
    ) -> Forest:
        """Collect a forest from one row per tree, each with ``tree_id`` and a ``nodes`` array."""
        nodes = trees.select("tree_id", posexplode("nodes").alias("node_no", "node"))
        return cls.from_nodes(
            nodes.select("tree_id", "node_no", "node.*"), feature_names, n_nodes
        )

    @classmethod
    def from_parts(cls, parts: Sequence[Forest]) -> Forest:
        """Merge ``parts`` into one forest. They must have the same features and classes."""
        *starts, n_nodes = accumulate((part.n_nodes for part in parts), initial=0)
        require_broadcast_size(n_nodes)
        children = [
            np.where(part.children == LEAF, LEAF, part.children + start)
            for part, start in zip(parts, starts)
        ]
        return cls(
            feature_names=parts[0].feature_names,
            roots=np.concatenate(
                [part.roots + start for part, start in zip(parts, starts)]
            ),
            feature_no=np.concatenate([part.feature_no for part in parts]),
            threshold=np.concatenate([part.threshold for part in parts]),
            children=np.concatenate(children),
            class_counts=np.concatenate([part.class_counts for part in parts]),
        )

    def to_trees(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree in the registry export format: ``tree_id``, ``feature_names`` and ``nodes``.

        Executors build the rows from a broadcast, since a local relation would be copied several times on the
        driver's heap.
        """
        broadcast_forest = spark.sparkContext.broadcast(replace(self))

        def export_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    broadcast_forest.value._tree_row, batch["id"].to_pylist()
                )

        tree_ids = spark.range(0, self.n_trees, 1, self.n_nodes // _NODES_PER_TASK + 1)
        trees = map_batches(
            tree_ids, export_trees, f"tree_id bigint, nodes {TREE_NODES}"
        )
        return trees.withColumn("feature_names", lit(list(self.feature_names)))

    def _tree_row(self, tree_id: int) -> pa.RecordBatch:
        span = slice(*np.append(self.roots, self.n_nodes)[tree_id : tree_id + 2])
        children = np.where(
            self.children[span] == LEAF, LEAF, self.children[span] - span.start
        ).astype(np.int32)
        fields = {
            "feature_no": self.feature_no[span].astype(np.int32),
            "threshold": self.threshold[span].astype(float),
            "left_child": children[:, 0],
            "right_child": children[:, 1],
            "class_counts": to_lists(self.class_counts[span].astype(np.int64)),
        }
        nodes = pa.ListArray.from_arrays(
            [0, len(children)], pa.record_batch(fields).to_struct_array()
        )
        return pa.record_batch({"tree_id": [tree_id], "nodes": nodes})

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    @property
    def n_nodes(self) -> int:
        return len(self.feature_no)

    @cached_property
    def class_shares(self) -> np.ndarray:
        return self.class_counts / self.class_counts.sum(axis=1, keepdims=True)

    @cached_property
    def depth(self) -> int:
        level, depth = self.roots, 0
        while len(
            level := self.children[level[self.feature_no[level] != LEAF]].ravel()
        ):
            depth += 1
        return depth

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict (rows, classes) probabilities from (rows, features) ``inputs``. Traversal is vectorized over rows."""
        flat_inputs = inputs.ravel()
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        feature, threshold, next_branch = self._branches
        total = np.zeros((len(inputs), self.class_counts.shape[1]))
        for branch in 2 * self.roots:
            for _ in range(self.depth):
                goes_right = flat_inputs.take(
                    row_offsets + feature.take(branch)
                ) > threshold.take(branch)
                branch = next_branch.take(branch + goes_right)
            total += self.class_shares.take(branch >> 1, axis=0)
        return total / self.n_trees

    @cached_property
    def _branches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature, threshold and next-branch lookup arrays, each with a left and a right entry per node.

        The next branch is the index of the child's left entry. Leaves point to themselves.
        """
        next_node = np.where(
            self.children == LEAF, np.arange(self.n_nodes)[:, None], self.children
        )
        return (
            self.feature_no.clip(0).astype(np.intp).repeat(2),
            self.threshold.repeat(2),
            2 * next_node.ravel(),
        )

    def without_small_splits(self, min_split_rows: int) -> Forest:
        """Return a pruned forest in which nodes with fewer than ``min_split_rows`` rows become leaves."""
        can_split = (self.feature_no != LEAF) & (
            self.class_counts.sum(axis=1) >= min_split_rows
        )
        is_split, is_reachable = np.zeros((2, self.n_nodes), dtype=bool)
        level = self.roots
        is_reachable[level] = True
        while len(level):
            parents = level[can_split[level]]
            level = self.children[parents].ravel()
            is_split[parents] = is_reachable[level] = True
        new_indices = np.cumsum(is_reachable, dtype=np.int32) - 1
        return Forest(
            feature_names=self.feature_names,
            roots=new_indices[self.roots].astype(np.int64),
            feature_no=np.where(is_split, self.feature_no, LEAF)[is_reachable],
            threshold=np.where(is_split, self.threshold, 0.0)[is_reachable],
            children=np.where(is_split[:, None], new_indices[self.children], LEAF)[
                is_reachable
            ],
            class_counts=self.class_counts[is_reachable],
        )


def to_matrices(batches: Iterator[pa.Array], n_columns: int) -> Iterator[np.ndarray]:
    """Convert each batch of equal-length lists to a matrix. Null elements become NaN."""
    for batch in batches:
        yield batch.flatten().to_numpy(zero_copy_only=False).reshape(
            len(batch), n_columns
        )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def require_broadcast_size(n_nodes: int) -> None:
    """Raise ``SizeLimitError`` if the total node count exceeds the broadcast limit."""
    if n_nodes > MAX_NODES:
        raise SizeLimitError(
            f"{n_nodes:,} nodes are too many to broadcast; use fewer or shallower trees."
        )
