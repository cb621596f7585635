"""Upsert external rows into a keyed feature table while enforcing its constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from clickgrove.operators.joins import broadcast_if_small
from clickgrove.operators.relational import first_per_key
from clickgrove.sources.keyed_table import KeyedTable
from clickgrove.sources.scratch import materialize
from clickgrove.sources.small import collect_bounded
from clickgrove.sources.workspace import Workspace

VIOLATION_COUNTS = ("n_null_keys", "n_repeated_keys", "n_too_long")
MAX_BATCHES = 100_000


class BatchRejected(ValueError):
    """Raised when a batch violates a feature table's constraints."""


@dataclass(frozen=True)
class FeatureSchema:
    """A feature table's columns, non-null primary key, and maximum string lengths in code points."""

    columns: str
    key: str
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def row_faults(self) -> Column:
        """Return a row's violations, e.g. 'customer_id:null,feat2:too_long', or an empty string if it is valid."""
        return concat_ws(
            ",", when(isnull(self.key), f"{self.key}:null"), *self._length_faults()
        )

    def check_batches(self, writes: DataFrame) -> DataFrame:
        """Return the row count, ``VIOLATION_COUNTS`` and ``accepted`` (no violations) for each ``batch_no``."""
        is_too_long = concat_ws(",", *self._length_faults()) != ""
        per_key = writes.groupBy("batch_no", self.key).agg(
            count("*").alias("n_rows"), count_if(is_too_long).alias("n_too_long")
        )
        per_batch = per_key.groupBy("batch_no").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(isnull(self.key), col("n_rows")).otherwise(0)).alias(
                "n_null_keys"
            ),
            count_if(isnotnull(self.key) & (col("n_rows") > 1)).alias(
                "n_repeated_keys"
            ),
            F.sum("n_too_long").alias("n_too_long"),
        )
        return per_batch.withColumn("accepted", greatest(*VIOLATION_COUNTS) == 0)

    def _length_faults(self) -> list[Column]:
        return [
            when(length(name) > limit, f"{name}:too_long")
            for name, limit in self.max_lengths.items()
        ]


class FeatureTable:
    """A persisted feature table that enforces its ``FeatureSchema`` constraints, since Parquet does not."""

    def __init__(self, workspace: Workspace, name: str, schema: FeatureSchema):
        self.schema = schema
        self.stored = KeyedTable(workspace, name, schema.columns, [schema.key])

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df`` as the next batch. Any violation raises ``BatchRejected`` and leaves the table unchanged."""
        batch_no = (self.stored.last_batch() or 0) + 1
        if rejected := self.merge_batches(df.withColumn("batch_no", lit(batch_no))):
            raise BatchRejected(
                f"Table {self.stored.name!r} refused a batch with {rejected[batch_no]}."
            )

    def merge_batches(self, writes: DataFrame) -> dict[int, dict[str, int]]:
        """Upsert ``writes`` in ascending ``batch_no`` order and return each rejected batch's violation counts.

        Any violation rejects the entire batch; later batches are still applied. Batches up to and including the
        last previously merged one are skipped.
        """
        rejected = {}
        for batch in sorted(
            collect_bounded(self.schema.check_batches(writes), MAX_BATCHES, "batches")
        ):
            if batch.accepted:
                self.stored.upsert(
                    writes.filter(col("batch_no") == batch.batch_no), batch.batch_no
                )
            else:
                rejected[batch.batch_no] = {
                    violation: batch[violation]
                    for violation in VIOLATION_COUNTS
                    if batch[violation]
                }
        return rejected

    def merge_newest(
        self, df: DataFrame, batch_no: int, newest_first: Sequence[Column]
    ) -> None:
        """Upsert the valid rows of ``df``, keeping the latest record per key regardless of arrival order."""
        key = self.schema.key
        valid_df = df.filter(self.schema.row_faults() == "")
        existing_df = self.stored.lookup(valid_df.select(key))
        self.stored.upsert(
            first_per_key(valid_df.unionByName(existing_df), [key], newest_first),
            batch_no,
        )


def preview_merges(writes: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Return ``check_batches`` plus each batch's dry-run insert and replace counts, starting from an empty table."""
    checks = materialize(schema.check_batches(writes))
    is_new = col("batch_no") == F.min("batch_no").over(Window.partitionBy(schema.key))
    upsert_counts = (
        _filter_accepted_writes(writes, checks)
        .withColumn("is_new", is_new)
        .groupBy("batch_no")
        .agg(
            count_if("is_new").alias("n_inserted"),
            count_if(~col("is_new")).alias("n_replaced"),
        )
    )
    return checks.join(upsert_counts, "batch_no", "left").fillna(
        0, ["n_inserted", "n_replaced"]
    )


def merged_features(writes: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Return the result of merging all ``writes`` into an empty table, without persisting it."""
    accepted = _filter_accepted_writes(
        writes, materialize(schema.check_batches(writes))
    )
    return first_per_key(accepted, [schema.key], [desc("batch_no")]).drop("batch_no")


def _filter_accepted_writes(writes: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the rows of accepted batches. Keys are unique within each batch, so the result has no hot keys."""
    return writes.join(
        broadcast_if_small(checks.filter("accepted").select("batch_no")),
        "batch_no",
        "left_semi",
    )
