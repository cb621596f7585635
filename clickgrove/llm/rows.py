"""Helpers for joining results back to source rows, handling extra columns, null ids and duplicates."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from clickgrove.operators.joins import uncompressed_bytes
from clickgrove.session import session_settings
from clickgrove.sources.scratch import materialize, new_scratch_path

DOCUMENT_KEY = ("doc_id", "text_hash")
MAX_BROADCAST_KEY_BYTES = 16 * 2**20

_BITMAP_WORDS = 2**18

_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize one step of a long job as a reliable checkpoint.

    Skewed join partitions are split even if that requires an extra shuffle. Shuffle files are cleaned up as soon
    as the checkpoint is written, so a job's disk usage is that of its largest step.
    """
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df.select("*"))


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Run ``checkpoint_step`` and round-trip the result through Parquet, for small DataFrames in iterative jobs.

    A checkpoint inherits its plan's size estimate, which every join squares. After several iterations the estimate
    has millions of digits and planning takes longer than execution. A written table has accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession)
    checkpoint_step(df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions for a documents table."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def enrich_documents(
    docs: DataFrame, lookup_df: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Add the fields of ``derive_fields(row)``, where ``row`` is the document's only row in ``lookup_df``, or null."""
    temp_col = temp_column_name()
    joined_df = docs.join(
        checkpoint_step(lookup_df).select(F.struct("*").alias(temp_col)),
        _matches_document_key(temp_col),
        "left",
    )
    return with_struct_fields(joined_df, derive_fields(col(temp_col))).drop(temp_col)


def semi_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``DOCUMENT_KEY`` is in ``keys``.

    Small key sets are broadcast. For large ones, a fixed-size broadcast bitmap prefilters the texts before the shuffle.
    """
    return _filter_by_keys(docs, keys, "left_semi")


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``DOCUMENT_KEY`` is not in ``keys``, the complement of ``semi_join_documents``."""
    return _filter_by_keys(docs, keys, "left_anti")


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hashes of ``key_cols``, or all rows if there are fewer.

    Rows are prefiltered by a hash threshold so that the final sort sees only slightly more than ``max_rows`` rows.
    """
    key_hash = pmod(xxhash64(*key_cols), lit(2**52))
    fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * 2**52)
        .orderBy(key_hash, *key_cols)
        .limit(max_rows)
    )


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_col = temp_column_name()
    key_structs = checkpoint_step(keys.select(F.struct(*DOCUMENT_KEY).alias(key_col)))
    if uncompressed_bytes(key_structs) <= MAX_BROADCAST_KEY_BYTES:
        return docs.join(broadcast(key_structs), _matches_document_key(key_col), how)
    word_index, bit_mask = _bitmap_position(
        *(col(key_col)[field] for field in DOCUMENT_KEY)
    )
    bitmap = broadcast(
        checkpoint_step(
            key_structs.groupBy(word_index.alias(f"{key_col}_no")).agg(
                bit_or(bit_mask).alias(f"{key_col}_bits")
            )
        )
    )
    word_index, bit_mask = _bitmap_position(*document_key())
    in_bitmap = (word_index == col(f"{key_col}_no")) & (
        bit_mask.bitwiseAND(col(f"{key_col}_bits")) != 0
    )
    filtered_df = docs.join(bitmap, in_bitmap, "left_semi").join(
        key_structs.hint("merge"), _matches_document_key(key_col), how
    )
    return (
        filtered_df
        if how == "left_semi"
        else docs.join(bitmap, in_bitmap, "left_anti").union(filtered_df)
    )


def _bitmap_position(doc_id: Column, text_hash: Column) -> tuple[Column, Column]:
    """Return a key's word index in the bitmap and its bit mask within that word."""
    key_hash = xxhash64(doc_id.cast("string"), text_hash)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    return pmod(key_hash, lit(_BITMAP_WORDS)), bit_mask


def _matches_document_key(struct_col: str) -> Column:
    return col("doc_id").eqNullSafe(col(struct_col)["doc_id"]) & (
        xxhash64("text") == col(struct_col)["text_hash"]
    )
