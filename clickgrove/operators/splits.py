"""Train/test splits. Each adds ``split_name`` and is deterministic regardless of input partitioning or row order."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from clickgrove.operators.ordering import add_row_numbers
from clickgrove.sources.small import collect_bounded

TRAIN = "train"
TEST = "test"

MAX_CLASSES = 100
MAX_RANKED_ROWS = 1_000_000

_DRAW_BITS = 64
_HISTOGRAM_BITS = 12


@dataclass(frozen=True)
class Split:
    """A DataFrame with a ``split_name`` column, and the exact train and test row counts."""

    rows: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split_name") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split_name") == TEST)


def split_in_order(
    df: DataFrame, order_by: Sequence[str], train_fraction: float = 0.8
) -> Split:
    """Assign the first ``floor(train_fraction * n)`` rows to train and the rest to test. Also adds ``row_no``."""
    numbered, n_rows = add_row_numbers(df, order_by)
    n_train = math.floor(_to_fraction(train_fraction) * n_rows)
    return Split(
        numbered.withColumn("split_name", _split_name(col("row_no") > n_train)),
        n_train,
        n_rows - n_train,
    )


def split_at_random(
    df: DataFrame, keys: Sequence[str], train_fraction: float = 0.7, seed: int = 42
) -> DataFrame:
    """Assign each key to train with probability ``train_fraction``. Sizes are approximate and no shuffle is needed."""
    uniform = shiftrightunsigned(_seeded_hash(keys, seed), 11) / 2**53
    return df.withColumn(
        "split_name", _split_name(uniform >= float(_to_fraction(train_fraction)))
    )


def split_holdout(df: DataFrame, key: str, test_fraction: float, seed: int) -> Split:
    """Hold out exactly ``ceil(test_fraction * n)`` rows, chosen by a seeded hash of the unique ``key``."""
    split = _split_by_quota(df, key, lit(0), test_fraction, seed)
    return Split(split.rows.drop("class_test_rows"), split.n_train, split.n_test)


def split_stratified(
    df: DataFrame, key: str, label: str, test_fraction: float, seed: int
) -> Split:
    """Like ``split_holdout``, but preserve class proportions. Also adds the class's quota as ``class_test_rows``."""
    return _split_by_quota(df, key, col(label), test_fraction, seed)


def class_balance(split_df: DataFrame, label: str) -> DataFrame:
    """Compute ``n_rows`` and ``class_share`` per class for each split, and overall under the split name 'all'."""
    counts = (
        split_df.groupBy("split_name", label)
        .count()
        .withColumn("split_name", explode(array("split_name", lit("all"))))
        .groupBy("split_name", label)
        .agg(F.sum("count").alias("n_rows"))
    )
    return counts.withColumn(
        "class_share",
        col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split_name")),
    )


def allocate_class_quotas(
    sizes: Mapping[Hashable, int], n_samples: int
) -> dict[Hashable, int]:
    """Allocate ``n_samples`` in proportion to class sizes by largest remainder, breaking ties by the lower label."""
    n_rows = sum(sizes.values())
    quotas = {label: n_samples * size // n_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes,
        key=lambda label: (-(n_samples * sizes[label] % n_rows), label is None, label),
    )
    for label in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _split_by_quota(
    df: DataFrame, key: str, label: Column, test_fraction: float, seed: int
) -> Split:
    """Hold out the rows with the lowest hashes in each class, without sorting or shuffling the full table.

    Hashes are uniform, so a histogram of their leading bits is balanced. It identifies the bucket in which a class
    reaches its quota. Ranking only that bucket gives the cutoff sort key, and rows at or below it are held out.
    """
    key_hash = _seeded_hash([key], seed)
    sort_key = struct(key_hash.alias("draw"), col(key).alias("key"))
    sort_keys = df.select(label.alias("label"), sort_key.alias("ticket"))
    histograms = _bucket_histograms(sort_keys, _HISTOGRAM_BITS)
    sizes = {value: sum(histogram.values()) for value, histogram in histograms.items()}
    n_rows = sum(sizes.values())
    n_test = math.ceil(_to_fraction(test_fraction) * n_rows)
    quotas = allocate_class_quotas(sizes, n_test)
    cutoff_ranks = {value: quota for value, quota in quotas.items() if quota}
    cutoff_keys = _sort_keys_at_ranks(
        sort_keys, cutoff_ranks, histograms, _HISTOGRAM_BITS
    )
    split_df = df.withColumns(
        {
            "split_name": _split_name(sort_key <= _lookup_by_class(label, cutoff_keys)),
            "class_test_rows": _lookup_by_class(label, quotas).cast("bigint"),
        }
    )
    return Split(split_df, n_rows - n_test, n_test)


def _hash_bucket(n_bits: int) -> Column:
    return shiftright("ticket.draw", _DRAW_BITS - n_bits)


def _bucket_histograms(
    sort_keys: DataFrame, n_bits: int
) -> dict[Hashable, dict[int, int]]:
    """Count rows per class and bucket, where the bucket is the leading ``n_bits`` bits of the hash."""
    histograms = defaultdict(dict)
    bucket_counts = sort_keys.groupBy("label", _hash_bucket(n_bits)).count()
    for value, bucket, size in collect_bounded(
        bucket_counts, MAX_CLASSES << _HISTOGRAM_BITS, "class buckets"
    ):
        histograms[value][bucket] = size
    return histograms


def _locate_rank(rank: int, histogram: Mapping[int, int]) -> tuple[int, int]:
    """Return the bucket containing the row at this 1-based rank, and the row's rank within that bucket."""
    for bucket in sorted(histogram):
        if rank <= histogram[bucket]:
            return bucket, rank
        rank -= histogram[bucket]
    raise ValueError("The rank exceeds the number of rows.")


def _sort_keys_at_ranks(
    sort_keys: DataFrame,
    ranks: Mapping[Hashable, int],
    histograms: Mapping[Hashable, Mapping[int, int]],
    n_bits: int,
) -> dict[Hashable, Column]:
    """Return each class's sort key at the given rank as a literal. Buckets too large for one task are subdivided."""
    label = col("label")
    buckets = {}
    local_ranks = {}
    for value, rank in ranks.items():
        buckets[value], local_ranks[value] = _locate_rank(rank, histograms[value])
    candidates = sort_keys.filter(
        _hash_bucket(n_bits) == _lookup_by_class(label, buckets)
    )
    new_bits = n_bits + _HISTOGRAM_BITS
    if new_bits <= _DRAW_BITS and any(
        histograms[value][bucket] > MAX_RANKED_ROWS for value, bucket in buckets.items()
    ):
        return _sort_keys_at_ranks(
            candidates, local_ranks, _bucket_histograms(candidates, new_bits), new_bits
        )
    ranked = candidates.withColumn(
        "place", row_number().over(Window.partitionBy(label).orderBy("ticket"))
    )
    matches = ranked.filter(col("place") == _lookup_by_class(label, local_ranks))
    return {
        value: struct(lit(key_hash).cast("bigint").alias("draw"), lit(key).alias("key"))
        for value, (key_hash, key) in matches.select("label", "ticket").collect()
    }


def _lookup_by_class(
    label: Column, values_by_class: Mapping[Hashable, Column | int]
) -> Column:
    case_expr = lit(None)
    for class_label, value in values_by_class.items():
        case_expr = when(label.eqNullSafe(lit(class_label)), value).otherwise(case_expr)
    return case_expr


def _seeded_hash(keys: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), *keys)


def _split_name(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def _to_fraction(value: float) -> Fraction:
    """Convert a decimal in [0, 1] to an exact fraction, so floating-point error cannot change a row count."""
    if not 0 <= value <= 1:
        raise ValueError(f"A share lies between 0 and 1, unlike {value}.")
    return Fraction(str(value))
