"""Join helpers for large tables and skewed keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from clickgrove.session import SHUFFLE_PARTITIONS
from clickgrove.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

_SALT_COLUMN = "_salt"
_REPLICA_COLUMN = "_copy"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided join on ``keys``, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a join strategy hint to a lookup table based on its measured uncompressed size.

    A small table is broadcast to avoid shuffling the other side. A larger one uses a sort-merge join, which
    shuffles both sides and lets adaptive query execution split skewed partitions.
    """
    return df.hint("broadcast" if uncompressed_bytes(df) <= max_bytes else "merge")


def uncompressed_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's aggregates. Unlike a window, this never needs a whole group in one task."""
    return join_null_safe(df, broadcast_if_small(materialize(aggregates)), keys)


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys that are salted across tasks, at the cost of replicating matching rows on the other side.

    ``n_salts`` maps each key to its number of salts; None represents the null key.
    """

    n_salts: Mapping[Hashable, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect keys whose rows exceed half an average shuffle partition. There are at most two per partition.

        Each gets enough salts to fall below that size, rounded up to a power of two to limit CASE WHEN branches.
        """
        n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        rows_per_salt = max(df.count() / (2 * n_partitions), 1)
        hot_key_counts = df.groupBy(key).count().filter(col("count") > rows_per_salt)
        return cls(
            {
                value: 2 ** math.ceil(math.log2(n_rows / rows_per_salt))
                for value, n_rows in hot_key_counts.collect()
            }
        )

    def salt(self, key: str, *hash_columns: Column | str) -> Column:
        """Assign each row on the skewed side one of its key's salts by hashing ``hash_columns``."""
        return pmod(F.hash(*hash_columns), self._count(key))

    def every_salt(self, key: str) -> Column:
        """Explode the replicated side into one row per salt. Null keys never match, so they are dropped."""
        return explode(when(isnotnull(key), sequence(lit(0), self._count(key) - 1)))

    def _count(self, key: str) -> Column:
        keys_by_salt_count = defaultdict(list)
        for value, n_salts in self.n_salts.items():
            keys_by_salt_count[n_salts].append(value)
        cases = [
            when(col(key).isin(*values), n_salts)
            for n_salts, values in keys_by_salt_count.items()
        ]
        return coalesce(*cases, when(isnull(key), self.n_salts.get(None)), lit(1))


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Perform a salted inner or left join of two large tables where a few left keys, or null, may dominate.

    ``strategy`` is either 'merge', which spills to disk and handles any size, or 'shuffle_hash', which avoids
    sorting the left side but holds one right-side partition in memory. Salts are independent of row order, so a
    retried task sends each row to the same partition.
    """
    hot_keys = HotKeys.of(left, left_key)
    salted = left.withColumn(
        _SALT_COLUMN, hot_keys.salt(left_key, spark_partition_id(), struct("*"))
    )
    replicated = right.withColumn(_REPLICA_COLUMN, hot_keys.every_salt(right_key)).hint(
        strategy
    )
    condition = (col(left_key) == col(right_key)) & (
        col(_SALT_COLUMN) == col(_REPLICA_COLUMN)
    )
    return salted.join(replicated, condition, how).drop(_SALT_COLUMN, _REPLICA_COLUMN)
