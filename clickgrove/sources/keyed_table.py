"""A persisted table with a primary key that supports upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from clickgrove.functions.names import quoted
from clickgrove.operators.joins import join_null_safe
from clickgrove.operators.relational import first_per_key, union_all
from clickgrove.sources.catalog import register_external_table
from clickgrove.sources.small import from_rows
from clickgrove.sources.versions import Version, VersionedFolder
from clickgrove.sources.workspace import Workspace

MAX_IN_LIST_KEYS = 64

_DELETED = "_deleted"
_BATCH_AGE = "_age"


class KeyedTable:
    """A merge-on-read table stored as a Parquet snapshot plus subsequent change batches.

    An upsert writes only its own rows, so its cost scales with the batch size rather than the table size. Once
    ``max_pending`` batches accumulate, they are compacted into a new snapshot. Batch numbers must increase, and
    batches that were already applied are skipped, which makes replays idempotent.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        keys: Sequence[str],
        max_pending: int = 8,
    ):
        """Open the table, creating an empty one if it does not exist in the workspace."""
        self.name = name
        self.keys = list(keys)
        self._spark = workspace.spark
        self._schema = schema
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self._max_pending = max_pending
        self._versions = VersionedFolder(workspace.root / "keyed_tables" / name)
        definition = {"columns": self._types, "primary_key": self.keys}
        stored_definition = (
            self._versions.folder / "definition.json"
        ).read_or_create_json(lambda: definition)
        if stored_definition != definition:
            raise ValueError(f"Table {name!r} was created as {stored_definition}.")

    def last_batch(self) -> int | None:
        """Return the number of the last applied batch, if any."""
        latest = self._versions.latest()
        return latest.note["batch_no"] if latest else None

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._fold(list(map(self._scan, self._live_versions())))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df`` on its columns, which must be immutable per primary key.

        Rows are filtered before batches are merged. A predicate on the first column is pushed down to the scan:
        equality checks for a few values, otherwise a min/max range. Files are sorted by key, so the scan can skip
        non-matching row groups and pages.
        """
        dfs = list(map(self._scan, self._live_versions()))
        if not dfs:
            return self._fold(dfs)
        # An inner join runs once over the union, whereas Spark would push a semi join into every branch.
        matched_df = join_null_safe(
            _union_with_batch_age(dfs).filter(_pushdown_filter(keys_df)),
            keys_df.distinct(),
            keys_df.columns,
        )
        latest_df = (
            first_per_key(matched_df, self.keys, [_BATCH_AGE])
            if len(dfs) > 1
            else matched_df
        )
        return self._fold([latest_df.drop(_BATCH_AGE)])

    def publish(self) -> DataFrame:
        """Compact any pending batches into a Parquet snapshot and register it in the catalog under the table name."""
        versions = self._live_versions()
        snapshot = versions[0] if len(versions) == 1 else self._add_snapshot(versions)
        register_external_table(
            self._spark, self.name, snapshot.data_uri, StructType.fromDDL(self._schema)
        )
        return self._scan(snapshot).drop(_DELETED)

    def upsert(
        self, df: DataFrame, batch_no: int, deleted_keys: DataFrame | None = None
    ) -> bool:
        """Atomically upsert ``df`` and delete ``deleted_keys``. Return False if the batch was already applied.

        Keys must be unique within a batch. External input goes through ``operators.merging``, which validates this.
        ``deleted_keys`` must also include any non-key column that ``lookup`` will match on.
        """
        versions = self._live_versions()
        if (
            versions
            and versions[-1].note["batch_no"] is not None
            and batch_no <= versions[-1].note["batch_no"]
        ):
            return False
        batch_df = df.withColumn(_DELETED, lit(False))
        if deleted_keys is not None and versions:
            common_columns = [
                quoted(name) for name in deleted_keys.columns if name in self._types
            ]
            tombstones_df = deleted_keys.select(
                *common_columns, lit(True).alias(_DELETED)
            )
            batch_df = batch_df.unionByName(tombstones_df, allowMissingColumns=True)
        casts = (
            f"CAST({quoted(name)} AS {data_type})"
            for name, data_type in self._types.items()
        )
        batch_df = (
            batch_df.selectExpr(*casts, _DELETED)
            .hint("rebalance")
            .sortWithinPartitions(*self.keys)
        )
        versions.append(
            self._versions.add(
                batch_df.write.parquet,
                {"batch_no": batch_no, "n_pending": len(versions)},
            )
        )
        if len(versions) > self._max_pending:
            self._add_snapshot(versions)
        return True

    def _add_snapshot(self, versions: list[Version]) -> Version:
        snapshot_df = self._fold(list(map(self._scan, versions))).withColumn(
            _DELETED, lit(False)
        )
        metadata = {
            "batch_no": versions[-1].note["batch_no"] if versions else None,
            "n_pending": 0,
        }
        return self._versions.add(
            snapshot_df.sortWithinPartitions(*self.keys).write.parquet, metadata
        )

    def _live_versions(self) -> list[Version]:
        """Return the latest snapshot followed by its pending batches."""
        latest = self._versions.latest()
        if latest is None:
            return []
        earlier_numbers = range(latest.number - latest.note["n_pending"], latest.number)
        return [*map(self._versions.get, earlier_numbers), latest]

    def _scan(self, version: Version) -> DataFrame:
        return self._spark.read.schema(f"{self._schema}, {_DELETED} boolean").parquet(
            version.data_uri
        )

    def _fold(self, dfs: list[DataFrame]) -> DataFrame:
        if not dfs:
            return from_rows(self._spark, [], self._schema)
        df, *batch_dfs = dfs
        if batch_dfs:
            changes_df = _union_with_batch_age(batch_dfs)
            unchanged_df = join_null_safe(
                df, changes_df.select(*self.keys), self.keys, "left_anti"
            )
            df = unchanged_df.unionByName(
                first_per_key(changes_df, self.keys, [_BATCH_AGE]).drop(_BATCH_AGE)
            )
        return df.filter(~col(_DELETED)).drop(_DELETED)


def _union_with_batch_age(dfs: list[DataFrame]) -> DataFrame:
    """Union ``dfs`` (oldest first), tagging each row with its batch age, where 0 is the latest batch."""
    return union_all(
        df.withColumn(_BATCH_AGE, lit(age)) for age, df in enumerate(dfs[::-1])
    )


def _pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a predicate that matches every value of the first column and can be checked against Parquet statistics."""
    column = col(quoted(keys_df.columns[0]))
    stats = keys_df.agg(F.min(column), F.max(column), count(column)).toArrow()
    min_value, max_value, n_values = (field[0].as_py() for field in stats.columns)
    in_range = column.between(lit(min_value), lit(max_value)) | column.isNull()
    if n_values > MAX_IN_LIST_KEYS:
        return in_range
    values = keys_df.select(column).filter(column.isNotNull()).toArrow()[0].to_pylist()
    return in_range & reduce(
        or_, (column == lit(value) for value in values), column.isNull()
    )
