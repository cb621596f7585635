"""The root directory where jobs store their tables, models, run logs and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickgrove.session import map_concurrently
from clickgrove.sources.catalog import register_external_table
from clickgrove.sources.files import SharedPath
from clickgrove.sources.scratch import new_scratch_path
from clickgrove.sources.versions import Version, VersionedFolder


class Workspace:
    """Output storage shared by all jobs with the same ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = SharedPath(spark, str(root) if root else new_scratch_path(spark))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return a DataFrame over the written data.

        The previous version stays readable during the write, so ``df`` may be derived from it.
        The table is also registered in the catalog for use with ``spark.table`` and SQL.
        """
        version = self._versions(name).add(
            df.write.parquet, {"schema": df.schema.jsonValue()}
        )
        stored_df = self._read(version)
        register_external_table(self.spark, name, version.data_uri, stored_df.schema)
        return stored_df

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Run ``replace_table`` for several tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.replace_table(name, tables[name]), tables
        )

    def table(self, name: str) -> DataFrame:
        return self._read(self.table_version(name))

    def table_version(self, name: str) -> Version:
        version = self._versions(name).latest()
        if version is None:
            raise LookupError(f"No table {name!r} has been stored in {self.root.uri}.")
        return version

    def has_table(self, name: str) -> bool:
        return bool(self._versions(name).numbers())

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.root / "tables" / name)

    def _read(self, version: Version) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(version.note["schema"])
        ).parquet(version.data_uri)
