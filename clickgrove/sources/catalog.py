"""Read and register Spark catalog tables, which any session sharing the catalog can query by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickgrove.functions.names import quoted

# The table property that marks a table as published by this library.
OWNER_PROPERTY = "clickgrove.published"


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read an existing table or view by its qualified or unqualified name."""
    if not spark.catalog.tableExists(name):
        raise LookupError(f"The catalog has no table {name!r}.")
    return spark.table(name)


def register_external_table(
    spark: SparkSession, name: str, uri: str, schema: StructType
) -> None:
    """Register a Parquet directory as external table ``name``. Only this library's own tables can be replaced.

    If the schema is unchanged, only the location is updated, so the table stays available. Sessions that have
    already read the table must run ``REFRESH TABLE`` to see the new location.
    """
    identifier = ".".join(map(quoted, name.split(".")))
    location = "'" + uri.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if spark.catalog.tableExists(identifier):
        if OWNER_PROPERTY not in dict(
            spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect()
        ):
            raise ValueError(
                f"The catalog holds a table or view {name!r} that is not ours to replace."
            )
        if spark.table(identifier).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {identifier} SET LOCATION {location}")
            return
        spark.sql(f"DROP TABLE {identifier}")
    spark.sql(
        f"CREATE TABLE {identifier} ({schema.toNullable().toDDL()}) USING parquet "
        f"LOCATION {location} TBLPROPERTIES ('{OWNER_PROPERTY}' = 'true')"
    )
