"""The only entry points for moving data between Spark and the driver. Both are for data of known or checked size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class SizeLimitError(ValueError):
    """Raised when data that must fit in one process, such as a vocabulary or a model, exceeds its size limit."""


def from_rows(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame, such as a lookup table, from dicts, tuples or ``Row`` objects without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, or raise ``SizeLimitError`` if it exceeds ``limit`` rows. Never truncates."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"Expected at most {limit:,} {description}.")
    return rows
