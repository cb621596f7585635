"""Profiling jobs for Spark catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickgrove.operators.quality import column_profile
from clickgrove.operators.relational import union_all
from clickgrove.plans import sales, streams
from clickgrove.sources.catalog import read_catalog_table
from clickgrove.sources.workspace import Workspace


def catalog_table_profile(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Profile the columns of catalog tables, reading each table by name from a new Spark session.

    If ``tables`` is empty, refresh and profile the customer feature table and the streaming sales table.
    """
    if not tables:
        work_dir, tables = Workspace(spark, work_dir).root.uri, (
            sales.CUSTOMER_TABLE,
            streams.SALES_TABLE,
        )
        sales.customer_feature_merge(spark, data_dir, work_dir)
        streams.stream_sales_per_minute(spark, data_dir, work_dir)
    reader_session = spark.newSession()
    return union_all(
        column_profile(read_catalog_table(reader_session, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
