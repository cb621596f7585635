"""Batch ingestion of CSV files, archived JSON documents and sensor readings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from clickgrove.functions.numbers import is_above
from clickgrove.operators import activity
from clickgrove.operators.custom import map_batches
from clickgrove.sources.csv_files import read_csv
from clickgrove.sources.scratch import materialize
from clickgrove.sources.tables import register_input_view, read_table
from clickgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "unreadable_json_drops"


def import_csv_table(
    workspace: Workspace, csv_path: str, table_name: str, schema: str | None = None
) -> DataFrame:
    """Overwrite a catalog table from CSV files with headers, inferring types unless ``schema`` is given."""
    table_df = workspace.replace_table(
        table_name, read_csv(workspace.spark, csv_path, schema)
    )
    log.info(
        "Table %s has %d rows of %s.",
        table_name,
        table_df.count(),
        table_df.schema.simpleString(),
    )
    return workspace.spark.table(table_name)


def json_drops_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse archived JSON documents into records with a batch UDF, quarantining malformed documents."""
    documents_df = read_table(spark, data_dir, "json_drops")
    parsed_df = materialize(
        map_batches(documents_df, activity.unpack_documents, activity.UNPACKED_SCHEMA)
    )
    malformed_df = parsed_df.filter(isnull("record_no")).selectExpr(
        "drop_id", "arrived_at", "unreadable_body AS body"
    )
    Workspace(spark, work_dir).replace_table(QUARANTINE_TABLE, malformed_df)
    records_df = parsed_df.filter(isnotnull("record_no"))
    return records_df.select(
        "drop_id", "record_no", "arrived_at", *activity.RECORD_FIELDS
    )


def readings_above_threshold(
    spark: SparkSession, data_dir: str, threshold: float = 25
) -> DataFrame:
    """Register the sensor readings as a view and return those strictly above ``threshold``."""
    return spark.table(register_input_view(spark, data_dir, "events")).filter(
        is_above("value", threshold)
    )
