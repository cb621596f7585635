"""Validation of JSON prediction requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when

from clickgrove.functions.json_text import json_number, parse_object
from clickgrove.functions.names import as_column, quoted
from clickgrove.operators.relational import with_column_no_pushdown

_FIELDS = "_fields"


def validate_requests(
    requests: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Check that each ``body`` is a JSON object with a number within the inclusive ``bounds`` for every field.

    Adds a column per field with its parsed value, even if out of range, plus ``is_valid`` and ``reasons``, a
    comma-separated list such as 'sepal_width:missing,petal_width:out_of_range'. Supports batch and streaming input.
    """
    fields = parse_object(
        "body", ", ".join(f"{quoted(name)} string" for name in bounds)
    )
    numeric_columns = {name: json_number(col(_FIELDS)[name]) for name in bounds}
    field_errors = [
        when(col(_FIELDS)[name].isNull(), f"{name}:missing")
        .when(as_column(name).isNull(), f"{name}:not_number")
        .when(~as_column(name).between(low, high), f"{name}:out_of_range")
        for name, (low, high) in bounds.items()
    ]
    reasons = when(isnull(_FIELDS), "body:malformed").otherwise(
        concat_ws(",", *field_errors)
    )
    parsed = with_column_no_pushdown(requests, _FIELDS, fields).withColumns(
        numeric_columns
    )
    validated = with_column_no_pushdown(parsed, "reasons", reasons)
    return validated.withColumn("is_valid", col("reasons") == "").drop(_FIELDS)
