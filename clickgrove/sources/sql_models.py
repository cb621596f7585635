"""SQL models: parameterized queries that can each be published as multiple views."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def publish_view(
    spark: SparkSession, view_name: str, model_sql: str, **parameters: Any
) -> DataFrame:
    """Bind the ``:name`` parameters of ``model_sql``, register it as a temp view and return the view's DataFrame.

    Values are bound by Spark, never interpolated into the SQL. Lists are intended for ``IN (:name)`` and are bound
    element by element to preserve predicate pushdown. Use ``IDENTIFIER(:name)`` for table names.
    """
    bindings = {}
    for name, value in parameters.items():
        if isinstance(value, (list, tuple)):
            elements = {
                f"{name}__{index}": element
                for index, element in enumerate(value or [None])
            }
            model_sql = re.sub(
                rf":{name}\b", ", ".join(f":{marker}" for marker in elements), model_sql
            )
            bindings.update(elements)
        else:
            bindings[name] = value
    spark.sql(model_sql, bindings).createOrReplaceTempView(view_name)
    return spark.table(view_name)
