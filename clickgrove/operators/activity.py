"""Parse JSON documents of user activity into records.

A document is an array of objects or a single object. Unknown fields are ignored, and a field of the wrong type
becomes null without affecting the others. An empty array or a blank body yields no records. Any other body,
such as truncated JSON, is treated as *unreadable*.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, posexplode_outer

from clickgrove.functions.json_text import as_written, parse_objects

RECORD_FIELDS = ("user_id", "category", "value")
RECORD_SCHEMA = "user_id bigint, category string, value int"
UNPACKED_SCHEMA = f"drop_id bigint, arrived_at timestamp, record_no int, {RECORD_SCHEMA}, unreadable_body string"

_UNPACKED_FIELDS = pa.struct(
    {
        "record_no": pa.int32(),
        "user_id": pa.int64(),
        "category": pa.string(),
        "value": pa.int32(),
        "unreadable_body": pa.string(),
    }
)


def parse_activity_records(
    documents: DataFrame, *, mark_unreadable: bool = False
) -> DataFrame:
    """Explode each ``body`` into one row per record, indexed by ``record_no``. Supports batch and streaming input.

    Unreadable bodies are dropped unless ``mark_unreadable`` is set, in which case each yields one all-null record.
    """
    passthrough_columns = [name for name in documents.columns if name != "body"]
    parsed = documents.select(
        "*", parse_objects("body", RECORD_SCHEMA).alias("records")
    )
    # Use the outer explode so Spark does not parse the JSON a second time to filter out empty arrays.
    exploded = parsed.select(
        "*", posexplode_outer("records").alias("record_no", "record")
    )
    row_filter = isnotnull("record_no") | (isnull("records") & lit(mark_unreadable))
    category = as_written(col("record.category"), "body").alias("category")
    return exploded.filter(row_filter).select(
        *passthrough_columns, "record_no", "record.user_id", category, "record.value"
    )


def unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse Arrow batches of documents into ``UNPACKED_SCHEMA``, with one row per record or unreadable body."""
    for batch in batches:
        document_indices, rows = [], []
        for index, body in enumerate(batch["body"].to_pylist()):
            parsed_rows = _parse_body(body)
            document_indices += [index] * len(parsed_rows)
            rows += parsed_rows
        documents = batch.select(["drop_id", "arrived_at"]).take(
            pa.array(document_indices, pa.int32())
        )
        fields = pa.array(rows, _UNPACKED_FIELDS).flatten()
        yield pa.record_batch(
            [*documents.columns, *fields],
            [*documents.column_names, *_UNPACKED_FIELDS.names],
        )


def _reject_json_constant(token: str) -> None:
    raise ValueError(f"{token} is not JSON.")


# Keep floats as raw bytes to preserve their original formatting.
_DECODER = json.JSONDecoder(
    parse_constant=_reject_json_constant, parse_float=str.encode
)


def _parse_body(body: str) -> list[tuple]:
    try:
        document = _DECODER.decode(body.strip(" \t\r\n") or "[]")
    except (ValueError, RecursionError):
        document = None
    records = document if isinstance(document, list) else [document]
    if not all(isinstance(record, dict) for record in records):
        return [(None, None, None, None, body)]
    return [
        (record_no, *_fields(record), None) for record_no, record in enumerate(records)
    ]


def _fields(record: dict) -> tuple:
    return (
        _int_or_none(record.get("user_id"), 64),
        _encode_text(record.get("category")),
        _int_or_none(record.get("value"), 32),
    )


def _int_or_none(value: object, n_bits: int) -> int | None:
    return (
        value
        if type(value) is int and -(1 << n_bits - 1) <= value < 1 << n_bits - 1
        else None
    )


def _encode_text(value: object) -> bytes | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else _to_compact_json(value)
    return text.encode(errors="replace")


def _to_compact_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(element)}"
                for key, element in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return (
        value.decode()
        if isinstance(value, bytes)
        else json.dumps(value, ensure_ascii=False)
    )
