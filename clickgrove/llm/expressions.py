"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    make_valid_utf8,
    sequence,
    transform,
    translate,
    when,
)


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, or an empty string for null."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, which preserves string length and is locale-independent."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal, so that a large lookup does not bloat the query plan."""
    return from_json(lit(json.dumps(value)), data_type)


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is null or not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def in_first_fold(key: str, n_folds: int) -> Column:
    """Return whether the CRC-32 of the key as a string is divisible by ``n_folds``, or null for a null key."""
    return crc32(col(key).cast("string").cast("binary")) % n_folds == 0
