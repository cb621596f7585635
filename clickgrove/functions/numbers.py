"""Numeric expressions with explicit handling of null, NaN and infinity.

Spark orders NaN above every number, including infinity, so a plain ``x > 15`` is true for NaN.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnan,
    lit,
    regexp_extract,
    try_divide,
    when,
)

from clickgrove.functions.names import as_column, quoted

# Differences below this are floating-point noise and are ignored in feature ranking and outlier detection.
FLOAT_TOLERANCE = 1e-9
TOLERANCE_DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def all_finite(names: Iterable[str]) -> Column:
    """Return true if every named column is finite, otherwise false or null."""
    return expr(
        " AND ".join(f"abs(double({quoted(name)})) < double('inf')" for name in names)
    )


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def is_above(value: Column | str, threshold: float) -> Column:
    """Return ``value > threshold``, or false for NaN."""
    return (as_column(value) > threshold) & ~isnan(as_column(value))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zero_below(value: Column, tolerance: float = FLOAT_TOLERANCE) -> Column:
    """Return 0 where ``abs(value) < tolerance``, leaving other values and nulls unchanged."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def digits_to_int(text: Column | str) -> Column:
    """Parse a digit string as an int, ignoring surrounding spaces and leading zeros; return null if invalid."""
    return regexp_extract(as_column(text), r"^ *0*([0-9]+) *\z", 1).try_cast("int")
