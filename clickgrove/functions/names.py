"""Helpers for quoting and sanitizing column names derived from data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, translate

# Characters that table formats reject in column names, in addition to spaces.
INVALID_NAME_CHARACTERS = ",;{}()=\n\t"


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    return col(quoted(column)) if isinstance(column, str) else column


def sanitize_name(name: str) -> str:
    """Replace spaces in ``name`` with underscores and remove invalid characters."""
    return name.translate(str.maketrans(" ", "_", INVALID_NAME_CHARACTERS))


def sanitize_name_values(text: Column) -> Column:
    """Apply the ``sanitize_name`` rules to every value in a column."""
    return translate(text, " " + INVALID_NAME_CHARACTERS, "_")


def sanitize_unique_names(names: Iterable[str]) -> list[str]:
    """Sanitize names, resolving case-insensitive collisions by suffixing later duplicates with ``_2``, ``_3``, etc."""
    sanitized = [sanitize_name(name) for name in names]
    reserved = {name.lower() for name in sanitized}
    assigned: dict[str, str] = {}
    for name in sanitized:
        candidate, suffix = name, 1
        while candidate.lower() in assigned or (
            suffix > 1 and candidate.lower() in reserved
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        assigned[candidate.lower()] = candidate
    return list(assigned.values())
