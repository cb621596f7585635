"""Removing runs of lines that occurred before anywhere in the corpus, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickgrove.llm.expressions import index_range, let
from clickgrove.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    temp_column_name,
    enrich_documents,
)

_TRIM_CHARACTERS = " \t\r"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line that lies in a later occurrence of some ``window`` consecutive lines.

    Windows overlap, and are ordered by ``doc_id`` (nulls last, ties by text hash) and then by position, so a
    document can repeat itself too. Lines end at a line feed and are compared without the spaces, tabs and carriage
    returns around them, by a 128-bit hash. A window of blank lines only is never a repeat.

    ``text`` is replaced by the lines that stay, and ``n_lines``, ``n_lines_removed`` and ``removed`` are added, the
    last as the merged runs ``(first_line, last_line)``, counted from 0. Columns of these names are replaced and all
    others stay. A text of fewer lines than a window is unchanged, and a null text stays null with 0 lines. Rows
    equal in id and text are one document and all get its result. An empty table stays empty.

    Occurrences of a window meet only in an aggregate, which picks the first. Each document then learns which of its
    windows came first, so nothing is ever joined or gathered by window, however frequent one is. The work per
    document is linear in its length.
    """
    return _deduplicate_lines(docs, window, lambda result: result)


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """``remove_repeated_lines`` without its added columns, and without the rows that lose every line."""
    name = temp_column_name()
    cleaned = _deduplicate_lines(
        docs, window, lambda result: struct(result.alias(name))
    )
    result = col(name)
    is_emptied = (result["n_lines"] > 0) & (
        result["n_lines_removed"] == result["n_lines"]
    )
    # A filter would be pushed below the projection, and every text be cleaned twice.
    remains = explode(when(~is_emptied, array(result["text"])))
    return cleaned.withColumn(name, remains).withColumn("text", col(name)).drop(name)


def _deduplicate_lines(
    docs: DataFrame, window: int, as_fields: Callable[[Column], Column]
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one line.")
    hashes = let(_trimmed_lines(), lambda lines: _window_hashes(lines, window))
    occurrence = struct(isnull("doc_id"), *DOCUMENT_KEY, "start")
    firsts = (
        docs.select(*document_key(), inline(hashes))
        .groupBy("low", "high")
        .agg(F.min(occurrence).alias("at"))
    )
    by_document = (
        firsts.select("at.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("start").alias("starts"))
    )

    def cleaned(first_windows: Column) -> Column:
        starts = let(_trimmed_lines(), lambda lines: _window_starts(lines, window))
        later = array_except(starts, coalesce(first_windows["starts"], array()))
        covered = array_distinct(
            flatten(transform(later, lambda start: sequence(start, start + window - 1)))
        )
        return as_fields(
            let(
                _split_lines(),
                lambda lines: let(
                    covered, lambda positions: _remove_covered_lines(lines, positions)
                ),
            )
        )

    return enrich_documents(docs, by_document, cleaned)


def _split_lines() -> Column:
    return coalesce(split("text", "\n"), array())


def _trimmed_lines() -> Column:
    return transform(_split_lines(), lambda line: btrim(line, lit(_TRIM_CHARACTERS)))


def _window_starts(lines: Column, window: int) -> Column:
    def has_content(start: Column) -> Column:
        return sum(octet_length(lines[start + step]) for step in range(window)) > 0

    return F.filter(index_range(size(lines) - window + 1), has_content)


def _window_hashes(lines: Column, window: int) -> Column:
    def hashed(start: Column) -> Column:
        members = [lines[start + step] for step in range(window)]
        return struct(
            start.alias("start"),
            xxhash64(*members).alias("low"),
            xxhash64(lit(1), *members).alias("high"),
        )

    return transform(_window_starts(lines, window), hashed)


def _remove_covered_lines(lines: Column, covered: Column) -> Column:
    kept = transform(
        array_except(index_range(size(lines)), covered),
        lambda position: lines[position],
    )
    run_starts = array_except(
        covered, transform(covered, lambda position: position + 1)
    )
    run_ends = array_except(covered, transform(covered, lambda position: position - 1))
    runs = zip_with(
        run_starts,
        run_ends,
        lambda a, b: struct(a.alias("first_line"), b.alias("last_line")),
    )
    return struct(
        when(size(lines) > 0, array_join(kept, "\n")).alias("text"),
        size(lines).cast("bigint").alias("n_lines"),
        size(covered).cast("bigint").alias("n_lines_removed"),
        runs.alias("removed"),
    )
