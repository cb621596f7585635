"""Finding license statements in texts by ordered signature rules, with built-in functions only."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    exists,
    flatten,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from clickgrove.llm.expressions import (
    ascii_lower,
    nested_literal,
    index_range,
    let,
    text_or_empty,
)
from clickgrove.llm.license_rules import CONTEXT_RADIUS, RULES, Rule
from clickgrove.llm.rows import with_struct_fields

# In a lower-cased text: ASCII digits and letters, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``detections``, the ``licenses`` of those that stand, and their top confidence ``score``.

    A detection has its ``rule`` (the position in ``rules``), ``label``, ``confidence``, ``first_word`` and
    ``last_word`` (from 0), and is ``suppressed`` if a longer one contains it, or if one of an earlier rule overlaps
    it without lying inside it. ``licenses`` is distinct and sorted.

    Whole texts are scanned in one projection. A rule is tried only around each occurrence of its keyword, and a
    detection is held only against those nearby, so the work is linear in a text's length. A null or empty text has
    0 words, no detections and score 0. Only ``text`` is read, so copies get equal results. Columns of the four names
    are replaced, and an empty table stays empty.
    """
    words = regexp_extract_all(ascii_lower(text_or_empty("text")), lit(WORD), 0)

    def scanned(words: Column) -> Column:
        detections = let(_matches_by_keyword(words, rules), _resolve_overlaps)
        return let(detections, lambda found: _summarize_detections(words, found))

    return with_struct_fields(docs, let(words, scanned))


def _matches_by_keyword(words: Column, rules: Sequence[Rule]) -> Column:
    """In the order of the text, the matches of each keyword occurrence that has any."""
    gated = defaultdict(list)
    for number, rule in enumerate(rules):
        entry = {
            "rule": number,
            "label": rule.label,
            "confidence": rule.confidence,
            "regex": f" ({rule.pattern}) ",
        }
        gated[rule.keyword].append(entry)
    rules_of = nested_literal(
        gated,
        "map<string, array<struct<rule int, label string, confidence double, regex string>>>",
    )

    def matches_at(position: Column) -> Column:
        before = F.slice(
            words,
            greatest(position - CONTEXT_RADIUS, lit(0)) + 1,
            least(position, lit(CONTEXT_RADIUS)),
        )
        onward = F.slice(words, position + 1, CONTEXT_RADIUS + 1)
        context = concat(
            lit(" "),
            array_join(before, " "),
            lit(" @"),
            array_join(onward, " "),
            lit(" "),
        )

        def tried(context: Column) -> Column:
            return transform(
                rules_of[words[position]],
                lambda rule: _match_rule(rule, context, position),
            )

        return array_compact(let(context, tried))

    positions = F.filter(
        index_range(size(words)), lambda position: words[position].isin(*gated)
    )
    return F.filter(transform(positions, matches_at), lambda matches: size(matches) > 0)


def _match_rule(rule: Column, context: Column, position: Column) -> Column:
    def located(matched: Column) -> Column:
        n_before, n_after = (
            regexp_count(substring_index(matched, "@", side), lit(" "))
            for side in (1, -1)
        )
        own = (rule[name].alias(name) for name in ("rule", "label", "confidence"))
        span = (position - n_before).alias("first_word"), (position + n_after).alias(
            "last_word"
        )
        return when(matched != "", struct(*own, *span))

    return let(call_function("regexp_extract", context, rule["regex"], lit(1)), located)


def _resolve_overlaps(by_keyword: Column) -> Column:
    """Matches can overlap only if their keywords are within twice the reach, and so are as close in the list."""

    def judged(matches: Column, number: Column) -> Column:
        def against(rivals: Column) -> Column:
            return transform(
                matches,
                lambda own: own.withField(
                    "suppressed",
                    exists(rivals, lambda rival: _takes_precedence(rival, own)),
                ),
            )

        return let(
            flatten(
                F.slice(
                    by_keyword,
                    greatest(number - 2 * CONTEXT_RADIUS, lit(0)) + 1,
                    4 * CONTEXT_RADIUS + 1,
                )
            ),
            against,
        )

    return flatten(transform(by_keyword, judged))


def _takes_precedence(rival: Column, own: Column) -> Column:
    def covers(outer: Column, inner: Column) -> Column:
        return (outer["first_word"] <= inner["first_word"]) & (
            inner["last_word"] <= outer["last_word"]
        )

    overlaps = (rival["first_word"] <= own["last_word"]) & (
        own["first_word"] <= rival["last_word"]
    )
    nested = covers(rival, own) != covers(own, rival)
    return overlaps & when(nested, covers(rival, own)).otherwise(
        rival["rule"] < own["rule"]
    )


def _summarize_detections(words: Column, detections: Column) -> Column:
    standing = F.filter(
        detections, lambda found: ~found["suppressed"] & found["label"].isNotNull()
    )
    return struct(
        size(words).cast("bigint").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(standing["label"])).alias("licenses"),
        coalesce(array_max(standing["confidence"]), lit(0.0)).alias("score"),
    )
