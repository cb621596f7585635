"""Tests for license patterns, keyword prefilters and suppression of overlapping detections."""

import re

from clickgrove.llm.license_rules import CONTEXT_RADIUS, RULES, Rule
from clickgrove.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    has_python_udf,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, records, collect_tuples

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: Apache-2.0 OR BSD-3-Clause": [
        "apache-2.0",
        "bsd-3-clause",
    ],
    "See the GNU Lesser General Public License for details.": ["lgpl"],
    "the GNU Affero General Public License, version 3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": ["gpl-2.0-or-later"],
    "Code: GPLv3. Text: CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0", "gpl-3.0"],
    "https://creativecommons.org/licenses/by-nd/2.5/": ["cc-by-nd-2.5"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    " * Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "This is not licensed under the MIT license. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Zug. The general public needs a license to submit licenses.": [],
}


def test_assigns_most_specific_license_label(spark):
    scanned_df = scan_licenses(documents(spark, LICENSE_STATEMENTS).repartition(2))
    assert (
        dict(collect_tuples(scanned_df.select("text", "licenses")))
        == LICENSE_STATEMENTS
    )
    assert all(
        (0 < row["score"] <= 1) == bool(row["licenses"]) for row in records(scanned_df)
    )
    assert not has_python_udf(get_physical_plan(scanned_df))


def test_every_rule_pattern_is_anchored_on_a_whole_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 300
    for rule in RULES:
        assert re.compile(rule.pattern).groups == 0
        assert re.search(rf"@{rule.keyword}( |\)|\(\?: |$)", rule.pattern), rule
        assert rule.pattern.partition("@")[0].count(" ") <= CONTEXT_RADIUS


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = {
        "inner": "@b",
        "left": "a @b c",
        "twin": "@a b c",
        "right": "c @d",
        "apart": "@e",
    }
    rules = [Rule(label, pattern, 0.5) for label, pattern in patterns.items()]
    (row,) = records(scan_licenses(documents(spark, ["x A-b c; d e"]), rules))
    actual = [
        (hit["label"], hit["first_word"], hit["last_word"], hit["suppressed"])
        for hit in row["detections"]
    ]
    expected = [
        ("inner", 2, 2, True),
        ("left", 1, 3, False),
        ("twin", 1, 3, True),
        ("right", 3, 4, True),
    ]
    assert_same_rows(actual, [*expected, ("apart", 5, 5, False)])


def test_finds_every_occurrence_in_long_texts(spark):
    docs = documents(
        spark, [f"{random_text(200_000, 1)} ISC License", "ISC License. " * 5000]
    )
    long_doc, repetitive_doc = records(
        scan_licenses(docs.repartition(2)).orderBy("doc_id")
    )
    assert [hit["first_word"] for hit in long_doc["detections"]] == [200_000]
    assert [hit["first_word"] for hit in repetitive_doc["detections"]] == list(
        range(0, 10_000, 2)
    )


def test_handles_edge_case_rows_clashing_columns_and_empty_table(spark):
    scanned_df = scan_licenses(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))
    expected = [
        (doc_id, len((text or "").split()), [], 0.0, "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_tuples(
            scanned_df.select("doc_id", "n_words", "licenses", "score", "_working")
        ),
        expected,
    )
    assert collect_tuples(scan_licenses(documents(spark, []))) == []
