"""Tests for URL rules, lexical features and the boosted-tree classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from clickgrove.llm.jobs import URL_RULES
from clickgrove.llm.url_filter import (
    BoostingSettings,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from clickgrove.sources.small import from_rows
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, records, collect_tuples


def pages(spark, rows):
    return from_rows(spark, rows, "page_id bigint, url string, blocked boolean")


def invented_page(number):
    rng = random.Random(number)
    if number % 3:
        return (
            number,
            f"https://{rng.choice(['news', 'wiki', 'shop'])}.example.net/read/{number}",
            False,
        )
    if number % 2:
        return number, f"http://{rng.getrandbits(60):x}.example.net/read/{number}", True
    return number, f"https://news.example.net/go?a={number}&b=1&c=2&d=3", True


@pytest.fixture(scope="module")
def model(spark):
    train_df = pages(spark, map(invented_page, range(400)))
    return fit_url_model(
        train_df, train_df, BoostingSettings(n_trees=3, max_examples=300)
    )


def test_lexical_features_match_hand_computed_values(spark):
    urls_df = pages(
        spark,
        [
            (0, "a://B-1.b1-b/x/%20/?p=1&q#r&s", None),
            (1, "aabb", None),
            (2, None, None),
        ],
    )
    features_df = urls_df.orderBy("page_id").select(
        *(expr.alias(name) for name, expr in lexical_features("url").items())
    )
    url_row, text_row, null_row = records(features_df)
    expected_counts = {
        "length": 29,
        "host_length": 8,
        "host_depth": 2,
        "host_hyphens": 2,
        "path_depth": 2,
        "n_parameters": 2,
    }
    assert {name: url_row[name] for name in expected_counts} == expected_counts
    assert (
        url_row["digit_ratio"],
        url_row["host_digit_ratio"],
        url_row["n_escapes"],
    ) == (5 / 29, 0.25, 1)
    assert url_row["host_entropy"] == pytest.approx(1.905639)
    assert text_row["entropy"] == 1 and not any(null_row.values())


def test_classifies_held_out_urls_from_lexical_features(spark, model):
    holdout_df = pages(spark, map(invented_page, range(400, 600)))
    classified_df = classify_urls(holdout_df, model).join(holdout_df, "page_id")
    assert (
        classified_df.filter(col("blocked") == (col("verdict") == "block")).count()
        >= 196
    )


def test_longest_matching_rule_overrides_model(spark):
    always_block_train_df = pages(
        spark, [(0, "x", True), (1, "x", False), (2, "y", None)]
    )
    expected = [
        (
            "https://A.Example.ORG/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://com/fr/?u=http://a.org/", "com", "/fr/", "com/fr/", "allow"),
        ("https://example.org", "example.org", "", None, "block"),
        ("example.org/fr/", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    urls_df = pages(spark, [(None, row[0], None) for row in expected])
    classified_df = classify_urls(
        urls_df, fit_url_model(urls_df, always_block_train_df), URL_RULES
    )
    assert_same_rows(
        collect_tuples(classified_df.select("url", "host", "path", "rule", "verdict")),
        expected,
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    long_url = "https://news.example.net/go?" + "a=1&" * 50_000
    edge_cases_df = pages(
        spark,
        [(None, None, None), (1, "", None), (2, long_url, None), (2, long_url, None)],
    )
    input_df = with_clashing_columns(edge_cases_df).withColumns(
        {name: lit(1) for name in ("features", "prediction", "host")}
    )
    results = records(classify_urls(input_df, model).orderBy("page_id"))
    assert results[0]["block_score"] == results[1]["block_score"]
    assert results[2] == results[3] and results[2]["verdict"] == "block"


def test_handles_empty_inputs(spark, model):
    empty_df = pages(spark, [])
    assert collect_tuples(classify_urls(empty_df, model)) == []
    assert (
        classify_urls(
            pages(spark, [invented_page(0)]), fit_url_model(empty_df, empty_df)
        )
        .first()
        .verdict
        == "allow"
    )
