"""Tests for feature tables, encodings, request validation and the serving wire format."""

import json
import logging
import math

import pytest
from clickgrove.operators.encoding import OneHotEncoding
from clickgrove.operators.merging import BatchRejected, FeatureTable
from clickgrove.operators.validation import validate_requests
from clickgrove.plans import biopsies, flowers, ingest, sales
from clickgrove.sources.small import SizeLimitError, from_rows
from clickgrove.sources.tables import BIOPSY_FEATURES, SCHEMAS, read_table
from tests.awkward_tables import MALFORMED_BODIES
from tests.support import assert_same_rows, records, collect_tuples


def test_merge_upserts_valid_batches_and_rejects_invalid_batches(spark, workspace):
    rows = [
        (1000, 0, "a", 1),
        (1001, 9, "b", 1),
        (1001, 1, None, 2),
        (1002, 2, "0.9", 2),
    ]
    rows += [
        (1000, 5, "x", 3),
        (None, 5, "x", 3),
        (1000, 6, "x", 4),
        (1000, 6, "x", 4),
        (1003, 7, "é" * 101, 5),
    ]
    writes_df = from_rows(spark, rows, SCHEMAS["customer_feature_writes"])
    for _ in range(2):
        table = FeatureTable(workspace, "features", sales.CUSTOMER_SCHEMA)
        assert table.merge_batches(writes_df) == {
            3: {"n_null_keys": 1},
            4: {"n_repeated_keys": 1},
            5: {"n_too_long": 1},
        }
        assert_same_rows(
            collect_tuples(table.stored.read()),
            [(1000, 0, "a"), (1001, 1, None), (1002, 2, "0.9")],
        )


def test_merge_is_idempotent_and_raises_on_duplicate_keys(spark, workspace):
    table = FeatureTable(workspace, "features", sales.CUSTOMER_SCHEMA)
    rows = [(1001, 1, "1.2"), (1002, 2, "0.9")]
    for _ in range(2):
        table.merge(from_rows(spark, rows, table.schema.columns))
    with pytest.raises(BatchRejected, match="n_repeated_keys"):
        table.merge(
            from_rows(spark, [(1001, 5, "x"), (1001, 6, "y")], table.schema.columns)
        )
    assert_same_rows(collect_tuples(table.stored.read()), rows)


def test_rejected_batches_are_logged(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING, "clickgrove"):
        merged_df = sales.customer_feature_merge(spark, awkward_dir)
    assert "Refused batch 1: {'n_null_keys': 2}" in caplog.text
    assert spark.table(sales.CUSTOMER_TABLE).count() == merged_df.count()


def test_null_and_unseen_levels_encode_as_zeros(spark):
    encoding = OneHotEncoding.fit(
        from_rows(spark, [("a b",), ("a_b",), (None,), ("",)], "kind string"), "kind"
    )
    encoded_df = encoding.apply(
        from_rows(spark, [("a_b",), ("new",), (None,)], "kind string")
    )
    assert encoded_df.columns == ["kind", "kind_", "kind_a_b", "kind_a_b_2"]
    assert collect_tuples(encoded_df) == [
        ("a_b", 0, 0, 1),
        ("new", 0, 0, 0),
        (None, 0, 0, 0),
    ]


def test_one_hot_encoding_raises_above_max_levels(spark):
    with pytest.raises(SizeLimitError, match="levels of kind"):
        OneHotEncoding.fit(
            spark.range(5).selectExpr("string(id) AS kind"), "kind", max_levels=4
        )


def test_request_validation_reports_all_rejection_reasons(spark):
    # Synthetic request bodies.
    cases = {
        '{"x": 0, "y": " 1e1 "}': (0.0, 10.0, ""),
        '{"x": "word", "x": 2, "y": 3, "y": null}': (2.0, None, "y:missing"),
        '{"x": "01", "Y": 1}': (None, None, "x:not_number,y:missing"),
        '{"x": "Infinity", "y": 1e999}': (
            None,
            math.inf,
            "x:not_number,y:out_of_range",
        ),
        '{"x": NaN, "y": 1}': (None, None, "body:malformed"),
    }
    requests_df = from_rows(spark, [(body,) for body in cases], "body string")
    validated_df = validate_requests(requests_df, dict.fromkeys("xy", (0, 10)))
    assert collect_tuples(validated_df.select("x", "y", "reasons")) == list(
        cases.values()
    )


def test_valid_and_rejected_requests_are_written_to_separate_tables(
    spark, awkward_dir, workspace
):
    validated_df = flowers.flower_request_validation(
        spark, awkward_dir, workspace.root.uri
    )
    assert (
        workspace.table(flowers.VALID_TABLE).count()
        == validated_df.filter("is_valid").count()
    )
    bodies_by_id = dict(
        collect_tuples(
            read_table(spark, awkward_dir, "flower_requests").select(
                "request_id", "body"
            )
        )
    )
    rejected_rows = records(workspace.table(flowers.REJECTED_TABLE))
    assert rejected_rows and all(
        row["reasons"] and row["body"] == bodies_by_id[row["request_id"]]
        for row in rejected_rows
    )


def test_malformed_documents_are_quarantined(spark, awkward_dir, workspace):
    ingest.json_drops_backfill(spark, awkward_dir, workspace.root.uri)
    documents = collect_tuples(read_table(spark, awkward_dir, "json_drops"))
    expected = [document for document in documents if document[-1] in MALFORMED_BODIES]
    assert_same_rows(collect_tuples(workspace.table(ingest.QUARANTINE_TABLE)), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_biopsy_payloads_round_trip(spark, request, as_if_large, tables):
    data_dir = request.getfixturevalue(tables)
    samples = records(
        read_table(spark, data_dir, "biopsy_samples").orderBy("sample_id")
    )
    requests = sorted(collect_tuples(biopsies.biopsy_inputs_payloads(spark, data_dir)))
    assert [request_no for request_no, *_ in requests] == list(
        range(math.ceil(len(samples) / 200))
    )
    for request_no, n_rows, first_id, last_id, payload in requests:
        batch = samples[200 * request_no :][:200]
        assert (n_rows, first_id, last_id) == (
            len(batch),
            batch[0]["sample_id"],
            batch[-1]["sample_id"],
        )
        inputs = {
            name: [math.nan if row[name] is None else row[name] for row in batch]
            for name in BIOPSY_FEATURES
        }
        assert json.dumps(json.loads(payload)) == json.dumps({"inputs": inputs})
