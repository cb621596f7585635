"""Tests for input tables, the CSV export, SQL models and the storage layer."""

import math
from pathlib import Path

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import assert_true, lit, spark_partition_id

from clickgrove.plans.catalog import catalog_table_profile
from clickgrove.plans.trips import trip_categories
from clickgrove.session import session_settings
from clickgrove.sources import scratch
from clickgrove.sources.keyed_table import KeyedTable
from clickgrove.sources.small import SizeLimitError, collect_bounded, from_rows
from clickgrove.sources.sql_models import publish_view
from clickgrove.sources.tables import SCHEMAS, read_table
from clickgrove.sources.versions import VersionedFolder
from clickgrove.sources.workspace import Workspace
from tests.support import assert_same_rows, get_physical_plan, collect_tuples, utc

STOCK_SCHEMA = "item string, amount int"


def inject_failure(df):
    """Return a DataFrame with the same schema that raises when its rows are evaluated."""
    return df.repartition(2).filter(assert_true(spark_partition_id() < 0).isNull())


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_parquet_files(spark, small_dir, name):
    assert (
        read_table(spark, small_dir, name).dtypes
        == spark.read.parquet(f"{small_dir}/{name}.parquet").dtypes
    )


def test_jobs_read_catalog_tables_without_shadowing_them(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS rides")
    read_table(spark, small_dir, "taxi_trips").withColumn(
        "extra", lit(1)
    ).write.saveAsTable("rides.taxi_trips")
    assert_same_rows(
        *(
            collect_tuples(trip_categories(spark, source))
            for source in ("catalog:rides", small_dir)
        )
    )
    assert not spark.catalog.tableExists("taxi_trips")
    profile = (
        catalog_table_profile(spark, "unused", tables=["rides.taxi_trips"])
        .filter("column_name = 'extra'")
        .first()
    )
    assert (profile.value_kind, profile.n_null, profile.n_distinct, profile.total) == (
        "integer",
        0,
        1,
        profile.n_rows,
    )
    with pytest.raises(LookupError, match="no table 'rides.absent'"):
        catalog_table_profile(spark, "unused", tables=["rides.absent"])


def test_from_rows_accepts_dicts_tuples_and_rows(spark):
    df = from_rows(
        spark,
        [{"amount": 1, "item": "a"}, ("b", None), Row(item="c", amount=3)],
        STOCK_SCHEMA,
    )
    assert collect_tuples(df) == [("a", 1), ("b", None), ("c", 3)]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(SizeLimitError, match="at most 4 ids"):
        collect_bounded(spark.range(5), 4, "ids")


def test_sql_models_bind_parameters(spark):
    from_rows(
        spark, [("it's", 1), ("b", 2), ("c", 3)], STOCK_SCHEMA
    ).createOrReplaceTempView("stock")
    model_sql = "SELECT amount FROM IDENTIFIER(:source) WHERE item IN (:items) ORDER BY amount DESC"
    publish_view(
        spark, "chosen", model_sql, source="stock", items=["it's", "c", "') OR true --"]
    )
    assert (
        collect_tuples(
            publish_view(spark, "none_chosen", model_sql, source="stock", items=[])
        )
        == []
    )
    assert collect_tuples(spark.table("chosen")) == [(3,), (1,)]


def test_versioned_folder_increments_and_returns_latest_version(workspace):
    versions = VersionedFolder(workspace.root / "notes")
    assert (list(versions.numbers()), versions.latest()) == ([], None)
    for version in range(1, 19):
        versions.add(lambda _folder: None, {"said": version})
        assert (versions.numbers(), versions.latest().note) == (
            range(1, version + 1),
            {"said": version},
        )


class TestScratch:
    def test_checkpoints_use_configured_directory(self, spark):
        checkpoint_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
        existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
        df = scratch.materialize(spark.range(3))
        assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        assert df.count() == 3
        assert scratch.new_scratch_path(spark).startswith(str(checkpoint_dir))

    def test_cluster_never_falls_back_to_local_directory(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch._temporary_folder("yarn")


class TestWorkspace:
    def test_replace_table_supports_self_overwrite_and_registers_in_catalog(
        self, spark, workspace
    ):
        original_df = workspace.replace_table("counts", spark.range(3))
        workspace.replace_table("counts", workspace.table("counts").filter("id > 0"))
        assert (
            Workspace(spark, workspace.root.uri).table("counts").count()
            == spark.table("counts").count()
            == 2
        )
        assert original_df.count() == 3

    def test_failed_write_leaves_table_unchanged(self, spark, workspace):
        workspace.replace_table("counts", spark.range(3))
        with pytest.raises(Exception, match="is not true"):
            workspace.replace_table("counts", inject_failure(spark.range(9)))
        assert workspace.table("counts").count() == spark.table("counts").count() == 3

    def test_refuses_to_replace_managed_table(self, spark, workspace):
        spark.range(4).write.saveAsTable("kept_by_others")
        with pytest.raises(ValueError, match="not ours to replace"):
            workspace.replace_table("kept_by_others", spark.range(1))
        assert spark.table("kept_by_others").count() == 4

    def test_refuses_to_replace_external_table_it_does_not_own(
        self, spark, workspace, tmp_path
    ):
        spark.range(4).write.option("path", str(tmp_path / "theirs")).saveAsTable(
            "external_of_others"
        )
        with pytest.raises(ValueError, match="not ours to replace"):
            workspace.replace_table("external_of_others", spark.range(1))
        assert spark.table("external_of_others").count() == 4

    def test_replace_table_allows_schema_change(self, spark, workspace):
        workspace.replace_table("reshaped", spark.range(3))
        workspace.replace_table("reshaped", from_rows(spark, [("a", 1)], STOCK_SCHEMA))
        assert collect_tuples(
            spark.newSession().sql("SELECT item, amount FROM reshaped")
        ) == [("a", 1)]

    def test_missing_table_error_includes_table_name(self, workspace):
        with pytest.raises(LookupError, match="'absent'"):
            workspace.table("absent")

    def test_files_are_never_overwritten(self, workspace):
        json_path = workspace.root / "note.json"
        json_path.write_json({"é": 1})
        with pytest.raises(FileExistsError):
            json_path.write_json({})
        assert json_path.read_json() == {"é": 1}


class TestKeyedTable:
    def test_matches_reference_dict_across_upserts_deletes_and_compactions(
        self, spark, workspace
    ):
        table = KeyedTable(workspace, "stock", STOCK_SCHEMA, ["item"], max_pending=2)
        assert collect_tuples(table.read()) == []
        batches = [
            ({"a": 1, "b": 2, None: 3}, ["never there"]),
            ({"a": None, "c": 4}, []),
            ({None: 5}, ["b", "c"]),
            ({"b": 6}, []),
            ({}, [None]),
            ({"c": 7}, ["a"]),
        ]
        expected = {}
        for batch_id, (upserts, deletes) in enumerate(batches):
            deletes_df = from_rows(spark, [(item,) for item in deletes], "item string")
            assert table.upsert(
                from_rows(spark, upserts.items(), STOCK_SCHEMA), batch_id, deletes_df
            )
            expected = {
                item: amount
                for item, amount in (expected | upserts).items()
                if item not in deletes
            }
            assert_same_rows(collect_tuples(table.read()), expected.items())

    def test_published_table_is_readable_from_another_session(self, spark, workspace):
        table = KeyedTable(workspace, "published_stock", STOCK_SCHEMA, ["item"])
        assert (
            collect_tuples(table.publish())
            == collect_tuples(spark.newSession().table("published_stock"))
            == []
        )
        table.upsert(from_rows(spark, [("a", 1), ("b", 2), ("c", 3)], STOCK_SCHEMA), 0)
        table.upsert(
            from_rows(spark, [("a", 4)], STOCK_SCHEMA),
            1,
            from_rows(spark, [("b",)], "item string"),
        )
        table.publish()
        assert_same_rows(
            collect_tuples(spark.newSession().sql("SELECT * FROM published_stock")),
            [("a", 4), ("c", 3)],
        )

    def test_lookup_pushes_down_key_range_filter(self, spark, workspace):
        table = KeyedTable(workspace, "stock", STOCK_SCHEMA, ["item"])
        table.upsert(
            from_rows(
                spark, [("a", 1), ("b", 2), ("c", 3), ("d", 4), (None, 5)], STOCK_SCHEMA
            ),
            0,
        )
        table.upsert(
            from_rows(spark, [("a", 6)], STOCK_SCHEMA),
            1,
            from_rows(spark, [("c",)], "item string"),
        )
        matched_df = table.lookup(
            from_rows(spark, [("a",), ("a",), ("c",), (None,)], "item string")
        )
        assert "LessThanOrEqual(item,c)" in get_physical_plan(matched_df)
        assert_same_rows(collect_tuples(matched_df), [("a", 6), (None, 5)])

    def test_lookup_uses_one_scan_per_batch_and_single_join(self, spark, workspace):
        schema = f"shelf string, {STOCK_SCHEMA}"
        table = KeyedTable(workspace, "shelves", schema, ["item"])
        keys_df = from_rows(
            spark, [("top",), ("top",), (None,), (None,)], "shelf string"
        )
        assert collect_tuples(table.lookup(keys_df)) == []
        table.upsert(
            from_rows(
                spark, [("top", "a", 1), (None, "b", 2), ("low", "c", 3)], schema
            ),
            0,
        )
        assert_same_rows(
            collect_tuples(table.lookup(keys_df)), [("top", "a", 1), (None, "b", 2)]
        )
        deletes_df = from_rows(
            spark, [("top", "a"), (None, "b")], "shelf string, item string"
        )
        table.upsert(from_rows(spark, [("top", None, 4)], schema), 1, deletes_df)
        table.upsert(from_rows(spark, [(None, "b", 5), ("top", None, None)], schema), 2)
        matched_df = table.lookup(keys_df)
        assert (
            get_physical_plan(matched_df).count("FileScan"),
            get_physical_plan(matched_df).count("Join"),
        ) == (3, 1)
        assert_same_rows(
            collect_tuples(matched_df), [(None, "b", 5), ("top", None, None)]
        )

    def test_lookup_pushes_down_equality_for_few_keys_and_range_for_many(
        self, spark, workspace
    ):
        table = KeyedTable(workspace, "numbered", "id bigint", ["id"])
        table.upsert(spark.range(1000), 0)
        sparse_df = table.lookup(spark.range(1, 1000, 499))
        dense_df = table.lookup(spark.range(1, 1000, 2))
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            assert "EqualTo(id,500)" in get_physical_plan(
                sparse_df
            ) and "EqualTo(id," not in get_physical_plan(dense_df)
        assert_same_rows(collect_tuples(sparse_df), [(1,), (500,), (999,)])
        assert_same_rows(collect_tuples(dense_df), zip(range(1, 1000, 2)))
        assert collect_tuples(table.lookup(spark.range(0))) == []

    def test_upsert_writes_only_incoming_rows(self, spark, workspace):
        table = KeyedTable(workspace, "stock", STOCK_SCHEMA, ["item"])
        table.upsert(
            spark.range(500).selectExpr("string(id) AS item", "1 AS amount"), 1
        )
        table.upsert(from_rows(spark, [("7", 2)], STOCK_SCHEMA), 2)
        assert (
            spark.read.parquet(
                f"{workspace.root.uri}/keyed_tables/stock/data/*"
            ).count()
            == 501
        )

    def test_replayed_and_failed_batches_leave_table_unchanged(self, spark, workspace):
        KeyedTable(workspace, "stock", STOCK_SCHEMA, ["item"]).upsert(
            from_rows(spark, [("a", 1)], STOCK_SCHEMA), 4
        )
        reopened = KeyedTable(workspace, "stock", STOCK_SCHEMA, ["item"])
        assert not reopened.upsert(from_rows(spark, [("a", 2)], STOCK_SCHEMA), 4)
        with pytest.raises(Exception, match="is not true"):
            reopened.upsert(
                inject_failure(from_rows(spark, [("a", 3)], STOCK_SCHEMA)), 5
            )
        assert (collect_tuples(reopened.read()), reopened.last_batch()) == (
            [("a", 1)],
            4,
        )

    def test_reopening_with_different_key_raises(self, spark, workspace):
        KeyedTable(workspace, "stock", STOCK_SCHEMA, ["item"]).upsert(
            from_rows(spark, [("a", 1)], STOCK_SCHEMA), 1
        )
        with pytest.raises(ValueError, match="was created as"):
            KeyedTable(workspace, "stock", STOCK_SCHEMA, ["amount"])
