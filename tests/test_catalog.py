"""Tests for settings, workspaces, publishing and cleanup."""

from dataclasses import replace
from itertools import groupby
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest

from storelens.folders import get_checkpoint_dir
from storelens.plans.retail import publishing, sales, sales_sql
from storelens.plans.retail.metrics import register_add_numbers
from storelens.settings import Settings
from storelens.sources.schemas import RETAIL_TABLES
from storelens.sources.tables import read_table
from storelens.sources.workspace import Workspace
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


def test_rejects_example_settings_with_placeholders():
    with pytest.raises(
        ValueError, match="placeholder settings: schema, folder, postfix"
    ):
        Settings.load(Path(__file__).parents[1] / "settings.example.toml")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [("ordrs = 5", "Unknown settings: ordrs"), ("orders = -1", "must be a count")],
)
def test_rejects_invalid_settings(tmp_path, line, complaint):
    (tmp_path / "settings.toml").write_text(f'schema = "s"\nfolder = "f"\n{line}')
    with pytest.raises(ValueError, match=complaint):
        Settings.load(tmp_path / "settings.toml")


@pytest.mark.parametrize(
    "names", [{"schema": "a; DROP SCHEMA b"}, {"postfix": ".other"}, {"schema": ""}]
)
def test_rejects_invalid_identifiers(workspace, names):
    with pytest.raises(ValueError, match="Not a plain table name"):
        replace(workspace, **names)


def test_scratch_workspaces_use_distinct_paths_under_checkpoint_dir(spark, workspace):
    assert workspace.folder.startswith(get_checkpoint_dir(spark))
    assert Workspace.scratch(spark).folder != workspace.folder


def test_checkpoint_dir_uses_config_or_falls_back_to_warehouse():
    unconfigured_spark = Mock(conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    unconfigured_spark.sparkContext.getCheckpointDir.side_effect = [
        None,
        "hdfs:///warehouse/checkpoints/1",
    ]
    assert get_checkpoint_dir(unconfigured_spark) == "hdfs:///warehouse/checkpoints/1"
    unconfigured_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///warehouse/checkpoints"
    )
    assert (
        get_checkpoint_dir(Mock(**{"conf.get.return_value": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )


def test_rejects_local_checkpoint_dir_on_cluster():
    cluster_spark = Mock(conf={"spark.sql.warehouse.dir": "file:/home/kim/warehouse"})
    cluster_spark.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)


def test_readers_see_old_or_new_table_throughout_replace(spark, workspace, monkeypatch):
    workspace.replace("t", spark.range(3), "numbers")
    workspace.set_properties("t", {"checked": "true"})
    snapshots, original_sql = [], spark.sql

    def spy_sql(*args):
        has_property = "checked" in dict(
            original_sql(f"SHOW TBLPROPERTIES {workspace.table('t')}").collect()
        )
        snapshots.append((collect_sorted_tuples(workspace.read("t")), has_property))
        return original_sql(*args)

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", spy_sql)
        workspace.replace(
            "t", spark.range(1).selectExpr("'new' AS word"), "other columns"
        )
    old_rows = [(0,), (1,), (2,)]
    new_rows = [("new",)]
    assert [state for state, _ in groupby(snapshots)] == [
        (old_rows, True),
        (old_rows, False),
        (new_rows, False),
    ]
    assert len(spark.catalog.listTables(workspace.schema)) == 2
    workspace.drop("t")
    assert spark.catalog.listTables(workspace.schema) == []


def test_replaces_managed_table_created_by_another_program(spark, workspace):
    workspace.ensure_schema()
    spark.range(3).write.saveAsTable(workspace.table("t"))
    assert workspace.replace("t", spark.range(1), "numbers").count() == 1


def test_failed_replace_preserves_existing_table(spark, workspace):
    workspace.replace("t", spark.range(3), "numbers")
    with pytest.raises(Exception, match="lost executor"):
        workspace.replace(
            "t",
            spark.range(9).selectExpr(
                "if(id = 7, raise_error('lost executor'), id) AS id"
            ),
            "other",
        )
    assert collect_sorted_tuples(workspace.read("t")) == [
        (0,),
        (1,),
        (2,),
    ] and workspace.schema_tables() == ["demo_t_a"]


def test_comments_and_properties_preserve_quotes_and_backslashes(spark, workspace):
    text = """it's "so" \\ ? :name"""
    stored_df = workspace.replace("t", spark.range(2), text, {"id": text})
    workspace.set_properties("t", {"a.b": text})
    assert (
        stored_df.schema["id"].metadata["comment"]
        == spark.catalog.getTable(workspace.table("t")).description
        == text
    )
    assert workspace.properties("t") == {"a.b": text}


def test_replace_supports_self_referencing_query(spark, workspace):
    stored_df = workspace.replace("t", spark.range(3), "numbers")
    assert collect_sorted_tuples(
        workspace.replace("t", stored_df.selectExpr("id * 2 AS id"), "doubled")
    ) == [(0,), (2,), (4,)]


def test_rerun_ignores_and_preserves_files_from_interrupted_write(
    spark, workspace, tmp_path
):
    orphan_file = tmp_path / "tables" / "demo_t_a" / "part-0.parquet"
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(b"half a file")
    for row_count in (3, 4):
        assert (
            replace(workspace, folder=str(tmp_path))
            .replace("t", spark.range(row_count), "numbers")
            .count()
            == row_count
        )
    assert orphan_file.exists()


def test_publishing_preserves_all_rows_and_documents_all_columns(spark, odd, workspace):
    data_dictionary = collect_dicts(
        publishing.publish_star_schema(spark, odd, workspace)
    )
    assert (
        collect_dicts(publishing.publish_star_schema(spark, odd, workspace))
        == data_dictionary
    )
    assert [tuple(row.values()) for row in data_dictionary] == [
        (
            name,
            column,
            ordinal,
            data_type,
            len(EDGE_CASE_TABLES[name]),
            table.comment,
            comment,
        )
        for name, table in RETAIL_TABLES.items()
        for ordinal, (column, (data_type, comment)) in enumerate(
            table.columns.items(), start=1
        )
    ]
    for name in RETAIL_TABLES:
        assert collect_sorted_tuples(
            read_table(spark, workspace, name)
        ) == collect_sorted_tuples(read_table(spark, odd, name))


def test_bucketed_orders_and_items_aggregate_and_join_without_shuffle(
    spark, tiny, workspace, no_broadcast
):
    bucketed = replace(workspace, buckets=4)
    publishing.publish_tables(bucketed, tiny)
    assert "hashpartitioning(order_id" in get_physical_plan(
        sales.revenue_by_channel(spark, tiny)
    )
    assert "hashpartitioning(order_id" not in get_physical_plan(
        sales.revenue_by_channel(spark, bucketed)
    )
    assert_matches_sql(
        sales.revenue_by_channel(spark, bucketed), tiny, sales_sql.REVENUE_BY_CHANNEL
    )


def test_publishing_fails_before_writing_on_schema_mismatch(spark, workspace, tmp_path):
    source = write_tables(
        tmp_path, **EDGE_CASE_TABLES | {"inventory": pa.table({"store_id": ["1"]})}
    )
    with pytest.raises(ValueError, match="inventory holds struct<store_id:string>"):
        publishing.publish_star_schema(spark, source, workspace)
    assert workspace.schema_tables() == []


def test_cleanup_drops_child_tables_first_continues_on_error_and_skips_other_workspaces(
    spark, workspace, monkeypatch
):
    for name in ("orders", "order_items", "stores"):
        workspace.replace(name, spark.range(2), "mine")
    replace(workspace, postfix="_b").replace("stores", spark.range(3), "theirs")
    drop_attempts, original_drop = [], Workspace.drop

    def drop_all_but_orders(self, name):
        drop_attempts.append(name)
        return (
            spark.sql("DROP TABLE no_such_table")
            if name == "orders"
            else original_drop(self, name)
        )

    with monkeypatch.context() as patch:
        patch.setattr(Workspace, "drop", drop_all_but_orders)
        report = {
            row[0]: row[1:]
            for row in collect_sorted_tuples(publishing.drop_tables(workspace))
        }
    assert drop_attempts[:6] == [
        "order_items",
        "inventory",
        "orders",
        "customers",
        "products",
        "stores",
    ]
    assert report["demo_order_items_a"] == (1, 2, "dropped")
    assert report["demo_inventory_a"] == (2, None, "absent")
    assert report["demo_orders_a"] == (3, 2, "kept")
    assert report["demo_stores_a"] == (6, 2, "dropped")
    assert report["demo_stores_b"] == (None, 3, "kept")

    publishing.drop_tables(workspace)
    assert "dropped" not in {
        row["outcome"] for row in collect_dicts(publishing.drop_tables(workspace))
    }
    assert workspace.schema_tables() == ["demo_stores_b"]


def test_sql_function_registration_is_idempotent(spark, workspace):
    register_add_numbers(spark, workspace)
    assert (
        spark.sql(f"SELECT {register_add_numbers(spark, workspace)}(1.5, 2)").first()[0]
        == 3.5
    )
