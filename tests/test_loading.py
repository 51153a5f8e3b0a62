"""Tests for table audit and load jobs, including idempotency on reruns."""

from unittest import mock

import pytest

from ladlework.plans import audit, menu, orders
from ladlework.plans.menu.ingest import EXPORT_SCHEMA
from ladlework.plans.orders.sql import KIT_ORDER_DISPATCH
from ladlework.sources.files import Folder
from ladlework.sources.tables import InputError, Tables
from tests.support.compare import assert_matches_sql, assert_same_rows


def test_audit(spark, data_dir):
    assert_matches_sql(
        audit.named_table_audit(spark, data_dir), data_dir, audit.NAMED_TABLE_AUDIT
    )


def test_audit_accepts_qualified_names_and_reports_missing_inputs(spark, awkward_dir):
    view_names = {name: f"global_temp.raw_{name}" for name in audit.AUDITED_TABLES}
    for name in view_names:
        Tables(spark, awkward_dir).read(name).createOrReplaceGlobalTempView(
            f"raw_{name}"
        )
    assert_matches_sql(
        audit.audit_references(spark, view_names), awkward_dir, audit.NAMED_TABLE_AUDIT
    )
    view_names |= {"customer": view_names["orders"], "orders": "no_such_view"}
    with pytest.raises(
        InputError, match="c_custkey should be .* missing.*no_such_view cannot be"
    ):
        audit.audit_references(spark, view_names)


def test_dispatch_is_idempotent_after_crash(spark, sample_dir, tmp_path):
    original_append = Folder.append_table

    def append_then_fail(*args):
        original_append(*args)
        raise RuntimeError("power cut")

    with mock.patch.object(Folder, "append_table", append_then_fail), pytest.raises(
        RuntimeError
    ):
        orders.kit_order_dispatch(spark, sample_dir, str(tmp_path))
    assert list(tmp_path.glob("dispatched/supplier_id=*/*.parquet"))
    for _ in range(2):
        result_df = orders.kit_order_dispatch(spark, sample_dir, str(tmp_path))
        assert_matches_sql(result_df, sample_dir, KIT_ORDER_DISPATCH)


def test_recipe_export_load_is_idempotent_and_writes_readable_table(spark, tmp_path):
    # The truncated JSON array is synthetic test data.
    rows = [
        ("a", "Soup", '["é \\"x\\"", null, ""]', "[]"),
        *[("b", None, None, '["cut"')] * 2,
    ]
    export_dir = str(tmp_path / "export")
    output_dir = str(tmp_path / "out")
    spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.parquet(export_dir)
    expected = [
        ("a", "ingredients", n, x, "loaded")
        for n, x in enumerate(['é "x"', None, ""], 1)
    ]
    expected += [
        ("a", "tag_list", 0, None, "empty"),
        ("b", "ingredients", 0, None, "missing"),
        ("b", "tag_list", 0, None, "unreadable"),
    ]
    for _ in range(2):
        assert_same_rows(
            menu.load_recipe_export(spark, export_dir, output_dir), expected
        )
    recipes_df = Tables(spark, output_dir).recipe.select("recipe_id", "tag_list")
    assert_same_rows(recipes_df, [("a", []), ("b", None)])
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), [("b", "tag_list", '["cut"')]
    )
    with pytest.raises(InputError, match="ingredients, tag_list"):
        menu.load_recipe_export(spark, f"{output_dir}/recipe.parquet")
