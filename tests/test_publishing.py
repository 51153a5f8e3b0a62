"""Test publishing the standard reports and running jobs from the CLI."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ladlework import cli
from ladlework.plans.activity.sql import DAILY_SESSION_REPORT, SITE_KPI_SUMMARY
from ladlework.plans.customers.sql import RECIPE_RECOMMENDATIONS
from ladlework.plans.delivery.sql import AFFECTED_CUSTOMERS, NEAREST_SUPPLIER
from ladlework.plans.menu.sql import TAG_INDEX
from ladlework.plans.orders.sql import URGENT_ORDER_REPORT
from ladlework.plans.publishing import REPORTS, publish_reports
from ladlework.sources.scratch import new_scratch_path
from ladlework.sources.tables import InputError
from tests.support.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows

REPORT_SQL = {
    "nearest_supplier": NEAREST_SUPPLIER,
    "recipe_recommendations": RECIPE_RECOMMENDATIONS,
    "affected_customers": AFFECTED_CUSTOMERS,
    "daily_session_report": DAILY_SESSION_REPORT,
    "site_kpi_summary": SITE_KPI_SUMMARY,
    "urgent_order_report": URGENT_ORDER_REPORT,
}


def test_publish_retry_skips_completed_reports(spark, awkward_dir, tmp_path):
    def build_failing_report(spark, _):
        error_expr = F.raise_error("power cut")
        return spark.range(8).select(F.when(F.col("id") < 7, 1).otherwise(error_expr))

    with mock.patch.dict(REPORTS, affected_customers=build_failing_report):
        with pytest.raises(Exception, match="power cut"):
            publish_reports(spark, awkward_dir, str(tmp_path))
    assert not (tmp_path / "affected_customers").exists()

    with mock.patch.dict(
        REPORTS, nearest_supplier=mock.Mock(side_effect=AssertionError("redone"))
    ):
        summary_df = publish_reports(spark, awkward_dir, str(tmp_path))
    expected = {
        name: fetch_sql_rows(awkward_dir, sql) for name, sql in REPORT_SQL.items()
    }
    assert_same_rows(
        summary_df, [(name, len(rows), len(rows[0])) for name, rows in expected.items()]
    )
    for name, sql in REPORT_SQL.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), awkward_dir, sql)


def test_publish_writes_nothing_on_invalid_input(spark, tmp_path):
    with pytest.raises(InputError):
        publish_reports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    job_lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in job_lines if len(words) > 1] == list(cli.JOBS)


def test_run_writes_output_and_refuses_to_overwrite(
    spark, awkward_dir, tmp_path, capsys
):
    command = ["run", "tag_index", "--input", awkward_dir, "--output", str(tmp_path)]
    assert cli.main(command) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "tag_index")), awkward_dir, TAG_INDEX
    )
    assert cli.main(command) == 1
    assert "exists already" in capsys.readouterr().err


def test_run_rejects_table_with_missing_column(spark, tmp_path, capsys):
    spark.range(1).toDF("customer_id").write.parquet(
        str(tmp_path / "customer_survey.parquet")
    )
    assert cli.main(["run", "active_preference_count", "--input", str(tmp_path)]) == 1
    assert (
        "customer_survey.is_active should be boolean but is missing"
        in capsys.readouterr().err
    )


def test_run_writes_multi_table_output_to_job_directory(spark, awkward_dir, tmp_path):
    cli.main(
        ["run", "address_validation", "--input", awkward_dir, "--output", str(tmp_path)]
    )

    def read_statuses(table_name):
        rows = spark.read.parquet(
            str(tmp_path / "address_validation" / table_name)
        ).collect()
        return {row.status for row in rows}

    assert read_statuses("accepted_addresses") == {"valid", "ambiguous"}
    assert read_statuses("rejected_addresses") == {
        "missing",
        "unknown_state",
        "unknown_city",
    }


def test_run_cleans_up_intermediate_tables(spark, awkward_dir):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
    paths_before = set(scratch_dir.glob("step-*"))
    assert cli.main(["run", "urgent_order_report", "--input", awkward_dir]) == 0
    assert set(scratch_dir.glob("step-*")) == paths_before
