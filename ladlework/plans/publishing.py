"""Entry point for running the six standard reports and publishing them as tables."""

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.plans.activity import daily_session_report, site_kpi_summary
from ladlework.plans.customers import recipe_recommendations
from ladlework.plans.delivery import affected_customers, nearest_supplier
from ladlework.plans.orders import urgent_order_report
from ladlework.session import run_concurrently
from ladlework.sources.files import Folder
from ladlework.sources.scratch import new_scratch_path, scratch_scope
from ladlework.sources.tables import SCHEMAS, Tables

REPORTS = {
    "nearest_supplier": nearest_supplier,
    "recipe_recommendations": recipe_recommendations,
    "affected_customers": affected_customers,
    "daily_session_report": daily_session_report,
    "site_kpi_summary": site_kpi_summary,
    "urgent_order_report": urgent_order_report,
}

__all__ = ["publish_reports"]

_log = logging.getLogger(__name__)


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each report as a table of the same name, and return their row and column counts.

    Input schemas are validated before anything is written. Each report is published atomically
    and existing reports are skipped, so repeating the call resumes an interrupted run. Use a new
    output directory for each new version of the reports.
    """
    Tables(spark, data_dir).check(
        name for name in SCHEMAS if name != "ingredient_swaps"
    )
    output = Folder(spark, output_dir or new_scratch_path(spark, "reports"))

    def publish(name: str) -> None:
        with scratch_scope(spark):
            output.publish_table(name, REPORTS[name](spark, data_dir))
        _log.info("Published %s", output.path(name))

    run_concurrently(
        spark, publish, [name for name in REPORTS if not output.holds(name)]
    )
    return functools.reduce(
        DataFrame.unionByName,
        [_get_stored_report_size(output, name) for name in REPORTS],
    )


def _get_stored_report_size(output: Folder, name: str) -> DataFrame:
    report = output.read_table(name)
    return report.agg(
        F.lit(name).alias("report_name"),
        F.count("*").alias("row_count"),
        F.lit(len(report.columns)).cast("bigint").alias("column_count"),
    )
