"""Compare each job that has a SQL equivalent against its reference query, run in DuckDB."""

import importlib

import pytest

from ladlework.plans import activity, customers, delivery, lookups, menu, orders
from tests.support.compare import assert_matches_sql
from tests.support.plans import only_scalable_steps


def jobs_with_sql(*packages):
    """Pair each job with the query constant of the same name in its package's `sql` module."""
    return [
        pytest.param(getattr(package, name), getattr(sql_module, name.upper()), id=name)
        for package in packages
        for sql_module in [importlib.import_module(f"{package.__name__}.sql")]
        for name in package.__all__
        if hasattr(sql_module, name.upper())
    ]


@pytest.mark.parametrize(
    "job, sql", jobs_with_sql(activity, customers, delivery, menu, orders)
)
def test_job_matches_sql(spark, data_dir, job, sql):
    with only_scalable_steps(spark):
        assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job, sql", jobs_with_sql(lookups))
def test_lookup_matches_sql(spark, awkward_dir, job, sql):
    with only_scalable_steps(spark):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "job, sql", jobs_with_sql(activity, customers, delivery, menu, orders)
)
def test_job_matches_sql_when_lookups_exceed_broadcast_threshold(
    spark, awkward_dir, job, sql
):
    with only_scalable_steps(spark):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)
