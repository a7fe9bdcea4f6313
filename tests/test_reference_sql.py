"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from cardlens.plans import jobs, reference_sql, segmentation

from .compare import assert_same_rows, duckdb_rows, rows_of


def _job(name):
    return getattr(jobs, name, None) or getattr(segmentation, name)


@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
def test_job_matches_reference_sql(spark, sf001, name):
    result = _job(name)(spark, sf001)
    got = rows_of(result.toPandas())
    want = rows_of(duckdb_rows(sf001, reference_sql.ORACLES[name]))
    assert_same_rows(got, want, tol=1e-9)


@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The same comparison on tables with extra NULLs, repeated rows and repeated keys."""
    result = _job(name)(spark, odd_dir)
    got = rows_of(result.toPandas())
    want = rows_of(duckdb_rows(odd_dir, reference_sql.ORACLES[name]))
    assert_same_rows(got, want, tol=1e-9)
