"""Every job with a fixed result equals its reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from postwave.plans.catalog import job
from postwave.plans.reference_sql import reference_sql
from tests.conftest import duck, rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, table_dir, name):
    got = job(name)(spark, table_dir).toPandas()
    want = duck(table_dir).sql(SQL[name]).df()
    assert list(got.columns) == list(want.columns)
    assert rows(got) == rows(want)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    got = job(name)(spark, odd).toPandas()
    want = duck(odd).sql(SQL[name]).df()
    assert rows(got) == rows(want)
