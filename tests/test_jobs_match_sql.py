"""Every job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reviewlens.plans import  review_jobs
from tests.conftest import data_dir, duck, rows_of, sql_rows

CASES = {name: (fn, sql) for name, (fn, sql) in review_jobs.JOBS.items() if sql is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    fn, sql = CASES[name]
    tables = data_dir(folder)
    df = fn(spark, tables)
    cols, want = sql_rows(duck(tables), sql)
    assert df.columns == cols
    assert rows_of(df) == want
