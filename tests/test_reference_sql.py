"""Every job with reference SQL returns exactly the rows the SQL states (sf0.01 and the odd tables)."""

from __future__ import annotations

import pytest

from seasoncast import insights, jobs
from seasoncast.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.compare import duckdb_over, same_rows

JOB_OF = {"epoch_nanos": jobs.epoch_nanos_of_dates}
SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    job = JOB_OF.get(name) or getattr(jobs, name, None) or getattr(insights, name)
    ok, detail = same_rows(job(spark, folder), duckdb_over(folder), SQL[name])
    assert ok, detail
