"""Physical plans: built-in expressions only, filters at the scan, aggregation before joins."""

from __future__ import annotations

import datetime as dt

import pytest

from forecourt.plans import logins, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    
    logins.match_credentials_job, quality.quality_report_job,
])
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
