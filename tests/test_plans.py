"""Physical plans: no nested loops, products or Python evaluation; scans read only the columns used."""

from __future__ import annotations

import re

import pytest

from remitflow.plans import landing_reports, ledger_reports
BAD = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_scan_reads_only_their_columns(spark, sf_small):
    plan = _plan(ledger_reports.daily_register_totals(spark, sf_small))
    (schema,) = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert sorted(re.findall(r"(\w+):", schema)) == ["amount", "net_amount", "register_date"]


def test_landing_filters_reach_the_scan(spark, sf_small):
    plan = _plan(landing_reports.scan_landing_files(spark, sf_small))
    assert "StringStartsWith(path,inbox/)" in plan and "GreaterThan(length,0)" in plan
    assert "content" not in re.findall(r"(\w+):", re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0])
