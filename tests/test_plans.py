"""Physical plans: built-in expressions only, filters and projections reach the scan."""

import contextlib
import io

import pytest

from quarry.plans import  logs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(logs.log_triage(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(logs.log_line_count(spark, sf001))
    assert "ReadSchema: struct<host:string,path:string>" in plan
