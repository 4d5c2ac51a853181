"""Every report with a SQL statement equals that statement as a bag of rows.

Run over a regular scale and over the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from netmeter.plans import batch_reports, hourly_job, storage_jobs
from netmeter.statements import sql_statement, sql_statement_names
from netmeter.streaming import enrich_stream, lake_ingest
from netmeter.streaming import reports as stream_reports

from .compare import assert_same_bag, duck


def report(name):
    for module in (batch_reports, storage_jobs, hourly_job, lake_ingest, enrich_stream, stream_reports):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sql_statement_names())
@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_report_matches_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    df = report(name)(spark, folder)
    assert_same_bag(df, duck(folder), sql_statement(name))
