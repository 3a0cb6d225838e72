"""Compare each report that has reference SQL with DuckDB on realistic, edge-case and empty data."""

import inspect

import pytest

from shelfledger.queries import get_all_reports
from shelfledger.sources.workspace import run_concurrently
from tests.support import assert_matches_sql

REPORTS = get_all_reports()
STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (statement := getattr(inspect.getmodule(report), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(spark, realistic, awkward, empty, name):
    def assert_report_matches(folder):
        assert_matches_sql(REPORTS[name](spark, folder), STATEMENTS[name], folder)

    run_concurrently(
        spark, assert_report_matches, [realistic.folder, awkward.folder, empty.folder]
    )
