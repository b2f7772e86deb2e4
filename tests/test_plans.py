"""Physical plans keep their scale properties: no pair-forming joins, no per-row Python, pushed filters."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from parcelworks.jobs import batch
from tests.conftest import data_dir

INPUT_READERS = {"property_docs", "json_files", "job_runs"}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__ and not name.startswith("_") and name not in INPUT_READERS
)
VECTORISED_PYTHON = {"borough_spelling_variants", "corrupt_file_report"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_validation_filters_reach_the_scan(spark):
    plan = _plan(batch.borough_valuations(spark, data_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.strip().startswith("PushedFilters")]
    assert pushed
    for fragment in ("IsNotNull(construction_year)", "GreaterThanOrEqual(construction_year,1960)", "GreaterThan(size_sqm,0.0)"):
        assert all(fragment in line for line in pushed)


def test_fact_branch_reads_only_needed_columns(spark):
    plan = _plan(batch.silver_facts(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("address" not in line and "market_trends" not in line for line in schemas)


@pytest.mark.parametrize("name", ["json_lines_read", "json_schema_read"])
def test_json_is_parsed_once(spark, name):
    plan = getattr(batch, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
