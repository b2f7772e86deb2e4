"""Reports are matched with refreshes and files as by comparing every pair of times."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from parcelworks.operators.freshness import report_freshness


@pytest.mark.parametrize("seed", range(3))
def test_equals_comparing_all_times(spark, seed):
    chosen = random.Random(seed)
    # Few distinct hours over three days: files, refreshes and reports often share a moment.
    moment = lambda: dt.datetime(2025, 7, chosen.randrange(1, 4), chosen.randrange(0, 24, 6))
    files = [(f"f{chosen.randrange(12)}", moment()) for _ in range(20)]
    runs = [(i, moment(), chosen.choice(["refresh", "insight_report", "valuation_update", "other"]), chosen.choice(["succeeded"] * 3 + ["failed"])) for i in range(30)]
    docs = spark.createDataFrame(files, "source_file string, landed_at timestamp_ntz")
    log = spark.createDataFrame(runs, "run_id long, started_at timestamp_ntz, task string, status string")
    got = {r.run_id: tuple(r) for r in report_freshness(docs, log).collect()}
    landed = [min(t for name, t in files if name == f) for f in {name for name, _ in files}]
    want = {}
    for run, start, task, status in runs:
        if status == "succeeded" and task in ("insight_report", "valuation_update"):
            at, refresh = max(((t, i) for i, t, k, s in runs if (k, s) == ("refresh", "succeeded") and t < start), default=(dt.datetime.min, None))
            taken, missed = [t for t in landed if t < at], [t for t in landed if at <= t < start]
            want[run] = (run, task, start, refresh, len(taken), max(taken, default=None), len(missed), min(missed, default=None))
    assert got == want


def test_runs_without_any_file(spark):
    docs = spark.createDataFrame([], "source_file string, landed_at timestamp_ntz")
    start = dt.datetime(2025, 7, 1)
    log = spark.createDataFrame([(1, start, "insight_report", "succeeded")], "run_id long, started_at timestamp_ntz, task string, status string")
    assert [tuple(r) for r in report_freshness(docs, log).collect()] == [(1, "insight_report", start, None, 0, None, 0, None)]
