"""Replaying an archive of bronze rows through the incremental path.

Given bronze rows with their landing times (for example an export of the
bronze table), deliveries are cut at landing-time boundaries and landed one
after another; after each delivery the refresh runs, as the scheduler would
run it. Comparing the result with a one-shot batch computation shows that the
streams neither lose nor repeat rows across stops and restarts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.model import BRONZE_COLUMNS, LANDED_AT
from parcelworks.sources.tables import Lakehouse


def delivery_windows(cutoffs: Sequence[str | _dt.datetime]) -> list[tuple[str | None, str | None]]:
    """Half-open landing-time windows [lo, hi) cut at ``cutoffs``; the ends are open."""
    bounds: list[str | None] = [None] + [str(c) for c in cutoffs] + [None]
    return list(zip(bounds[:-1], bounds[1:]))


def in_window(lo: str | None, hi: str | None) -> F.Column:
    """Rows landed in [lo, hi); a missing bound is open."""
    ts = F.col(LANDED_AT)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (ts >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        cond = cond & (ts < F.lit(hi).cast("timestamp_ntz"))
    return cond


def land_rows(rows: DataFrame, landing: str) -> None:
    """Land decoded bronze rows as Parquet files under ``landing`` (one delivery)."""
    rows.select(*BRONZE_COLUMNS).write.mode("append").parquet(landing)


def replay(
    lake: Lakehouse,
    rows: DataFrame,
    cutoffs: Sequence[str | _dt.datetime],
    refresh: Callable[[Lakehouse, str], None],
    extra_empty_runs: int = 0,
    landing_name: str = "landing_rows",
    after_run: Callable[[int], None] | None = None,
) -> str:
    """Land ``rows`` delivery by delivery and run ``refresh(lake, landing)`` after each.

    ``extra_empty_runs`` further runs follow with nothing new landed.
    ``after_run(i)`` is called after run ``i`` (for measurements). Returns the landing folder.
    """
    landing = lake.folder(landing_name)
    windows = delivery_windows(cutoffs)
    run = 0
    for lo, hi in windows:
        land_rows(rows.filter(in_window(lo, hi)), landing)
        refresh(lake, landing)
        if after_run is not None:
            after_run(run)
        run += 1
    for _ in range(extra_empty_runs):
        refresh(lake, landing)
        if after_run is not None:
            after_run(run)
        run += 1
    return landing
