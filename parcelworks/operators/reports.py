"""Daily reports derived from the gold summaries.

Both reports are stamped from one run clock (``as_of``), not from the data, so
a run stamps every row alike however long it takes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.dates import clock, month_start
from parcelworks.functions.rounding import exact_mean, round2
from parcelworks.functions.uplift import random_unit, seeded_unit, uplifted
from parcelworks.model import GROUP_KEY, INSIGHT_COLUMNS, UPDATED_VALUATION_COLUMNS, VALUATION_COLUMNS

AsOf = str | _dt.datetime | Column | None


def neighborhood_insights(trends: DataFrame, as_of: AsOf = None, run_key: str | None = None) -> DataFrame:
    """Per borough and report month: highest mean income and mean density.

    ``report_month`` is the first instant of the month of the run clock. When
    ``run_key`` names a column of ``trends``, groups are also split by it, so
    several runs' reports can be computed in one pass (``as_of`` may then be a
    per-row clock column).
    """
    stamped = trends.withColumn("report_month", month_start(clock(as_of)))
    keys = [GROUP_KEY, "report_month"] + ([run_key] if run_key else [])
    return stamped.groupBy(*keys).agg(
        round2(F.max("avg_median_income_eur")).alias("max_median_income_eur"),
        exact_mean(F.col("avg_population_density_per_sqm")).alias("avg_population_density_per_sqm"),
    ).select(*INSIGHT_COLUMNS)


def valuation_update(
    valuations: DataFrame, as_of: AsOf = None, seed: int | str | Column | None = None
) -> DataFrame:
    """Valuation rows with an uplifted price and the run time.

    ``adjusted_sale_price_eur`` is the mean sale price times (1 + 0.05 u),
    rounded to 2 places. Without a seed, u is uniform random per row and run;
    with one, u is a hash of the seed and the borough, so reruns agree and the
    result does not depend on partitioning.
    """
    u = random_unit() if seed is None else seeded_unit(seed, F.col(GROUP_KEY))
    return valuations.select(
        *VALUATION_COLUMNS,
        uplifted(F.col("avg_sale_price_eur"), u).alias("adjusted_sale_price_eur"),
        clock(as_of).alias("update_timestamp"),
    ).select(*UPDATED_VALUATION_COLUMNS)


def run_report_months(runs: DataFrame, task: str = "insight_report") -> DataFrame:
    """Per run of ``task`` (any status): the first instant of the month of its start."""
    return runs.filter(F.col("task") == task).select("run_id", month_start(F.col("started_at")).alias("report_month"))


def successful_runs(runs: DataFrame, task: str) -> DataFrame:
    """Runs of ``task`` that succeeded."""
    return runs.filter((F.col("task") == task) & (F.col("status") == "succeeded"))


def with_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` of a summary repeated once per run, with the run's id (``_run_id``) and clock (``_run_clock``).

    The result is by definition one copy of the summary per run.
    """
    clocks = runs.select(F.col("run_id").cast("long").alias("_run_id"), F.col("started_at").cast("timestamp_ntz").alias("_run_clock"))
    return clocks.crossJoin(rows).select(*rows.columns, "_run_id", "_run_clock")
