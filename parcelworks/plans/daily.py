"""The two daily report tasks and their replay over a run log.

Each task reads a gold summary by name, computes its report with one run
clock and appends it to a history table, which is created on first use. The
valuation task runs only after the insight task succeeded. Appends are not
idempotent by design: two runs in one month leave each borough twice.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.model import INSIGHT_HISTORY, TRENDS, VALUATION_HISTORY, VALUATIONS
from parcelworks.operators import reports
from parcelworks.sources.tables import append_table, materialize

def _require(**names: str) -> None:
    for kind, value in names.items():
        if not value or not str(value).strip():
            raise ValueError(f"Missing required parameter: {kind}")


def _resolve_clock(as_of: str | _dt.datetime | None) -> str:
    """One fixed clock for the whole run (the driver's clock when not given)."""
    if as_of is None:
        as_of = _dt.datetime.now()
    return as_of.isoformat(sep=" ") if isinstance(as_of, _dt.datetime) else str(as_of)


def insight_report_task(
    spark: SparkSession, catalog: str, schema: str, jobs_schema: str, as_of: str | _dt.datetime | None = None
) -> DataFrame:
    """Append this run's neighbourhood insights to ``<catalog>.<jobs_schema>.neighborhood_insight_reports``.

    Fails before reading or writing anything if a namespace is empty. Returns
    the appended rows.
    """
    _require(catalog=catalog, schema=schema, jobs_schema=jobs_schema)
    clock = _resolve_clock(as_of)
    trends = spark.table(f"{catalog}.{schema}.{TRENDS.name}")
    report = materialize(reports.neighborhood_insights(trends, clock))
    append_table(report, f"{catalog}.{jobs_schema}.{INSIGHT_HISTORY.name}")
    return report


def valuation_update_task(
    spark: SparkSession,
    catalog: str,
    schema: str,
    jobs_schema: str,
    as_of: str | _dt.datetime | None = None,
    seed: int | str | None = None,
) -> DataFrame:
    """Append this run's uplifted valuations to ``<catalog>.<jobs_schema>.updated_valuations``.

    The report is checkpointed before the append, so the returned rows are
    exactly the appended ones even with a random uplift.
    """
    _require(catalog=catalog, schema=schema, jobs_schema=jobs_schema)
    clock = _resolve_clock(as_of)
    valuations = spark.table(f"{catalog}.{schema}.{VALUATIONS.name}")
    report = materialize(reports.valuation_update(valuations, clock, seed))
    append_table(report, f"{catalog}.{jobs_schema}.{VALUATION_HISTORY.name}")
    return report


def daily_reports(
    spark: SparkSession, catalog: str, schema: str, jobs_schema: str, as_of: str | _dt.datetime | None = None
) -> DataFrame:
    """Insight task, then the valuation task once it succeeded; rows appended to each history."""
    _require(catalog=catalog, schema=schema, jobs_schema=jobs_schema)
    insights = insight_report_task(spark, catalog, schema, jobs_schema, as_of)
    valuations = valuation_update_task(spark, catalog, schema, jobs_schema, as_of)
    counts = [
        insights.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(INSIGHT_HISTORY.name).alias("table_name"), "rows"),
        valuations.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(VALUATION_HISTORY.name).alias("table_name"), "rows"
        ),
    ]
    return reduce(DataFrame.unionByName, counts)


def replay_insight_reports(spark: SparkSession, trends_table: str, runs: DataFrame, history: str) -> None:
    """Append one insight report per successful insight run, each with the run's own clock.

    All runs are computed in one pass over the trend summary and appended in one write.
    """
    per_run = reports.with_runs(spark.table(trends_table), reports.successful_runs(runs, "insight_report"))
    append_table(reports.neighborhood_insights(per_run, F.col("_run_clock"), run_key="_run_id"), history)


def replay_valuation_updates(spark: SparkSession, valuations_table: str, runs: DataFrame, history: str) -> None:
    """Append one seeded valuation update per successful valuation run (seed = run id, clock = start)."""
    per_run = reports.with_runs(spark.table(valuations_table), reports.successful_runs(runs, "valuation_update"))
    append_table(reports.valuation_update(per_run, F.col("_run_clock"), seed=F.col("_run_id")), history)
