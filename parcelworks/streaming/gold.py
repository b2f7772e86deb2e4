"""Gold summaries kept current while bronze rows stream in.

* Neighbourhood trends and quarantine counts are stateful streaming
  aggregations over the deduplicated silver streams: the dedup state and the
  per-borough (per-reason) running sums live in the stream's state store, and
  each micro-batch writes the complete, current summary.
* Borough valuations join facts with dimension versions, which a streaming
  aggregation cannot follow; ``parcelworks.streaming.valuations`` maintains
  them incrementally from the silver tables' streams instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelworks.functions.rounding import MeanParts, round2
from parcelworks.model import GROUP_KEY, QUARANTINE_REASON, TRENDS, TableSpec
from parcelworks.sources.tables import Lakehouse, refresh_table
from parcelworks.streaming.runner import start_foreach_batch
from parcelworks.streaming.silver import bronze_stream, dimension_stream, quarantine_stream

AsOf = str | _dt.datetime | Column | None

_INCOME = MeanParts("_inc")
_DENSITY = MeanParts("_den")
_CRIME = MeanParts("_cr")


def trend_parts(dims: DataFrame) -> DataFrame:
    """Per borough: mergeable running parts of the trend measures."""
    return dims.groupBy(GROUP_KEY).agg(
        *_INCOME.partial(F.col("median_income_eur")),
        *_DENSITY.partial(F.col("population_density_per_sqm")),
        *_CRIME.partial(F.col("crime_rate_per_1000")),
        F.max("avg_price_per_sqm_2025_eur").alias("_max_2025"),
    )


def finish_trends(parts: DataFrame) -> DataFrame:
    """The trend summary from merged per-borough parts."""
    return parts.select(
        GROUP_KEY,
        _INCOME.finish().alias("avg_median_income_eur"),
        _DENSITY.finish().alias("avg_population_density_per_sqm"),
        _CRIME.finish().alias("avg_crime_rate_per_1000"),
        round2(F.col("_max_2025")).alias("max_avg_price_per_sqm_2025_eur"),
    )


def _overwrite_with(lake: Lakehouse, spec: TableSpec, name: str | None = None):
    target = name or lake.table(spec)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        refresh_table(batch, target, spec)

    return handle


def start_trends(lake: Lakehouse, as_of: AsOf = None, checkpoint: str = "gold_trends_stream") -> StreamingQuery:
    """One run of the stateful trend aggregation over the bronze stream into ``go_neighborhood_trends``."""
    parts = trend_parts(dimension_stream(bronze_stream(lake), as_of))
    handle = _overwrite_with(lake, TRENDS)
    return start_foreach_batch(
        parts, lake.checkpoint(checkpoint), lambda b, i: handle(finish_trends(b), i), output_mode="complete"
    )


def start_quarantine_counts(
    lake: Lakehouse, table: str, as_of: AsOf = None, checkpoint: str = "quarantine_counts_stream"
) -> StreamingQuery:
    """One run of the running count of distinct quarantine records per reason into ``table``."""
    counts = quarantine_stream(bronze_stream(lake), as_of).groupBy(QUARANTINE_REASON).agg(
        F.count(F.lit(1)).alias("rows")
    )
    spec = TableSpec(table.split(".")[-1])
    return start_foreach_batch(counts, lake.checkpoint(checkpoint), _overwrite_with(lake, spec, table), "complete")
