"""Bringing the lakehouse tables up to date, in dependency order.

Streams run before summaries: bronze ingests newly landed files, the three
silver streams consume new bronze rows, then the two gold summaries are
rebuilt from the silver tables. Every stream keeps its own checkpoint, so a
refresh can stop at any point and the next one resumes without loss or repeat.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.model import BRONZE, DIMENSION, FACTS, GROUP_KEY, QUARANTINE, TRENDS, VALUATIONS, TableSpec
from parcelworks.operators import marts
from parcelworks.sources.tables import Lakehouse, refresh_table
from parcelworks.streaming import gold as gold_streams
from parcelworks.streaming import valuations
from parcelworks.streaming.bronze import start_json_ingest, start_row_ingest
from parcelworks.streaming.runner import await_all, shuffle_partitions
from parcelworks.streaming.silver import start_silver

AsOf = str | _dt.datetime | Column | None


def ingest_json(lake: Lakehouse, landing: str, state_partitions: int | None = None) -> None:
    """One bronze run over the JSON files landed under ``landing``."""
    with shuffle_partitions(lake.spark, state_partitions):
        q = start_json_ingest(lake, landing)
        await_all([q])


def ingest_rows(lake: Lakehouse, landing: str, state_partitions: int | None = None) -> None:
    """One bronze run over decoded bronze rows landed as Parquet under ``landing``."""
    with shuffle_partitions(lake.spark, state_partitions):
        q = start_row_ingest(lake, landing)
        await_all([q])


def refresh_silver(lake: Lakehouse, as_of: AsOf = None, state_partitions: int | None = None) -> None:
    """One run of the three silver streams over the bronze rows not yet consumed."""
    with shuffle_partitions(lake.spark, state_partitions):
        queries = start_silver(lake, as_of)
        await_all(queries)


def gold_frames(lake: Lakehouse) -> dict[TableSpec, DataFrame]:
    """The two gold summaries computed from the current silver tables."""
    spark = lake.spark
    facts = spark.table(lake.table(FACTS))
    dims = spark.table(lake.table(DIMENSION))
    return {
        VALUATIONS: marts.borough_valuations(facts, dims),
        TRENDS: marts.neighborhood_trends(dims),
    }


def refresh_gold(lake: Lakehouse) -> None:
    """Replace both gold summaries with their results over the current silver tables."""
    for spec, frame in gold_frames(lake).items():
        refresh_table(frame, lake.table(spec), spec)


def refresh_gold_incrementally(lake: Lakehouse, as_of: AsOf = None, state_partitions: int | None = None) -> None:
    """Fold only the rows new since the previous run into both gold summaries.

    Valuations are maintained from the silver tables' streams and trends by a
    stateful aggregation over the bronze stream; both end equal to a rebuild.
    """
    with shuffle_partitions(lake.spark, state_partitions):
        queries = [
            valuations.start_incremental_valuations(lake),
            gold_streams.start_trends(lake, as_of),
        ]
        await_all(queries)
    # Micro-batches write in a session of their own; this one may still list the replaced files.
    for spec in (VALUATIONS, TRENDS):
        lake.spark.catalog.refreshTable(lake.table(spec))


def full_refresh(
    lake: Lakehouse,
    landing: str,
    as_of: AsOf = None,
    state_partitions: int | None = None,
    incremental_gold: bool = False,
) -> None:
    """Bronze from newly landed JSON files, then silver, then gold.

    Gold is rebuilt from the silver tables by default; with
    ``incremental_gold`` only the new rows are folded in, which keeps the cost
    of a run proportional to what landed rather than to the whole history.
    """
    ingest_json(lake, landing, state_partitions)
    refresh_silver(lake, as_of, state_partitions)
    if incremental_gold:
        refresh_gold_incrementally(lake, as_of, state_partitions)
    else:
        refresh_gold(lake)


def table_sizes(lake: Lakehouse, specs: list[TableSpec]) -> DataFrame:
    """Row count per table (evaluated when the result is read)."""
    spark = lake.spark
    counts = [
        spark.table(lake.table(s)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(s.name).alias("table_name"), "rows"
        )
        for s in specs
    ]
    return reduce(DataFrame.unionByName, counts)


def table_sizes_now(lake: Lakehouse, specs: list[TableSpec]) -> dict[str, int]:
    """Row count per table, taken now (a handful of numbers reach the driver)."""
    return {r["table_name"]: r["rows"] for r in table_sizes(lake, specs).collect()}


def gold_now(lake: Lakehouse) -> DataFrame:
    """Both gold summaries side by side per borough, with the present sizes of the tables they come from."""
    left, right = (lake.spark.table(lake.table(s)) for s in (VALUATIONS, TRENDS))
    joined = left.join(right, left[GROUP_KEY].eqNullSafe(right[GROUP_KEY])).drop(right[GROUP_KEY])
    counted = {"bronze_rows": BRONZE, "quarantine_rows": QUARANTINE, "fact_rows": FACTS, "dimension_rows": DIMENSION}
    sizes = table_sizes_now(lake, list(counted.values()))
    return joined.select("*", *(F.lit(sizes[spec.name]).cast("long").alias(name) for name, spec in counted.items()))
