"""Jobs that run the incremental path: streams, sinks, refreshes and daily tasks.

Each job makes a fresh deployment (its own namespaces and folders under the
shared checkpoint root), replays the bronze rows of ``property_docs`` in
landing order as deliveries cut at ``cutoff`` with a stop and restart between
them, then one run with nothing new, and returns what the tables hold after
the last run. The result is therefore what a production deployment holds after
receiving the same files over several scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.jobs import batch
from parcelworks.model import (
    BRONZE,
    BRONZE_COLUMNS,
    DIMENSION,
    DOCUMENT_COLUMNS,
    FACTS,
    INSIGHT_HISTORY,
    LANDED_AT,
    LAYER_TABLES,
    PROPERTY_COLUMNS,
    QUARANTINE,
    QUARANTINE_COLUMNS,
    SOURCE_FILE,
    TRENDS,
    VALUATION_HISTORY,
    VALUATIONS,
    TableSpec,
)
from parcelworks.operators import curate, marts
from parcelworks.operators.diff import table_diff
from parcelworks.plans import backfill, daily, refresh, replay
from parcelworks.sources import json_docs
from parcelworks.sources.tables import Lakehouse, append_table, materialize, refresh_table, table_layer_properties
from parcelworks.streaming import gold as gold_streams
from parcelworks.streaming import latest as latest_stream
from parcelworks.streaming import memory
from parcelworks.streaming import valuations as incremental
from parcelworks.streaming.runner import await_all, shuffle_partitions, start_to_table
from parcelworks.streaming.silver import bronze_stream, start_silver

RUN_CLOCK = batch.RUN_CLOCK
CUTOFF = "2025-07-01 00:00:00"
SILVER = [QUARANTINE, FACTS, DIMENSION]
GOLD = [VALUATIONS, TRENDS]


def state_partitions(spark: SparkSession) -> int:
    """State partitions for new streams: one per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


Step = Callable[[Lakehouse], None]


def _replay(
    spark: SparkSession,
    data_dir: str,
    steps: list[Step],
    cutoff: str = CUTOFF,
    empty_runs: int = 1,
    after_run: Callable[[Lakehouse, int], None] | None = None,
) -> Lakehouse:
    """Fresh deployment; bronze rows replayed in two deliveries plus empty runs, ``steps`` after each."""
    lake = Lakehouse.create(spark)
    parts = state_partitions(spark)

    def run(lk: Lakehouse, landing: str) -> None:
        refresh.ingest_rows(lk, landing, parts)
        for step in steps:
            step(lk)

    replay.replay(
        lake,
        batch.property_docs(spark, data_dir),
        [cutoff],
        run,
        extra_empty_runs=empty_runs,
        after_run=None if after_run is None else (lambda i: after_run(lake, i)),
    )
    return lake


def _silver_step(tables: tuple[str, ...] | None = None, as_of: str = RUN_CLOCK) -> Step:
    def step(lake: Lakehouse) -> None:
        with shuffle_partitions(lake.spark, state_partitions(lake.spark)):
            queries = start_silver(lake, as_of, tables)
            await_all(queries)

    return step


def _gold_step(lake: Lakehouse) -> None:
    refresh.refresh_gold(lake)


def _read(lake: Lakehouse, spec: TableSpec, columns: list[str]) -> DataFrame:
    return lake.spark.table(lake.table(spec)).select(*columns)


# ------------------------------------------------------- bronze and silver ---


def stream_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows streamed into ``br_properties`` over several runs, read back by name."""
    lake = _replay(spark, data_dir, [])
    return _read(lake, BRONZE, BRONZE_COLUMNS)


def table_stream_scan(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Rows a table stream delivers on its second run: those appended since the first."""
    runs = count()
    target = TableSpec("stream_scan_capture")

    def scan(lake: Lakehouse) -> None:
        # The file sink's log takes each micro-batch once, also when it is retried.
        rows = bronze_stream(lake).withColumn("_run", F.lit(next(runs)))
        await_all([start_to_table(rows, lake.table(target), lake.checkpoint("scan"), target)])

    lake = _replay(spark, data_dir, [scan], cutoff=cutoff, empty_runs=0)
    return spark.table(lake.table(target)).filter(F.col("_run") == 1).select(*BRONZE_COLUMNS)


def rewritten_file_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that bronze lacked because their file was rewritten after the ingest, now appended to it."""
    lake = Lakehouse.create(spark)
    files, landing = batch.json_files(spark, data_dir), lake.folder("landing_rows")
    first = json_docs.first_versions(files)
    replay.land_rows(json_docs.decode_documents(first, keep=("file_path", LANDED_AT)).withColumnRenamed("file_path", SOURCE_FILE), landing)
    refresh.ingest_rows(lake, landing, state_partitions(spark))
    added = backfill.backfill_rewritten(lake, files, landing, state_partitions(spark))
    return added.select(F.col(SOURCE_FILE).alias("file_path"), *DOCUMENT_COLUMNS)


def stream_dedup_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid sale facts appended by the fact stream across all runs."""
    lake = _replay(spark, data_dir, [_silver_step((FACTS.name,))])
    return spark.table(lake.table(FACTS))


def stream_dedup_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct property versions appended by the dimension stream across all runs."""
    lake = _replay(spark, data_dir, [_silver_step((DIMENSION.name,))])
    return _read(lake, DIMENSION, PROPERTY_COLUMNS)


def stream_dedup_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quarantine records appended by the quarantine stream across all runs."""
    lake = _replay(spark, data_dir, [_silver_step((QUARANTINE.name,))])
    return _read(lake, QUARANTINE, QUARANTINE_COLUMNS)


def partitioned_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table, partitioned by its flag, read back by name with a Boolean flag."""
    return stream_dedup_quarantine(spark, data_dir)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three silver tables after the replayed runs."""
    lake = _replay(spark, data_dir, [_silver_step()])
    return refresh.table_sizes(lake, SILVER)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the two gold tables rebuilt from the replayed silver tables."""
    lake = _replay(spark, data_dir, [_silver_step()])
    refresh.refresh_gold(lake)
    return refresh.table_sizes(lake, GOLD)


def refresh_after_restart(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Silver and gold sizes after two deliveries with a restart, and rows added by an empty third run."""
    specs = SILVER + GOLD
    sizes: dict[int, dict[str, int]] = {}
    _replay(
        spark,
        data_dir,
        [_silver_step(), _gold_step],
        cutoff=cutoff,
        after_run=lambda lake, i: sizes.__setitem__(i, refresh.table_sizes_now(lake, specs)),
    )
    rows = [(s.name, sizes[1][s.name], sizes[2][s.name] - sizes[1][s.name]) for s in specs]
    return spark.createDataFrame(rows, "table_name string, rows_after_second_run bigint, rows_added_by_third_run bigint")


def latest_property_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each property, upserted per micro-batch, with its number of versions."""

    def step(lake: Lakehouse) -> None:
        with shuffle_partitions(lake.spark, state_partitions(lake.spark)):
            queries = [
                latest_stream.start_latest(lake, RUN_CLOCK),
                *start_silver(lake, RUN_CLOCK, (DIMENSION.name,)),
            ]
            await_all(queries)

    lake = _replay(spark, data_dir, [step])
    versions = spark.table(lake.table(DIMENSION)).groupBy("property_id").agg(F.count(F.lit(1)).alias("versions"))
    latest = latest_stream.latest_table(lake)
    return latest.join(versions, on="property_id", how="left").select(*PROPERTY_COLUMNS, LANDED_AT, "versions")


def property_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each property with the span in which it was current, recorded over several runs."""
    lake = _replay(spark, data_dir, [_stream_step(lambda lk: latest_stream.start_latest(lk, RUN_CLOCK))])
    return latest_stream.version_history(lake)


def silver_rebuild_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver table: rows only in the streamed table and rows only in a one-batch rebuild.

    Both counts are zero when the incremental path lost and repeated nothing.
    """
    lake = _replay(spark, data_dir, [_silver_step()])
    docs = batch.property_docs(spark, data_dir)
    rebuilt = {
        QUARANTINE: curate.silver_quarantine(docs, RUN_CLOCK),
        FACTS: curate.silver_facts(docs, RUN_CLOCK),
        DIMENSION: curate.silver_dimension(docs, RUN_CLOCK),
    }
    parts = []
    for spec, expected in rebuilt.items():
        surplus = table_diff(spark.table(lake.table(spec)).select(*expected.columns), expected)
        parts.append(
            surplus.agg(
                F.count(F.when(F.col("side") == "left", F.lit(1))).alias("streamed_only"),
                F.count(F.when(F.col("side") == "right", F.lit(1))).alias("rebuilt_only"),
            ).select(F.lit(spec.name).alias("table_name"), "streamed_only", "rebuilt_only")
        )
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------- streaming gold ---


def _stream_step(start: Callable[[Lakehouse], object]) -> Step:
    def step(lake: Lakehouse) -> None:
        with shuffle_partitions(lake.spark, state_partitions(lake.spark)):
            q = start(lake)
            await_all([q])

    return step


def streaming_gold_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough valuations maintained incrementally by a stream over the silver tables."""
    steps = [_silver_step((FACTS.name, DIMENSION.name)), _stream_step(incremental.start_incremental_valuations)]
    lake = _replay(spark, data_dir, steps)
    return spark.table(lake.table(VALUATIONS))


def streaming_gold_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood trends kept current by a stateful aggregation over the bronze stream."""
    lake = _replay(spark, data_dir, [_stream_step(lambda lk: gold_streams.start_trends(lk, RUN_CLOCK))])
    return spark.table(lake.table(TRENDS))


def streaming_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of distinct quarantine records per reason, kept by a stateful stream."""
    holder: dict[str, str] = {}

    def start(lake: Lakehouse):
        holder["table"] = lake.table("quarantine_reason_counts")
        return gold_streams.start_quarantine_counts(lake, holder["table"], RUN_CLOCK)

    _replay(spark, data_dir, [_stream_step(start)])
    return spark.table(holder["table"])


# ------------------------------------------------------------ batch sinks ---


def _gold_lake(spark: SparkSession, data_dir: str, *tables: TableSpec) -> Lakehouse:
    """Fresh deployment whose named gold ``tables`` hold the summaries of all of property_docs."""
    lake = Lakehouse.create(spark)
    dims = batch.silver_dimension(spark, data_dir, RUN_CLOCK)
    if VALUATIONS in tables:
        facts = batch.silver_facts(spark, data_dir, RUN_CLOCK)
        refresh_table(marts.borough_valuations(facts, dims), lake.table(VALUATIONS), VALUATIONS)
    if TRENDS in tables:
        refresh_table(marts.neighborhood_trends(dims), lake.table(TRENDS), TRENDS)
    return lake


def table_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """property_docs declared as a catalog table where it lies, and read whole by its qualified name."""
    name = Lakehouse.create(spark).table("property_docs")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{data_dir.rstrip('/')}/property_docs.parquet'")
    return spark.table(name)


def dedup_state_audit(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Per situation and silver table: rows that the table or its stream's memory holds and the other lacks.

    After two deliveries memory and table agree (``healthy``). Restoring one of
    them from a backup made between the deliveries gives ``old_memory`` and ``old_table``.
    """
    old_tables, old_batches = {}, {}

    def back_up(lake: Lakehouse, run: int) -> None:
        if run == 0:
            for spec in SILVER:
                old_tables[spec] = materialize(spark.table(lake.table(spec)))
                old_batches[spec] = memory.last_batch(lake, spec)

    lake = _replay(spark, data_dir, [_silver_step()], cutoff=cutoff, empty_runs=0, after_run=back_up)
    situations = {"healthy": ("table", "memory"), "old_memory": ("table", "old_memory"), "old_table": ("old_table", "memory")}
    parts = []
    for spec in SILVER:
        known, old_known = (memory.remembered_rows(lake, spec, b) for b in (memory.last_batch(lake, spec), old_batches[spec]))
        copies = {"table": spark.table(lake.table(spec)), "old_table": old_tables[spec], "memory": known, "old_memory": old_known}
        counts = memory.compare_states(copies, situations)
        parts.append(counts.select("situation", F.lit(spec.name).alias("table_name"), *counts.columns[1:]))
    return reduce(DataFrame.unionByName, parts)


def table_refresh_sink(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The valuation table after a refresh over early rows, then one over all rows."""
    lake = Lakehouse.create(spark)
    docs = batch.property_docs(spark, data_dir)
    early = docs.filter(F.col(LANDED_AT) < F.lit(cutoff).cast("timestamp_ntz"))
    for rows in (early, docs):
        facts = batch.curate.silver_facts(rows, RUN_CLOCK)
        dims = batch.curate.silver_dimension(rows, RUN_CLOCK)
        refresh_table(marts.borough_valuations(facts, dims), lake.table(VALUATIONS), VALUATIONS)
    return spark.table(lake.table(VALUATIONS))


def table_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insight history after the same report was appended twice (created by the first append)."""
    lake = Lakehouse.create(spark)
    report = batch.neighborhood_insights(spark, data_dir, RUN_CLOCK)
    history = lake.table(INSIGHT_HISTORY, jobs=True)
    for _ in range(2):
        append_table(report, history)
    return spark.table(history)


def layer_table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment and quality property of the six pipeline tables after a full replay."""
    lake = _replay(spark, data_dir, [_silver_step(), _gold_step], empty_runs=0)
    return table_layer_properties(spark, [lake.table(s) for s in LAYER_TABLES])


# ------------------------------------------------------------- daily tasks ---


def insight_report_task(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Rows the insight task appends to the report history in one run."""
    lake = _gold_lake(spark, data_dir, TRENDS)
    return daily.insight_report_task(spark, lake.catalog, lake.schema, lake.jobs_schema, as_of)


def valuation_update_task(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Rows the valuation task appends to the valuation history in one run."""
    lake = _gold_lake(spark, data_dir, VALUATIONS)
    return daily.valuation_update_task(spark, lake.catalog, lake.schema, lake.jobs_schema, as_of)


def daily_reports(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Rows appended to each history by one run of the two daily tasks."""
    lake = _gold_lake(spark, data_dir, VALUATIONS, TRENDS)
    return daily.daily_reports(spark, lake.catalog, lake.schema, lake.jobs_schema, as_of)


def report_history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight history after replaying every successful insight run of the run log."""
    lake = _gold_lake(spark, data_dir, TRENDS)
    history = lake.table(INSIGHT_HISTORY, jobs=True)
    daily.replay_insight_reports(spark, lake.table(TRENDS), batch.job_runs(spark, data_dir), history)
    return spark.table(history)


def valuation_history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation history after replaying every successful valuation run with its own seed and clock."""
    lake = _gold_lake(spark, data_dir, VALUATIONS)
    history = lake.table(VALUATION_HISTORY, jobs=True)
    daily.replay_valuation_updates(spark, lake.table(VALUATIONS), batch.job_runs(spark, data_dir), history)
    return spark.table(history)

