"""Incremental runs: restarts neither lose nor repeat rows, and match the batch result."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from parcelworks.model import BRONZE, DIMENSION, FACTS, QUARANTINE, QUARANTINE_COLUMNS, TRENDS, VALUATIONS
from parcelworks.operators import curate, marts
from parcelworks.plans import refresh, replay
from parcelworks.sources.tables import Lakehouse
from parcelworks.streaming import bronze as bronze_streams
from parcelworks.streaming import gold as gold_streams
from parcelworks.streaming import latest as latest_stream
from parcelworks.streaming.runner import await_all
from tests.compare import norm
from tests.docs import bronze_frame, document, sale

CLOCK = "2025-07-15 12:00:00"


def _bronze(spark):
    a = document(property_id="A", transaction_history=[sale("T-1", 100.0), sale("T-2", 0.0)])
    a2 = document(property_id="A", condition="new", transaction_history=[sale("T-1", 100.0)])
    b = document(property_id="B", construction_year=1900, transaction_history=[sale("T-3", 50.0)])
    c = document(property_id="C", size_sqm=None)
    return bronze_frame(
        spark,
        [(a, "f1", "2025-01-01 00:00:00"), (b, "f1", "2025-01-01 00:00:00"), (a, "f2", "2025-08-01 00:00:00"),
         (a2, "f2", "2025-08-01 00:00:00"), (c, "f3", "2025-09-01 00:00:00"), (b, "f3", "2025-09-01 00:00:00")],
    )


def _bag(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def _run(lake, landing):
    refresh.ingest_rows(lake, landing, 2)
    refresh.refresh_silver(lake, CLOCK, 2)
    refresh.refresh_gold(lake)
    await_all([gold_streams.start_trends(lake, CLOCK)])


def test_replay_with_restart_equals_batch(spark):
    bronze = _bronze(spark)
    lake = Lakehouse.create(spark)
    sizes = []
    replay.replay(lake, bronze, ["2025-07-01 00:00:00"], _run, extra_empty_runs=1,
                  after_run=lambda i: sizes.append(refresh.table_sizes_now(lake, [BRONZE, QUARANTINE, FACTS, DIMENSION])))
    assert sizes[-1] == sizes[-2]
    assert sizes[-1]["br_properties"] == bronze.count()
    t = lambda spec: spark.table(lake.table(spec))
    assert _bag(t(FACTS)) == _bag(curate.silver_facts(bronze, CLOCK))
    assert _bag(t(DIMENSION)) == _bag(curate.silver_dimension(bronze, CLOCK))
    assert _bag(t(QUARANTINE).select(*QUARANTINE_COLUMNS)) == _bag(curate.silver_quarantine(bronze, CLOCK))
    batch_dims = curate.silver_dimension(bronze, CLOCK)
    assert _bag(t(VALUATIONS)) == _bag(marts.borough_valuations(curate.silver_facts(bronze, CLOCK), batch_dims))
    assert _bag(t(TRENDS)) == _bag(marts.neighborhood_trends(batch_dims))


def test_quarantine_table_is_partitioned_by_boolean_flag(spark):
    lake = Lakehouse.create(spark)
    replay.replay(lake, _bronze(spark), [], _run)
    table = spark.table(lake.table(QUARANTINE))
    assert table.schema["is_quarantined"].dataType.simpleString() == "boolean"
    assert table.filter(F.col("is_quarantined")).count() == table.count() > 0
    location = lake.folder(f"{lake.schema}/{QUARANTINE.name}").removeprefix("file:")
    assert "is_quarantined=true" in os.listdir(location)


def test_json_stream_reads_each_path_once(spark):
    lake = Lakehouse.create(spark)
    landing = lake.folder("landing").removeprefix("file:")
    os.makedirs(os.path.join(landing, "day1"))
    first = os.path.join(landing, "day1", "batch-1.json")
    with open(first, "w") as fh:
        fh.write('[{"property_id": "A"}, {"property_id": "B"}]')
    refresh.ingest_json(lake, landing, 2)
    assert spark.table(lake.table(BRONZE)).count() == 2
    time.sleep(1.1)
    with open(first, "w") as fh:  # rewritten in place: never read again
        fh.write('[{"property_id": "A"}, {"property_id": "B"}, {"property_id": "C"}]')
    with open(os.path.join(landing, "day1", "batch-2.jsonl"), "w") as fh:
        fh.write('{"property_id": "D"}')
    refresh.ingest_json(lake, landing, 2)
    refresh.ingest_json(lake, landing, 2)
    ids = sorted(r["property_id"] for r in spark.table(lake.table(BRONZE)).collect())
    assert ids == ["A", "B", "D"]
    files = {r["source_file"].rsplit("/", 1)[-1] for r in spark.table(lake.table(BRONZE)).collect()}
    assert files == {"batch-1.json", "batch-2.jsonl"}


def test_latest_version_upsert_ignores_older_deliveries(spark):
    old = document(property_id="A", condition="old")
    new = document(property_id="A", condition="new")
    other = document(property_id="B")
    lake = Lakehouse.create(spark)
    landing = lake.folder("landing")
    # the newer delivery lands first, the older one in a later run
    for rows in ([(new, "f2", "2025-02-01 00:00:00")], [(old, "f1", "2025-01-01 00:00:00"), (other, "f1", "2025-01-01 00:00:00")]):
        replay.land_rows(bronze_frame(spark, rows), landing)
        refresh.ingest_rows(lake, landing, 2)
        await_all([latest_stream.start_latest(lake, CLOCK)])
    got = {r["property_id"]: (r["condition"], str(r["landed_at"])) for r in latest_stream.latest_table(lake).collect()}
    assert got == {"A": ("new", "2025-02-01 00:00:00"), "B": ("good", "2025-01-01 00:00:00")}


def test_streaming_quarantine_counts_equal_batch(spark):
    bronze = _bronze(spark)
    lake = Lakehouse.create(spark)
    target = lake.table("quarantine_reason_counts")

    def run(lk, landing):
        refresh.ingest_rows(lk, landing, 2)
        await_all([gold_streams.start_quarantine_counts(lk, target, CLOCK)])

    replay.replay(lake, bronze, ["2025-07-01 00:00:00"], run, extra_empty_runs=1)
    want = curate.silver_quarantine(bronze, CLOCK).groupBy("quarantine_reason").count()
    assert _bag(spark.table(target)) == _bag(want)


def test_one_file_per_micro_batch_gives_the_same_tables(spark):
    bronze = _bronze(spark)
    lake = Lakehouse.create(spark, max_files_per_trigger=1)
    landing = lake.folder("landing")
    for source in ["f1", "f2", "f3"]:  # one landed file per delivery, several batches per run
        replay.land_rows(bronze.filter(F.col("source_file") == source).repartition(2), landing)
    refresh.ingest_rows(lake, landing, 2)
    refresh.refresh_silver(lake, CLOCK, 2)
    t = lambda spec: spark.table(lake.table(spec))
    assert t(BRONZE).count() == bronze.count()
    assert _bag(t(FACTS)) == _bag(curate.silver_facts(bronze, CLOCK))
    assert _bag(t(DIMENSION)) == _bag(curate.silver_dimension(bronze, CLOCK))
    assert _bag(t(QUARANTINE).select(*QUARANTINE_COLUMNS)) == _bag(curate.silver_quarantine(bronze, CLOCK))


def test_flatten_and_validate_as_a_stream_equals_batch(spark):
    from parcelworks.streaming.bronze import bronze_row_stream
    from parcelworks.streaming.runner import start_to_table

    bronze = _bronze(spark)
    lake = Lakehouse.create(spark)
    landing = lake.folder("landing")
    replay.land_rows(bronze, landing)
    stream = curate.flatten_and_validate(bronze_row_stream(lake, landing), CLOCK)
    target = lake.table("flat_checked")
    await_all([start_to_table(stream, target, lake.checkpoint("flat_checked"))])
    assert _bag(spark.table(target)) == _bag(curate.flatten_and_validate(bronze, CLOCK))


def test_files_with_old_dates_still_arrive_once(spark):
    """A copy or restore keeps old file dates; such files are new all the same."""
    lake, landing = Lakehouse.create(spark), tempfile.mkdtemp(prefix="landing-")
    day = 24 * 3600
    for name, age in (("now", 0), ("days", 8 * day), ("years", 20 * 365 * day)):
        path = os.path.join(landing, f"{name}.json")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(f'[{{"property_id": "{name}"}}]')
        os.utime(path, (time.time() - age,) * 2)
        await_all([bronze_streams.start_json_ingest(lake, landing)])
    await_all([bronze_streams.start_json_ingest(lake, landing)])
    assert sorted(r["property_id"] for r in spark.table(lake.table(BRONZE)).collect()) == ["days", "now", "years"]


def test_decoded_files_with_old_dates_still_arrive_once(spark):
    lake, landing = Lakehouse.create(spark), tempfile.mkdtemp(prefix="landing-")
    for age in (0, 8, 7300):
        rows = _bronze(spark).limit(1).coalesce(1).withColumn("property_id", F.lit(str(age)))
        before = set(os.listdir(landing))
        rows.write.mode("append").parquet(landing)
        for name in set(os.listdir(landing)) - before:
            os.utime(os.path.join(landing, name), (time.time() - age * 24 * 3600,) * 2)
        await_all([bronze_streams.start_row_ingest(lake, landing)])
    assert sorted(r["property_id"] for r in spark.table(lake.table(BRONZE)).collect()) == ["0", "7300", "8"]


def test_new_files_are_listed_without_a_task_for_each(spark, monkeypatch):
    lake, landing, runs = Lakehouse.create(spark), tempfile.mkdtemp(prefix="landing-"), []
    for i in range(40):
        with open(os.path.join(landing, f"{i}.json"), "w", encoding="utf-8") as fh:
            fh.write(f'[{{"property_id": "{i}"}}]')
    start = refresh.start_json_ingest
    monkeypatch.setattr(refresh, "start_json_ingest", lambda *args: runs.append(start(*args)) or runs[0])
    refresh.ingest_json(lake, landing, 2)
    assert spark.table(lake.table(BRONZE)).count() == 40
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(runs[0].runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) < 40
