"""Incrementally maintained valuations equal the batch summary, batch by batch and on retries."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from parcelworks.model import VALUATIONS
from parcelworks.operators import curate, marts
from parcelworks.plans import refresh, replay
from parcelworks.sources.tables import Lakehouse
from parcelworks.streaming import valuations
from parcelworks.streaming.runner import await_all
from tests.compare import norm
from tests.docs import bronze_frame, document, sale

CLOCK = "2025-07-15 12:00:00"
NAN = float("nan")


def _bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def _bronze(spark):
    mitte = {"street": "s", "postal_code": "1", "borough": "Mitte"}
    rows = [
        (document(property_id="A", transaction_history=[sale("T-1", 100.0, per_sqm=10.0)]), "f1", "2025-01-01 00:00:00"),
        (document(property_id="", transaction_history=[sale("T-2", 200.0, per_sqm=20.0)]), "f1", "2025-01-01 00:00:00"),
        (document(property_id="", address=mitte, transaction_history=[sale("T-3", 300.5, per_sqm=30.0)]), "f2", "2025-02-01 00:00:00"),
        (document(property_id="A", condition="new", transaction_history=[sale("T-4", 101.01, per_sqm=11.0)]), "f2", "2025-02-01 00:00:00"),
        (document(property_id="B", address=mitte, transaction_history=[sale("T-5", NAN, per_sqm=12.0)]), "f3", "2025-03-01 00:00:00"),
        (document(property_id="A", transaction_history=[sale("T-1", 100.0, per_sqm=10.0), sale("T-6", 0.005, per_sqm=1.0)]), "f3", "2025-03-01 00:00:00"),
        (document(property_id="C", address=None), "f4", "2025-04-01 00:00:00"),
    ]
    return bronze_frame(spark, rows)


def _expected(bronze):
    return marts.borough_valuations(curate.silver_facts(bronze, CLOCK), curate.silver_dimension(bronze, CLOCK))


def test_incremental_equals_batch_over_many_micro_batches(spark):
    bronze = _bronze(spark)
    lake = Lakehouse.create(spark, max_files_per_trigger=1)

    def run(lk, landing):
        refresh.ingest_rows(lk, landing, 2)
        refresh.refresh_silver(lk, CLOCK, 2)
        await_all([valuations.start_incremental_valuations(lk)])

    replay.replay(lake, bronze, ["2025-02-01 00:00:00", "2025-03-01 00:00:00"], run, extra_empty_runs=1)
    assert _bag(spark.table(lake.table(VALUATIONS))) == _bag(_expected(bronze))


def test_retried_batch_gives_the_same_state(spark):
    bronze = _bronze(spark)
    lake = Lakehouse.create(spark)
    facts, dims = curate.silver_facts(bronze, CLOCK), curate.silver_dimension(bronze, CLOCK)
    rows = facts.select(
        F.lit("fact").alias("kind"), "property_id", F.lit(None).cast("string").alias("borough"),
        "sale_price_eur", "transaction_price_per_sqm_eur",
    ).unionByName(
        dims.select(
            F.lit("version").alias("kind"), "property_id", "borough",
            F.lit(None).cast("double").alias("sale_price_eur"), F.lit(None).cast("double").alias("transaction_price_per_sqm_eur"),
        )
    )
    first, second = rows.filter(F.col("kind") == "version"), rows.filter(F.col("kind") == "fact")
    valuations.apply_batch(lake, first, 0)
    valuations.apply_batch(lake, second, 1)
    once = _bag(spark.table(lake.table(VALUATIONS)))
    valuations.apply_batch(lake, second, 1)  # the same batch again, as after a failure
    assert _bag(spark.table(lake.table(VALUATIONS))) == once == _bag(_expected(bronze))


@pytest.mark.parametrize("fails", range(4))
def test_a_stop_at_any_write_loses_nothing(spark, monkeypatch, fails):
    bronze = _bronze(spark)
    lake = Lakehouse.create(spark)
    facts, dims = curate.silver_facts(bronze, CLOCK), curate.silver_dimension(bronze, CLOCK)
    price = F.lit(None).cast("double")
    fact_rows = facts.select(F.lit("fact").alias("kind"), "property_id", F.lit(None).cast("string").alias("borough"), "sale_price_eur", "transaction_price_per_sqm_eur")
    version_rows = dims.select(F.lit("version").alias("kind"), "property_id", "borough", price.alias("sale_price_eur"), price.alias("transaction_price_per_sqm_eur"))
    rows = fact_rows.unionByName(version_rows)
    early = F.coalesce(F.col("property_id") != "A", F.lit(True))
    valuations.apply_batch(lake, rows.filter(early), 0)
    write, calls = DataFrameWriter.insertInto, []

    def stop(self, *args, **kwargs):
        calls.append(args)
        if len(calls) == fails + 1:
            raise RuntimeError("stopped")
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        valuations.apply_batch(lake, rows.filter(~early), 1)
    valuations.apply_batch(lake, rows.filter(~early), 1)
    assert len(calls) == fails + 5
    assert _bag(spark.table(lake.table(VALUATIONS))) == _bag(_expected(bronze))


def test_fact_before_its_first_version(spark):
    mitte = {"street": "s", "postal_code": "1", "borough": "Mitte"}
    bronze = bronze_frame(
        spark,
        [
            (document(property_id="B", address=mitte, transaction_history=[sale("T-5", NAN, per_sqm=12.0)]), "f1", "2025-01-01 00:00:00"),
            (document(property_id="E", transaction_history=[sale("T-7", 200.0, per_sqm=20.0)]), "f1", "2025-01-01 00:00:00"),
        ],
    )
    facts, dims = curate.silver_facts(bronze, CLOCK), curate.silver_dimension(bronze, CLOCK)
    fact_rows = facts.select(
        F.lit("fact").alias("kind"), "property_id", F.lit(None).cast("string").alias("borough"),
        "sale_price_eur", "transaction_price_per_sqm_eur",
    )
    version_rows = dims.select(
        F.lit("version").alias("kind"), "property_id", "borough",
        F.lit(None).cast("double").alias("sale_price_eur"), F.lit(None).cast("double").alias("transaction_price_per_sqm_eur"),
    )
    lake = Lakehouse.create(spark)
    valuations.apply_batch(lake, fact_rows, 0)
    valuations.apply_batch(lake, version_rows, 1)
    assert _bag(spark.table(lake.table(VALUATIONS))) == _bag(_expected(bronze))
