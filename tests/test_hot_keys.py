"""A key holding a third of all rows: summaries stay exact without forming its pairs."""

from __future__ import annotations

import contextlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from parcelworks.operators import curate, marts
from parcelworks.streaming.runner import session_conf
from tests.docs import docs_frame, document, sale

CLOCK = "2025-07-15 12:00:00"


def _round(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_empty_id_holding_a_third_of_rows(spark):
    hot, cold = 120, 240
    north = {"street": "s", "postal_code": "1", "borough": "North"}
    south = {"street": "s", "postal_code": "2", "borough": "South"}
    docs = []
    for i in range(hot):  # one shared empty id, every document a distinct version with one sale
        docs.append(
            document(
                property_id="",
                address=north if i % 3 else south,
                renovation_year=1900 + i,
                transaction_history=[sale(f"H-{i}", 1000.0 + i, per_sqm=10.0 + i / 100)],
            )
        )
    for i in range(cold):
        docs.append(document(property_id=f"P-{i}", address=north, transaction_history=[sale(f"C-{i}", 500.0 + i, per_sqm=5.0)]))
    frame = docs_frame(spark, docs)
    facts, dims = curate.silver_facts(frame, CLOCK), curate.silver_dimension(frame, CLOCK)

    assert marts.fact_dim_join(facts, dims).count() == hot * hot + cold

    hot_prices = [Decimal(repr(1000.0 + i)) for i in range(hot)]
    hot_sqm = [Decimal(repr(10.0 + i / 100)) for i in range(hot)]
    north_versions = sum(1 for i in range(hot) if i % 3)
    south_versions = hot - north_versions
    cold_prices = [Decimal(repr(500.0 + i)) for i in range(cold)]
    north_price = (sum(hot_prices) * north_versions + sum(cold_prices)) / (hot * north_versions + cold)
    north_sqm = (sum(hot_sqm) * north_versions + Decimal(5) * cold) / (hot * north_versions + cold)
    want = {
        "North": (_round(north_price), _round(north_sqm)),
        "South": (_round(sum(hot_prices) / hot), _round(sum(hot_sqm) / hot)),
    }
    assert south_versions > 0
    got = {r["borough"]: (r["avg_sale_price_eur"], r["avg_price_per_sqm_eur"]) for r in marts.borough_valuations(facts, dims).collect()}
    assert got == want
    counts = {r["borough"]: (r["joined_rows"], r["distinct_facts"], r["distinct_properties"]) for r in marts.borough_sale_counts(facts, dims).collect()}
    assert counts == {"North": (hot * north_versions + cold, hot + cold, 1 + cold), "South": (hot * south_versions, hot, 1)}


def test_pairs_of_one_hot_id_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(marts, "BLOCK", 10, raising=False)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    docs = [document(property_id="", renovation_year=1900 + i, transaction_history=[sale(f"H-{i}", 1000.0 + i)]) for i in range(100)]
    docs.append(document(property_id="P-1", transaction_history=[sale("C-1")]))
    frame = docs_frame(spark, docs)
    with contextlib.ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_conf(spark, key, value))
        pairs = marts.fact_dim_join(curate.silver_facts(frame, CLOCK), curate.silver_dimension(frame, CLOCK))
        rows = pairs.select("transaction_id", "renovation_year", F.spark_partition_id().alias("task")).collect()
    want = {(f"H-{i}", 1900 + j) for i in range(100) for j in range(100)} | {("C-1", 2010)}
    assert len(rows) == len(want) and {(r["transaction_id"], r["renovation_year"]) for r in rows} == want
    assert max(Counter(r["task"] for r in rows).values()) < len(rows) / 2
