"""Flattening, deduplication and the borough summaries, checked against brute force."""

from __future__ import annotations

import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Row

from parcelworks.model import FACT_COLUMNS, FLAT_COLUMNS, PROPERTY_COLUMNS
from parcelworks.operators import curate, marts
from tests.docs import docs_frame, document, sale

CLOCK = "2025-07-15 12:00:00"


def test_flatten_golden_document(spark):
    flat = curate.flatten_properties(docs_frame(spark, [document()]))
    assert flat.columns == FLAT_COLUMNS
    row = flat.collect()[0]
    assert row["property_id"] == "BER-TEM-1"
    assert row["borough"] == "Tempelhof"
    assert row["size_sqm"] == 111.5
    assert str(row["transaction_date"]) == "2020-03-28"
    assert row["price_per_sqm_eur"] == 5286.0
    assert row["demand_index"] == 80


def test_null_structs_give_null_leaves(spark):
    doc = document(address=None, rooms=None, transaction_history=[dict(sale(), market_conditions=None)])
    row = curate.flatten_properties(docs_frame(spark, [doc])).collect()[0]
    assert row["street"] is None and row["borough"] is None and row["bedrooms"] is None
    assert row["interest_rate_percent"] is None and row["demand_index"] is None


def test_facts_rename_stated_price(spark):
    docs = docs_frame(spark, [document()])
    facts = curate.silver_facts(docs, CLOCK)
    assert facts.columns == FACT_COLUMNS
    assert facts.collect()[0]["transaction_price_per_sqm_eur"] == 5286.0


def test_golden_summaries(spark):
    docs = docs_frame(spark, [document()])
    facts, dims = curate.silver_facts(docs, CLOCK), curate.silver_dimension(docs, CLOCK)
    assert marts.borough_valuations(facts, dims).collect() == [Row(borough="Tempelhof", avg_sale_price_eur=589389.0, avg_price_per_sqm_eur=5286.0)]
    assert marts.neighborhood_trends(dims).collect() == [
        Row(
            borough="Tempelhof",
            avg_median_income_eur=48184.0,
            avg_population_density_per_sqm=3860.0,
            avg_crime_rate_per_1000=5.0,
            max_avg_price_per_sqm_2025_eur=6100.0,
        )
    ]


def test_a_property_counts_once_however_many_sales_are_valid(spark):
    unpriced, nan = sale(price=None), sale(price=float("nan"))
    docs = docs_frame(spark, [
        document(property_id="several", transaction_history=[unpriced, *(sale(str(i)) for i in range(3))]),
        document(property_id="nan price", transaction_history=[nan]),
        document(property_id="no valid sale", transaction_history=[unpriced, sale(per_sqm=0.0)]),
        document(property_id="undecided", size_sqm=None),
        document(property_id="too old", construction_year=1959),
        document(property_id="no sale", transaction_history=[]),
        document(property_id="no history", transaction_history=None),
    ])
    sold = curate.sold_properties(docs, CLOCK)
    assert sold.columns == PROPERTY_COLUMNS
    assert sorted(r["property_id"] for r in sold.collect()) == ["nan price", "several"]
    valid, _ = curate.split(curate.flatten_properties(docs), CLOCK)
    assert curate.property_dimension(valid).distinct().exceptAll(sold).count() == 0


def test_redelivery_unchanged_changes_nothing(spark):
    one = docs_frame(spark, [document()])
    two = docs_frame(spark, [document(), document()])
    assert curate.silver_facts(two, CLOCK).collect() == curate.silver_facts(one, CLOCK).collect()
    assert curate.silver_dimension(two, CLOCK).count() == 1


def test_changed_redelivery_counts_sales_per_version(spark):
    sales = [sale("T-1", 100.0, per_sqm=10.0), sale("T-2", 300.0, per_sqm=30.0)]
    docs = docs_frame(
        spark,
        [
            document(transaction_history=sales),
            document(transaction_history=sales, condition="renovated"),
            document(property_id="P-2", transaction_history=[sale("T-9", 1000.0, per_sqm=100.0)]),
        ],
    )
    facts, dims = curate.silver_facts(docs, CLOCK), curate.silver_dimension(docs, CLOCK)
    assert dims.count() == 3
    assert marts.fact_dim_join(facts, dims).count() == 5
    got = marts.borough_valuations(facts, dims).collect()[0]
    # (100 + 300) twice and 1000 once over 5 pairs
    assert got["avg_sale_price_eur"] == 360.0
    counts = marts.borough_sale_counts(facts, dims).collect()[0]
    assert (counts["joined_rows"], counts["distinct_facts"], counts["distinct_properties"]) == (5, 3, 2)


def _brute_force_valuations(facts, dims):
    out = {}
    for f, d in itertools.product(facts, dims):
        if f["property_id"] is not None and f["property_id"] == d["property_id"]:
            out.setdefault(d["borough"], []).append(f)

    def mean(values):
        vals = [Decimal(repr(v)) for v in values if v is not None]
        if not vals:
            return None
        return float((sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    return {
        b: (mean([f["sale_price_eur"] for f in fs]), mean([f["transaction_price_per_sqm_eur"] for f in fs]))
        for b, fs in out.items()
    }


def test_valuations_equal_mean_over_all_pairs(spark):
    rng = random.Random(7)
    ids = ["A", "B", "", " A", "a"]
    boroughs = ["North", "North ", None, "South"]
    docs = []
    for i in range(60):
        hist = [
            sale(f"T-{rng.randint(1, 30)}", round(rng.uniform(1, 5000), 2), per_sqm=round(rng.uniform(1, 90), 2))
            for _ in range(rng.randint(0, 3))
        ]
        addr = {"street": "S", "postal_code": "1", "borough": rng.choice(boroughs)}
        docs.append(document(property_id=rng.choice(ids), address=addr, transaction_history=hist, condition=rng.choice(["good", "new"])))
    frame = docs_frame(spark, docs)
    facts, dims = curate.silver_facts(frame, CLOCK), curate.silver_dimension(frame, CLOCK)
    want = _brute_force_valuations([r.asDict() for r in facts.collect()], [r.asDict() for r in dims.collect()])
    got = {r["borough"]: (r["avg_sale_price_eur"], r["avg_price_per_sqm_eur"]) for r in marts.borough_valuations(facts, dims).collect()}
    assert got == want
    assert marts.fact_dim_join(facts, dims).count() == sum(
        1 for f in facts.collect() for d in dims.collect() if f["property_id"] == d["property_id"]
    )
    assert set(PROPERTY_COLUMNS) <= set(marts.fact_dim_join(facts, dims).columns)
