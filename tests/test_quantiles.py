"""Price quantiles equal those read from sorted lists of all pairs."""

from __future__ import annotations

import math
import random

from parcelworks.operators import curate, quantiles
from tests.docs import bronze_frame, document, sale

NAN, INF = float("nan"), float("inf")


def borough_sales(spark):
    chosen, docs = random.Random(3), []
    # Most sales lie in one borough; many share a price or differ by one cent.
    prices = {"Mitte": [chosen.choice([250_000.0, 250_000.01, 1e-3, 9e9, chosen.lognormvariate(12, 1)]) for _ in range(400)], None: [5.0], "Odd": [NAN, 3.0, INF, 3.0], "Unknown": [None]}
    for borough, known in prices.items():
        for i, price in enumerate(known):
            address = {"street": "s", "postal_code": "1", "borough": borough}
            sales = [dict(sale(f"T-{i}", price), price_per_sqm_eur=None if i % 3 == 1 else float(i % 7))]
            docs.append(document(property_id=f"{borough}-{i}", address=address, transaction_history=sales))
            if i % 5 == 0:
                docs.append(document(property_id=f"{borough}-{i}", address=address, condition="renewed", transaction_history=sales))
    return bronze_frame(spark, [(d, "f", "2025-01-01 00:00:00") for d in docs])


def test_quantiles_equal_sorted_lists(spark):
    bronze = borough_sales(spark)
    flat = curate.flatten_properties(bronze)
    pairs = {}
    for r in flat.select("property_id", "borough", "condition", "sale_price_eur", "price_per_sqm_eur").collect():
        pairs.setdefault(r.borough, []).append((r.sale_price_eur, r.price_per_sqm_eur))
    facts, dims = curate.transaction_facts(flat), curate.property_dimension(flat).dropDuplicates()
    got = {r.borough: r[1:] for r in quantiles.borough_price_quantiles(facts.dropDuplicates(), dims).collect()}
    assert got.keys() == pairs.keys()
    for borough, rows in pairs.items():
        want = []
        for column in zip(*rows, strict=True):
            values = sorted((v for v in column if v is not None), key=lambda v: (math.isnan(v), v))
            want += [values[-(-p * len(values) // 100) - 1] if values else None for p in quantiles.PERCENTILES]
        assert repr(list(got[borough])) == repr(want)


def test_no_pairs_give_no_rows(spark):
    flat = curate.flatten_properties(bronze_frame(spark, []))
    assert quantiles.borough_price_quantiles(curate.transaction_facts(flat), curate.property_dimension(flat)).collect() == []
