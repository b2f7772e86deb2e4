"""Validation outcomes agree with a plain statement of the rules on random documents."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworks.operators import curate, quality
from tests.docs import docs_frame, document, sale

CLOCK = "2025-07-15 12:00:00"
REASONS = [
    "Missing construction year",
    "Construction year too old",
    "Construction year in the future",
    "Invalid or missing sale price",
    "Invalid or missing price per sqm",
    "Missing property ID",
    "Invalid size",
]

numbers = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.0, 0.01, 85.5, 1e7]))
years = st.one_of(st.none(), st.sampled_from([1900, 1959, 1960, 1999, 2025, 2026, 2100]))
ids = st.one_of(st.none(), st.sampled_from(["", "P-1", " P-2 "]))


def _le_zero(x):
    """SQL ``x <= 0`` with NaN above every number: None when x is null."""
    if x is None:
        return None
    return (not math.isnan(x)) and x <= 0


def _expected(doc, s):
    year = doc["construction_year"]
    rules = [
        year is None,
        None if year is None else year < 1960,
        None if year is None else year > 2025,
        s["sale_price_eur"] is None or _le_zero(s["sale_price_eur"]),
        s["price_per_sqm_eur"] is None or _le_zero(s["price_per_sqm_eur"]),
        doc["property_id"] is None,
        _le_zero(doc["size_sqm"]),
    ]
    for holds, reason in zip(rules, REASONS):
        if holds is True:
            return reason
    return "undecided" if any(r is None for r in rules) else "valid"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(ids, years, numbers, numbers, numbers), min_size=1, max_size=15))
def test_outcomes_follow_the_rules(spark, rows):
    docs = [
        document(
            property_id=pid,
            construction_year=year,
            size_sqm=size,
            transaction_history=[sale(f"T-{i}", price=price, per_sqm=per_sqm)],
        )
        for i, (pid, year, size, price, per_sqm) in enumerate(rows)
    ]
    flat = curate.flatten_properties(docs_frame(spark, docs))
    got = {
        r["transaction_id"]: r["outcome"]
        for r in flat.select("transaction_id", quality.outcome(quality.property_rules(CLOCK)).alias("outcome")).collect()
    }
    want = {d["transaction_history"][0]["transaction_id"]: _expected(d, d["transaction_history"][0]) for d in docs}
    assert got == want
