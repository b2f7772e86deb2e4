"""Validation outcomes of single changed documents, and the three-way split law."""

from __future__ import annotations

import pytest

from parcelworks.operators import curate, quality
from tests.docs import docs_frame, document, sale

CLOCK = "2025-07-15 12:00:00"
R1, R2, R3 = "Missing construction year", "Construction year too old", "Construction year in the future"
R4, R5, R6, R7 = "Invalid or missing sale price", "Invalid or missing price per sqm", "Missing property ID", "Invalid size"
NAN = float("nan")

CASES = [
    ("year 1960", dict(construction_year=1960), "valid"),
    ("year of the clock", dict(construction_year=2025), "valid"),
    ("year null", dict(construction_year=None), R1),
    ("year 1959", dict(construction_year=1959), R2),
    ("year after the clock", dict(construction_year=2026), R3),
    ("price null", dict(transaction_history=[sale(price=None)]), R4),
    ("price zero", dict(transaction_history=[sale(price=0.0)]), R4),
    ("price negative", dict(transaction_history=[sale(price=-5.0)]), R4),
    ("per sqm null", dict(transaction_history=[sale(per_sqm=None)]), R5),
    ("per sqm zero", dict(transaction_history=[sale(per_sqm=0.0)]), R5),
    ("per sqm -1", dict(transaction_history=[sale(per_sqm=-1.0)]), R5),
    ("id null", dict(property_id=None), R6),
    ("id empty", dict(property_id=""), "valid"),
    ("id padded", dict(property_id=" BER-TEM-1 "), "valid"),
    ("size zero", dict(size_sqm=0.0), R7),
    ("size negative", dict(size_sqm=-1.0), R7),
    ("first rule wins", dict(construction_year=1900, size_sqm=-1.0), R2),
    ("size null", dict(size_sqm=None), "undecided"),
    ("size null and price zero", dict(size_sqm=None, transaction_history=[sale(price=0.0)]), R4),
    ("bad date", dict(transaction_history=[sale(date="2021-02-30")]), "valid"),
    ("date n/a", dict(transaction_history=[sale(date="n/a")]), "valid"),
    ("address null", dict(address=None), "valid"),
    ("price NaN", dict(transaction_history=[sale(price=NAN)]), "valid"),
    ("size NaN", dict(size_sqm=NAN), "valid"),
    ("transaction id null", dict(transaction_history=[sale(transaction_id=None)]), "valid"),
]


@pytest.mark.parametrize("label,change,expected", CASES, ids=[c[0] for c in CASES])
def test_single_change_outcome(spark, label, change, expected):
    flat = curate.flatten_properties(docs_frame(spark, [document(**change)]))
    got = [r["outcome"] for r in flat.select(quality.outcome(quality.property_rules(CLOCK)).alias("outcome")).collect()]
    assert got == [expected]


def test_split_covers_every_flat_row_once(spark):
    docs = [document(**change) for _, change, _ in CASES]
    flat = curate.flatten_properties(docs_frame(spark, docs))
    rules = quality.property_rules(CLOCK)
    valid = quality.valid_rows(flat, rules).count()
    rejected = quality.quarantine_rows(flat, rules).count()
    undecided = quality.undecided_rows(flat, rules).count()
    assert valid + rejected + undecided == flat.count() == len(CASES)
    assert undecided == 1


def test_no_or_empty_history_gives_no_flat_row(spark):
    docs = [document(transaction_history=[]), document(transaction_history=None)]
    assert curate.flatten_properties(docs_frame(spark, docs)).count() == 0


def test_good_and_bad_sale_reach_all_three_tables(spark):
    docs = docs_frame(spark, [document(transaction_history=[sale(), sale(transaction_id="T-2", price=0.0)])])
    assert curate.silver_facts(docs, CLOCK).count() == 1
    assert curate.silver_dimension(docs, CLOCK).count() == 1
    assert curate.silver_quarantine(docs, CLOCK).count() == 1


def test_quarantine_records_carry_flag_and_reason(spark):
    docs = docs_frame(spark, [document(construction_year=1900, size_sqm=-1.0)])
    row = curate.silver_quarantine(docs, CLOCK).collect()[0]
    assert row["is_quarantined"] is True
    assert row["quarantine_reason"] == R2
