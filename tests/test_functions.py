"""Rounding, date parsing and the seeded uplift."""

from __future__ import annotations

import hashlib
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.functions.dates import month_start, parse_sale_date
from parcelworks.functions.rounding import MeanParts, exact_mean, round2
from parcelworks.functions.uplift import seeded_unit


def test_round2_uses_decimal_text(spark):
    values = [47.935, -0.125, 1.005, 2.675, 0.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round2(F.col("v"))).collect()]
    assert got[:5] == [47.94, -0.13, 1.01, 2.68, 0.0]
    assert got[5] != got[5]
    assert got[6] is None


def _decimal_mean(values):
    vals = [Decimal(repr(v)) for v in values if v is not None]
    if not vals:
        return None
    with localcontext(prec=80):
        mean = sum(vals) / Decimal(len(vals))
        return float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


cents = st.integers(min_value=-10**9, max_value=10**9).map(lambda c: c / 100)


fine = st.floats(min_value=-1.0, max_value=1.0).filter(lambda v: v == 0 or abs(v) > 1e-3)
large = st.floats(min_value=-1e15, max_value=1e15).filter(lambda v: v == 0 or abs(v) > 1e-3)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(cents, fine, large, st.none()), min_size=1, max_size=12))
def test_exact_mean_matches_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], "g int, v double")
    got = df.groupBy("g").agg(exact_mean(F.col("v")).alias("m")).collect()[0]["m"]
    assert got == _decimal_mean(values)


def test_exact_mean_ties_and_special_values(spark):
    rows = [("tie", 0.005), ("tie", 0.005), ("tie", 0.0), ("tie", 0.0),  # mean 0.0025 -> 0.0
            ("up", 1.0), ("up", 1.01),  # mean 1.005 exactly -> 1.01
            ("neg", -1.0), ("neg", -1.01),  # -1.005 -> -1.01
            ("nan", 1.0), ("nan", float("nan")),
            ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean(F.col("v")).alias("m")).collect()}
    assert got["tie"] == 0.0
    assert got["up"] == 1.01
    assert got["neg"] == -1.01
    assert got["nan"] != got["nan"]
    assert got["nulls"] is None


def test_means_keep_every_decimal_and_large_weights(spark):
    parts = MeanParts("v")
    # Group, value, how often it counts, and the rounded mean.
    rows = [("below a tie", 0.0049999999999, 1, 0.0), ("tie", 0.005, 1, 0.01), ("last digit", 0.0049999999999999996, 1, 0.0),
            ("negative tie", -0.005, 1, -0.01), ("heavy", 1234567.005, 3 * 10**12, 1234567.01), ("heavy, below", 0.0049999999999, 10**15, 0.0)]
    df = spark.createDataFrame(rows, "g string, v double, w long, want double")
    sums = df.groupBy("g", "w", "want").agg(*parts.partial(F.col("v"))).select("g", "want", *parts.weighted(F.col("w")))
    got = sums.groupBy("g", "want").agg(*parts.merge()).select("g", "want", parts.finish().alias("m")).collect()
    assert {r["g"]: r["m"] for r in got} == {r["g"]: r["want"] for r in got}


def test_mean_parts_sum_the_decimal_text_of_every_value(spark):
    texts = ["0.0", "-0.0", "0.1", "-0.1", "2.5", "3.5", "-2.5", "1234.5678", "1234.56785", "0.00005", "0.30000000000000004",
             "99999999999.9999", "100000000000.0001", "99999999999.99998", "-99999999999.5", "4503599627370495.5", "1e15", "1e27"]
    parts = MeanParts("v")
    df = spark.createDataFrame([(t, float(t)) for t in texts], "t string, v double")
    got = df.groupBy("t").agg(*parts.partial(F.col("v"))).collect()
    assert {r["t"]: r["v_whole"] + r["v_fraction"] if r["v_fraction"] is not None else r["v_whole"] for r in got} == {
        t: Decimal(repr(float(t))) for t in texts
    }


def test_mean_parts_merge_like_one_pass(spark):
    parts = MeanParts("v")
    rows = [(i % 3, i % 5, 100.0 + i * 0.37) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, k int, v double")
    two_stage = df.groupBy("g", "k").agg(*parts.partial(F.col("v"))).groupBy("g").agg(*parts.merge())
    got = {r["g"]: r["m"] for r in two_stage.select("g", parts.finish().alias("m")).collect()}
    want = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean(F.col("v")).alias("m")).collect()}
    assert got == want


DATE_CASES = {
    "2020-03-28": "2020-03-28",
    " 2021-03-04": "2021-03-04",
    "2021-3-4": "2021-03-04",
    "2021-03-04T10:15:00": "2021-03-04",
    "2021-03-04 10:15": "2021-03-04",
    "2021": "2021-01-01",
    "2021-04": "2021-04-01",
    "2021-02-30": None,
    "28/03/2020": None,
    "n/a": None,
    "": None,
    "2021/04/05": None,
    "12021-01-01": None,
    None: None,
}


@pytest.mark.parametrize("text", list(DATE_CASES))
def test_parse_sale_date(spark, text):
    df = spark.createDataFrame([(text,)], T.StructType([T.StructField("t", T.StringType())]))
    got = df.select(parse_sale_date(F.col("t")).cast("string")).collect()[0][0]
    assert got == DATE_CASES[text]


def test_month_start(spark):
    df = spark.createDataFrame([("2025-03-31 23:59:59",)], "t string")
    got = df.select(month_start(F.col("t").cast("timestamp_ntz")).cast("string")).collect()[0][0]
    assert got == "2025-03-01 00:00:00"


def test_seeded_unit_is_md5_prefix(spark):
    df = spark.createDataFrame([("Aldervik",), (None,)], "b string")
    got = [r[0] for r in df.select(seeded_unit(42, F.col("b"))).collect()]
    for key, u in zip(["Aldervik", ""], got):
        want = int(hashlib.md5(f"42|{key}".encode()).hexdigest()[:8], 16) / 2**32
        assert u == want
        assert 0 <= u < 1
