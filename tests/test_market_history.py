"""Schema drift, backfill, version spans, price index and estimates against brute force on small made-up documents."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from parcelworks.model import BRONZE, DOCUMENT_COLUMNS, FACTS
from parcelworks.operators import curate, drift, estimates, price_index, quality, versions
from parcelworks.plans import backfill, refresh, replay
from parcelworks.sources import json_docs
from parcelworks.sources.tables import Lakehouse
from parcelworks.streaming import latest
from parcelworks.streaming.runner import await_all
from tests.docs import bronze_frame, document, sale

CLOCK = "2025-07-15 12:00:00"
FILES = "file_path string, landed_at timestamp_ntz, content string"
NAN = float("nan")


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


# ------------------------------------------------------------ schema drift ---


def test_drift_names_unknown_and_wrongly_typed_fields(spark):
    docs = [
        {"property_id": 7, "size_sqm": "85,5", "extra": None, "address": {"street": "s", "floor": {"deep": 1}}},
        {"construction_year": 1999.0, "renovation_year": 3_000_000_000, "size_sqm": 85, "rooms": [1], "Property_id": "x"},
        {"features": {"balcony": "yes"}, "transaction_history": [{"sale_price_eur": "1"}, {"agent": 1, "sale_price_eur": 2.5}, None, 3]},
        {"property_id": None, "address": None, "transaction_history": {"sale_price_eur": 1}},
    ]
    texts = [json.dumps(docs[:2]), json.dumps(docs[2]), json.dumps(docs[3]) + '\n{"later": 1}', '[{"broken": 1}, ', "", "[]", json.dumps(docs[:1])]
    files = spark.createDataFrame([(f"f{i}", day(9 - i), t) for i, t in enumerate(texts)], FILES)
    got = {(r.field_path, r.problem): (r.documents, r.files, r.first_landed_at) for r in drift.schema_drift(files).collect()}
    wrong, unknown = "wrong_type", "unknown_field"
    assert got == {
        ("property_id", wrong): (2, 2, day(3)),
        ("size_sqm", wrong): (2, 2, day(3)),
        ("extra", unknown): (2, 2, day(3)),
        ("address.floor", unknown): (2, 2, day(3)),
        ("construction_year", wrong): (1, 1, day(9)),
        ("renovation_year", wrong): (1, 1, day(9)),
        ("rooms", wrong): (1, 1, day(9)),
        ("Property_id", unknown): (1, 1, day(9)),
        ("features.balcony", wrong): (1, 1, day(8)),
        ("transaction_history.sale_price_eur", wrong): (1, 1, day(8)),
        ("transaction_history.agent", unknown): (1, 1, day(8)),
        ("transaction_history", wrong): (2, 2, day(7)),
    }


# ---------------------------------------------------------------- backfill ---


def rewritten(spark):
    a, b, c = (document(property_id=p) for p in "ABC")
    rows = [("one", day(0), json.dumps([a, b])), ("one", day(5), json.dumps([b, c, c, {}])), ("cut", day(1), '[{"property_id": "D"'), ("cut", day(2), json.dumps([{"property_id": "D"}]))]
    return spark.createDataFrame([*rows, ("same", day(3), json.dumps([c]))], FILES)


def ingested(spark, files):
    lake = Lakehouse.create(spark)
    first = json_docs.decode_documents(json_docs.first_versions(files), keep=("file_path", "landed_at"))
    replay.land_rows(first.withColumnRenamed("file_path", "source_file"), lake.folder("landing"))
    refresh.ingest_rows(lake, lake.folder("landing"), 2)
    return lake


def ids(df):
    return sorted((r.source_file, r.property_id) for r in df.filter("property_id IS NOT NULL").collect())


def test_backfill_adds_what_a_rewrite_brought_and_only_once(spark):
    files = rewritten(spark)
    lake = ingested(spark, files)
    assert ids(backfill.backfill_rewritten(lake, files, lake.folder("landing"), 2)) == [("cut", "D"), ("one", "C")]
    assert backfill.backfill_rewritten(lake, files, lake.folder("landing"), 2).count() == 0
    bronze = spark.table(lake.table(BRONZE))
    assert ids(bronze) == [("cut", "D"), ("one", "A"), ("one", "B"), ("one", "C"), ("same", "C")]
    current = json_docs.decode_documents(json_docs.current_versions(files)).filter("property_id IS NOT NULL")
    assert current.subtract(bronze.select(*DOCUMENT_COLUMNS)).count() == 0


@pytest.mark.parametrize("landed", [False, True])
def test_backfill_goes_on_after_a_stop(spark, monkeypatch, landed):
    """A stop before the rows are landed, and one between landing and ingest."""
    files = rewritten(spark)
    lake = ingested(spark, files)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(*((refresh, "ingest_rows") if landed else (replay, "land_rows")), stop)
        with pytest.raises(RuntimeError, match="stopped"):
            backfill.backfill_rewritten(lake, files, lake.folder("landing"), 2)
    backfill.backfill_rewritten(lake, files, lake.folder("landing"), 2)
    assert ids(spark.table(lake.table(BRONZE))) == [("cut", "D"), ("one", "A"), ("one", "B"), ("one", "C"), ("same", "C")]


# ----------------------------------------------------------- version spans ---


def deliveries():
    """Versions that change, return, tie and repeat; an empty id shared by many rows; a missing id."""
    good, new = document(property_id="A", condition="good"), document(property_id="A", condition="new", transaction_history=[sale("T-1"), sale("T-2", 7.0)])
    rows = [(good, "f1", day(0)), (good, "f2", day(1)), (new, "f3", day(2)), (good, "f4", day(3)), (new, "f0", day(3)), (document(property_id=None), "f1", day(0))]
    rows += [(document(property_id="Z", size_sqm=z), f"z{i}", day(i)) for i, z in enumerate([NAN, NAN, 1.0])]
    rows += [(document(property_id="", condition=str(i % 3), transaction_history=[sale(f"E-{i}")]), "e", day(i)) for i in range(40)]
    return [(d, f, str(at)) for d, f, at in rows]


def valid_rows(bronze):
    flat = curate.flatten_properties(bronze, extra=("source_file", "landed_at"))
    return quality.valid_rows(flat, quality.property_rules(CLOCK))


def test_spans_begin_where_a_version_changes(spark):
    spans = versions.version_spans(valid_rows(bronze_frame(spark, deliveries())))
    found = sorted((r.valid_from, r.valid_to, r.condition) for r in spans.filter("property_id = 'A'").collect())
    assert found == [(day(0), day(2), "good"), (day(2), day(3), "new"), (day(3), None, "good")]
    assert [(r.valid_from, r.valid_to) for r in spans.filter("property_id = 'Z'").orderBy("valid_from").collect()] == [(day(0), day(2)), (day(2), None)]
    assert spans.filter("property_id = ''").count() == 40
    assert spans.filter("property_id IS NULL").count() == 0


def test_each_sale_meets_the_version_current_at_its_landing(spark):
    bronze = bronze_frame(spark, deliveries())
    got = versions.sales_with_version(valid_rows(bronze))
    assert got.count() == curate.silver_facts(bronze, CLOCK).count()
    met = {r.transaction_id: (r.first_landed_at, r.valid_from, r.condition) for r in got.filter("property_id IN ('A', '')").collect()}
    assert (met["T-1"], met["T-2"]) == ((day(0), day(0), "good"), (day(2), day(2), "new"))
    assert all(met[f"E-{i}"] == (day(i), day(i), str(i % 3)) for i in range(40))


def test_streamed_history_survives_a_stop_and_equals_batch(spark, monkeypatch):
    bronze = bronze_frame(spark, deliveries())
    lake = Lakehouse.create(spark)
    write, stops = DataFrameWriter.insertInto, [True, True]

    def stop_after_write(self, name, overwrite=None):
        write(self, name, overwrite)
        if stops and "latest" in name:
            stops.pop()
            raise RuntimeError("stopped")

    monkeypatch.setattr(DataFrameWriter, "insertInto", stop_after_write)

    def run(lk, landing):
        refresh.ingest_rows(lk, landing, 2)
        while True:
            try:
                return await_all([latest.start_latest(lk, CLOCK)])
            except Exception as error:
                if "stopped" not in str(error):
                    raise

    replay.replay(lake, bronze, [str(day(2))], run, extra_empty_runs=1)
    assert not stops
    want = versions.version_spans(valid_rows(bronze))
    assert latest.version_history(lake).exceptAll(want).count() == want.exceptAll(latest.version_history(lake)).count() == 0
    assert latest.latest_table(lake).count() == 3


def test_streams_take_zeros_of_either_sign_as_equal(spark):
    docs = [document(property_id="A", lot_size_sqm=z, transaction_history=[sale(rate=z)]) for z in (0.0, -0.0, NAN, NAN)]
    bronze = bronze_frame(spark, [(d, f"f{i}", str(day(i))) for i, d in enumerate(docs)])
    lake = Lakehouse.create(spark)

    def run(lk, landing):
        refresh.ingest_rows(lk, landing, 2)
        refresh.refresh_silver(lk, CLOCK, 2)

    replay.replay(lake, bronze, [str(day(1))], run)
    assert spark.table(lake.table(FACTS)).count() == curate.silver_facts(bronze, CLOCK).count() == 2


# ------------------------------------------------------- index and estimates ---


def market(spark, seed=1):
    """Sales whose prices follow a yearly level, the size of the property and a term of its own."""
    chosen, docs = random.Random(seed), []
    for i in range(150):
        size, own = chosen.uniform(40, 160), chosen.gauss(0, 0.2)
        dates = sorted(dt.date(chosen.randrange(1998, 2026), chosen.randrange(1, 13), 5) for _ in range(chosen.randrange(1, 6)))
        price = lambda d: size * 2000 * np.exp(0.04 * (d.year - 2003) + own + chosen.gauss(0, 0.03))
        sales = [sale(f"T-{i}-{n}", float(price(d)), str(d)) for n, d in enumerate(dates)]
        docs.append(document(property_id=f"P{i}", size_sqm=size, address={"street": "s", "postal_code": "1", "borough": None if i % 3 else "Mitte"}, transaction_history=sales))
    docs.append(document(property_id="", transaction_history=[sale("X-1", 1.0, "2003-01-01"), sale("X-2", 9e9, "2009-01-01")]))
    docs.append(document(property_id="N", size_sqm=NAN, rooms=None, market_trends=None, transaction_history=[sale("N-1", NAN, "2004-01-01"), sale("N-2", 5e5, "2024-01-01")]))
    return bronze_frame(spark, [(d, "f", str(day(0))) for d in docs])


def test_index_solves_least_squares_over_all_pairs(spark):
    bronze = market(spark)
    facts, dims = curate.silver_facts(bronze, CLOCK), curate.silver_dimension(bronze, CLOCK)
    got = {(r.borough, r.year): (r.price_index, r.sale_pairs) for r in price_index.repeat_sales_index(facts, dims).collect()}
    boroughs = {r.property_id: r.borough for r in dims.collect()}
    by_property = {}
    for r in facts.collect():
        if r.property_id and not np.isnan(r.sale_price_eur):
            by_property.setdefault(r.property_id, {}).setdefault(r.transaction_date, []).append(r.sale_price_eur)
    want = {}
    for borough in ("Mitte", None):
        pairs = []
        for p, days in by_property.items():
            known = sorted((d, np.mean(prices)) for d, prices in days.items())
            pairs += [(a.year, b.year, np.log(y / x)) for (a, x), (b, y) in zip(known, known[1:], strict=False) if boroughs[p] == borough and a.year < b.year]
        years = sorted({y for pair in pairs for y in pair[:2]} - {2003})
        x = np.array([[(b == y) - (a == y) for y in years] for a, b, _ in pairs], float)
        levels = dict(zip(years, np.linalg.lstsq(x, np.array([r for *_, r in pairs]))[0], strict=True)) | {2003: 0.0}
        want |= {(borough, y): (100 * np.exp(level), sum(y in pair[:2] for pair in pairs)) for y, level in levels.items()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k]) for k in want)
    tenfold = price_index.repeat_sales_index(facts.withColumn("sale_price_eur", F.col("sale_price_eur") * 10), dims)
    assert all(np.isclose(r.price_index, want[r.borough, r.year][0]) for r in tenfold.collect())


def test_years_without_a_chain_to_the_base_are_left_out():
    import pandas as pd

    pairs = pd.DataFrame({"from_year": [2001, 2010], "to_year": [2003, 2012], "pairs": [2, 1], "log_ratio": [0.2, 1.0]})
    assert price_index.fit_years(pairs).year.tolist() == [2001, 2003]
    assert price_index.fit_years(pairs[1:]).empty


def test_estimates_are_close_and_ignore_later_prices(spark):
    bronze = market(spark)
    facts, dims = curate.silver_facts(bronze, CLOCK), curate.silver_dimension(bronze, CLOCK)
    later = F.col("transaction_date") >= "2018-01-01"
    first = {r.transaction_id: r for r in estimates.sale_price_estimates(facts, dims, "2018-01-01").collect()}
    assert len(first) == facts.filter(later & ~F.isnan("sale_price_eur")).count()
    assert all(0 < r.estimated_price_eur < float("inf") for r in first.values())
    assert np.median([abs(r.estimated_price_eur / r.sale_price_eur - 1) for r in first.values()]) < 0.15
    changed = facts.withColumn("sale_price_eur", F.when(later, F.col("sale_price_eur") * 3).otherwise(F.col("sale_price_eur")))
    again = estimates.sale_price_estimates(changed, dims, "2018-01-01").collect()
    assert all(np.isclose(r.estimated_price_eur, first[r.transaction_id].estimated_price_eur, rtol=1e-9) for r in again)
    assert {r.estimated_price_eur for r in estimates.sale_price_estimates(facts, dims, "1900-01-01").collect()} == {1.0}
