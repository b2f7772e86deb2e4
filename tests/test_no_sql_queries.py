"""Queries without reference SQL, checked by brute force or by round trips."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from parcelworks.jobs import batch, streams
from parcelworks.model import LANDED_AT, PROPERTY_COLUMNS, SOURCE_FILE
from parcelworks.operators import curate, marts
from parcelworks.sources import json_docs
from parcelworks.sources.tables import materialize
from tests.compare import norm, round_half_up
from tests.conftest import data_dir

CLOCK = "2025-07-15 12:00:00"
OTHERS = [c for c in PROPERTY_COLUMNS if c != "property_id"]


def _latest_by_hand(spark, folder):
    """Per property id: the set of versions landed last (landing time, then file), and the version count."""
    flat = curate.flatten_properties(batch.property_docs(spark, folder), extra=(SOURCE_FILE, LANDED_AT))
    valid, _ = curate.split(flat, CLOCK)
    rows = valid.select(*PROPERTY_COLUMNS, SOURCE_FILE, LANDED_AT).collect()
    best, versions = {}, {}
    for r in rows:
        pid = r["property_id"]
        if pid is None:
            continue
        version = tuple(norm(r[c]) for c in OTHERS)
        versions.setdefault(pid, set()).add(version)
        key = (r[LANDED_AT], r[SOURCE_FILE])
        if pid not in best or key > best[pid][0]:
            best[pid] = (key, {version})
        elif key == best[pid][0]:
            best[pid][1].add(version)
    return best, versions


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_latest_property_dimension_by_brute_force(spark, name):
    folder = data_dir(name)
    best, versions = _latest_by_hand(spark, folder)
    got = streams.latest_property_dimension(spark, folder).collect()
    assert len(got) == len(best)
    for r in got:
        key, candidates = best[r["property_id"]]
        assert tuple(norm(r[c]) for c in OTHERS) in candidates
        assert r[LANDED_AT] == key[0]
        assert r["versions"] == len(versions[r["property_id"]])


def _mean(vals):
    vals = [Decimal(repr(v)) for v in vals if v is not None]
    return float((sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) if vals else None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_valuations_against_latest_version_by_brute_force(spark, name):
    folder = data_dir(name)
    facts = batch.silver_facts(spark, folder)
    # Distinct versions that tie on landing time and file may resolve either way,
    # so one materialised choice feeds both the summary and the brute force.
    latest = materialize(batch.latest_dimension_batch(spark, folder))
    borough_of = {r["property_id"]: r["borough"] for r in latest.collect()}
    groups = {}
    for f in facts.collect():
        if f["property_id"] in borough_of:
            groups.setdefault(borough_of[f["property_id"]], []).append(f)
    want = {
        b: (_mean([f["sale_price_eur"] for f in fs]), _mean([f["transaction_price_per_sqm_eur"] for f in fs]))
        for b, fs in groups.items()
    }
    summary = marts.borough_valuations(facts, latest)
    got = {r["borough"]: (r["avg_sale_price_eur"], r["avg_price_per_sqm_eur"]) for r in summary.collect()}
    assert {b: tuple(norm(v) for v in vs) for b, vs in got.items()} == {b: tuple(norm(v) for v in vs) for b, vs in want.items()}


def test_valuations_latest_job_without_ties(spark):
    folder = data_dir("sf0.001")
    latest = materialize(batch.latest_dimension_batch(spark, folder))
    expected = marts.borough_valuations(batch.silver_facts(spark, folder), latest)
    got = batch.borough_valuations_latest(spark, folder)
    assert Counter(tuple(norm(v) for v in r) for r in got.collect()) == Counter(tuple(norm(v) for v in r) for r in expected.collect())


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_json_schema_read_equals_file_reader(spark, name):
    folder = data_dir(name)
    current = json_docs.current_versions(batch.json_files(spark, folder)).collect()
    root = tempfile.mkdtemp(prefix="current-files-")
    for r in current:  # the current file versions, written as files for Spark's file reader
        path = os.path.join(root, r["file_path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r["content"])
    from_files = json_docs.read_json_documents(spark, root)
    from_texts = batch.json_schema_read(spark, folder)
    assert Counter(tuple(norm(v) for v in r) for r in from_texts.collect()) == Counter(
        tuple(norm(v) for v in r) for r in from_files.collect()
    )


def test_silver_and_gold_ignore_redelivery_and_partitioning(spark):
    docs = batch.property_docs(spark, data_dir("sf0.001")).select(*batch.DOCUMENT_COLUMNS)
    again = docs.unionByName(docs).repartition(7)

    def bag(df):
        return Counter(tuple(norm(v) for v in r) for r in df.collect())

    for build in (curate.silver_facts, curate.silver_dimension, curate.silver_quarantine):
        assert bag(build(again, CLOCK)) == bag(build(docs, CLOCK))
    gold_once = marts.borough_valuations(curate.silver_facts(docs, CLOCK), curate.silver_dimension(docs, CLOCK))
    gold_again = marts.borough_valuations(curate.silver_facts(again, CLOCK), curate.silver_dimension(again, CLOCK))
    assert bag(gold_once) == bag(gold_again)


def test_distinct_rows_is_idempotent_subset(spark):
    docs = batch.property_docs(spark, data_dir("odd")).select(*batch.DOCUMENT_COLUMNS)
    once = curate.distinct_rows(docs)
    twice = curate.distinct_rows(once)
    assert once.count() == twice.count()
    assert once.exceptAll(docs).count() == 0


def test_valuation_update_task_appends_what_it_returns(spark):
    folder = data_dir("sf0.001")
    appended = streams.valuation_update_task(spark, folder)
    rows = appended.collect()
    assert len(rows) == batch.borough_valuations(spark, folder).count()
    for r in rows:
        if r["avg_sale_price_eur"] is not None and r["avg_sale_price_eur"] == r["avg_sale_price_eur"]:
            avg = r["avg_sale_price_eur"]
            assert round_half_up(avg) <= r["adjusted_sale_price_eur"] <= round_half_up(avg * 1.05)
    assert appended.filter(F.col("update_timestamp") != F.lit(CLOCK).cast("timestamp_ntz")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_corrupt_file_report_agrees_with_the_decoder(spark, name):
    files = batch.json_files(spark, data_dir(name))
    report = {(r["file_path"], r["landed_at"]): (r["problem"], r["rows_read"]) for r in batch.corrupt_file_report(spark, data_dir(name)).collect()}
    decoded = json_docs.decode_documents(files, keep=("file_path", "landed_at"))
    per_version = decoded.groupBy("file_path", "landed_at").agg(
        F.count(F.lit(1)).alias("rows")
    )
    rows = {(r["file_path"], r["landed_at"]): (r["rows"],) for r in per_version.collect()}
    for key, (problem, rows_read) in report.items():
        assert rows.get(key, (0,))[0] == rows_read
    for r in files.select("file_path", "landed_at").distinct().collect():
        key = (r["file_path"], r["landed_at"])
        if rows.get(key, (0,))[0] == 0:
            assert report[key][0] == "empty", key


def test_random_valuation_update_bounds_on_odd_rows(spark):
    rows = batch.valuation_update(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        avg, adjusted = r["avg_sale_price_eur"], r["adjusted_sale_price_eur"]
        if avg is None:
            assert adjusted is None
        elif math.isnan(avg):
            assert math.isnan(adjusted)
        else:
            assert round_half_up(avg) <= adjusted <= round_half_up(avg * 1.05)
        assert str(r["update_timestamp"]) == CLOCK


def test_latest_versions_are_reproducible_and_agree_with_the_stream(spark):
    folder = data_dir("odd")
    once = batch.latest_dimension_batch(spark, folder)
    again = batch.latest_dimension_batch(spark, folder)
    bag = lambda df: Counter(tuple(norm(v) for v in r) for r in df.collect())
    assert bag(once) == bag(again)
    streamed = streams.latest_property_dimension(spark, folder)
    assert bag(streamed) == bag(once.select(*streamed.columns))
