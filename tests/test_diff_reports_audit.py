"""Table reconciliation, daily reports and data-quality audits."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from parcelworks.operators import audit, curate, marts, reports
from parcelworks.plans import daily
from parcelworks.sources.tables import Lakehouse, refresh_table
from parcelworks.model import TRENDS, VALUATIONS
from tests.compare import round_half_up
from tests.docs import bronze_frame, docs_frame, document, sale

CLOCK = "2025-07-15 12:00:00"


def test_insights_stamp_month_of_clock(spark):
    trends = spark.createDataFrame(
        [("N", 100.004, 10.0), ("N", 200.0, 11.0), (None, 5.0, None)],
        "borough string, avg_median_income_eur double, avg_population_density_per_sqm double",
    )
    got = {r["borough"]: r for r in reports.neighborhood_insights(trends, "2025-03-31 23:59:59").collect()}
    assert str(got["N"]["report_month"]) == "2025-03-01 00:00:00"
    assert got["N"]["max_median_income_eur"] == 200.0
    assert got["N"]["avg_population_density_per_sqm"] == 10.5
    assert got[None]["avg_population_density_per_sqm"] is None


def test_random_uplift_within_bounds(spark):
    vals = spark.createDataFrame(
        [("A", 100.0, 1.0), ("B", 250000.33, 2.0), ("C", None, 3.0)],
        "borough string, avg_sale_price_eur double, avg_price_per_sqm_eur double",
    )
    for r in reports.valuation_update(vals, CLOCK).collect():
        if r["avg_sale_price_eur"] is None:
            assert r["adjusted_sale_price_eur"] is None
        else:
            avg = r["avg_sale_price_eur"]
            assert round_half_up(avg) <= r["adjusted_sale_price_eur"] <= round_half_up(avg * 1.05)
        assert str(r["update_timestamp"]) == CLOCK


def test_seeded_uplift_is_reproducible(spark):
    vals = spark.createDataFrame([("A", 100.0, 1.0), ("B", 200.0, 2.0)], "borough string, avg_sale_price_eur double, avg_price_per_sqm_eur double")
    one = reports.valuation_update(vals, CLOCK, seed=42).collect()
    two = reports.valuation_update(vals.repartition(3), CLOCK, seed=42).collect()
    assert sorted(one) == sorted(two)


def _gold(spark):
    docs = docs_frame(spark, [document(), document(property_id="P-2", address={"street": "s", "postal_code": "1", "borough": "Mitte"})])
    lake = Lakehouse.create(spark)
    facts, dims = curate.silver_facts(docs, CLOCK), curate.silver_dimension(docs, CLOCK)
    refresh_table(marts.borough_valuations(facts, dims), lake.table(VALUATIONS), VALUATIONS)
    refresh_table(marts.neighborhood_trends(dims), lake.table(TRENDS), TRENDS)
    return lake


def test_daily_tasks_append_and_fail_on_empty_names(spark):
    lake = _gold(spark)
    with pytest.raises(ValueError):
        daily.insight_report_task(spark, lake.catalog, "", lake.jobs_schema, CLOCK)
    first = daily.daily_reports(spark, lake.catalog, lake.schema, lake.jobs_schema, CLOCK)
    assert {r["table_name"]: r["rows"] for r in first.collect()} == {"neighborhood_insight_reports": 2, "updated_valuations": 2}
    daily.daily_reports(spark, lake.catalog, lake.schema, lake.jobs_schema, CLOCK)
    assert spark.table(f"{lake.catalog}.{lake.jobs_schema}.neighborhood_insight_reports").count() == 4
    assert spark.table(f"{lake.catalog}.{lake.jobs_schema}.updated_valuations").count() == 4


def test_run_log_replay_appends_per_successful_run(spark):
    lake = _gold(spark)
    runs = spark.createDataFrame(
        [(1, "insight_report", "2025-01-01 05:00:00", "succeeded"), (2, "insight_report", "2025-01-01 15:00:00", "succeeded"),
         (3, "insight_report", "2025-02-01 05:00:00", "failed"), (4, "valuation_update", "2025-02-01 05:10:00", "succeeded")],
        "run_id long, task string, started_at string, status string",
    ).withColumn("started_at", F.col("started_at").cast("timestamp_ntz"))
    history = lake.table("neighborhood_insight_reports", jobs=True)
    daily.replay_insight_reports(spark, lake.table(TRENDS), runs, history)
    rows = spark.table(history).collect()
    assert len(rows) == 4
    assert {str(r["report_month"]) for r in rows} == {"2025-01-01 00:00:00"}
    vhistory = lake.table("updated_valuations", jobs=True)
    daily.replay_valuation_updates(spark, lake.table(VALUATIONS), runs, vhistory)
    seeded = reports.valuation_update(spark.table(lake.table(VALUATIONS)), "2025-02-01 05:10:00", seed=4).collect()
    assert sorted(spark.table(vhistory).collect()) == sorted(seeded)


def test_unsold_and_versions(spark):
    docs = docs_frame(
        spark,
        [
            document(property_id="U", transaction_history=[]),
            document(property_id="U", transaction_history=None),
            document(property_id="S", transaction_history=None),
            document(property_id="S"),
            document(property_id=None, transaction_history=[]),
        ],
    )
    got = {r["property_id"]: (r["deliveries"], r["null_history"], r["ever_sold"]) for r in audit.unsold_properties(docs).collect()}
    assert got == {"U": (2, 1, False), "S": (1, 1, True), None: (1, 0, False)}


def test_dimension_versions_names_differing_columns(spark):
    docs = docs_frame(
        spark,
        [document(), document(condition="new", lot_size_sqm=12.0), document(property_id="Z")],
    )
    dims = curate.silver_dimension(docs, CLOCK)
    got = audit.dimension_versions(dims).collect()
    assert len(got) == 1
    assert got[0]["versions"] == 2
    assert got[0]["differing_columns"] == ["condition", "lot_size_sqm"]


def test_redeliveries_and_file_audit(spark):
    d = document()
    changed = document(condition="new")
    bronze = bronze_frame(
        spark,
        [(d, "f1", "2025-01-01 00:00:00"), (d, "f1", "2025-01-01 00:00:00"), (d, "f2", "2025-02-01 00:00:00"),
         (changed, "f3", "2025-03-01 00:00:00"), (document(property_id=None), "f3", "2025-03-01 00:00:00")],
    )
    red = audit.redelivered_documents(bronze).collect()
    assert [(r["copies"], r["files"], str(r["first_landed_at"]), str(r["last_landed_at"])) for r in red] == [
        (3, 2, "2025-01-01 00:00:00", "2025-02-01 00:00:00")
    ]
    changed_rows = audit.changed_redeliveries(bronze).collect()
    assert [(r["property_id"], r["versions"]) for r in changed_rows] == [("BER-TEM-1", 2)]
    files = {r["source_file"]: (r["documents"], r["distinct_documents"], r["null_property_ids"], r["sales"]) for r in audit.bronze_file_audit(bronze).collect()}
    assert files == {"f1": (2, 1, 0, 2), "f2": (1, 1, 0, 1), "f3": (2, 2, 1, 2)}


def test_borough_spelling_variants(spark):
    composed = unicodedata.normalize("NFC", "M\u00f6wenhafen")
    decomposed = unicodedata.normalize("NFD", composed)
    assert composed != decomposed
    names = [composed, decomposed, "MÖWENHAFEN", "Lindholm-Ost", "Lindholm Ost ", "Solo"]
    docs = docs_frame(spark, [document(address={"street": "s", "postal_code": "1", "borough": n}) for n in names])
    got = {r["borough"]: r["borough_key"] for r in audit.borough_spelling_variants(docs).collect()}
    assert set(got) == set(names) - {"Solo"}
    assert got[decomposed] == got[composed] == "möwenhafen"
    assert got["Lindholm Ost "] == "lindholm ost"


def test_late_sales_by_lag(spark):
    bronze = bronze_frame(
        spark,
        [(document(transaction_history=[sale(date="2020-03-28")]), "f1", "2025-01-01 00:00:00"),
         (document(transaction_history=[sale(date="2020-03-28")]), "f2", "2023-06-01 00:00:00"),
         (document(transaction_history=[sale("T-2", date="n/a")]), "f3", "2025-01-01 00:00:00")],
    )
    got = {r["lag_years"]: r["sales"] for r in audit.late_sales_by_lag(bronze, CLOCK).collect()}
    assert got == {3: 1}


def test_quarantine_records_count_in_the_month_they_first_landed(spark):
    bad = document(property_id=None, transaction_history=[sale("T-1", 100.0)])
    changed = document(property_id=None, condition="new", transaction_history=[sale("T-1", 100.0)])
    rows = [(bad, "f2", "2025-02-03 00:00:00"), (bad, "f1", "2025-01-31 23:59:59"), (changed, "f3", "2025-02-28 00:00:00"),
            (document(property_id="A", transaction_history=[sale("T-2", 100.0)]), "f3", "2025-02-28 00:00:00")]
    bronze = bronze_frame(spark, rows)
    got = sorted((str(r["landed_month"]), r["rows"]) for r in audit.quarantine_reasons_by_month(bronze, CLOCK).collect())
    assert got == [("2025-01-01", 1), ("2025-02-01", 1)]
