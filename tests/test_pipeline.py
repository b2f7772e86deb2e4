"""End to end: landed JSON files -> bronze -> silver -> gold -> daily report histories."""

from __future__ import annotations

import json
import os
import time
from collections import Counter

import pytest

from parcelworks.model import BRONZE, DIMENSION, DOCUMENT_COLUMNS, FACTS, QUARANTINE, TRENDS, VALUATIONS
from parcelworks.operators import curate, marts
from parcelworks.plans import daily, refresh
from parcelworks.sources.tables import Lakehouse
from tests.compare import norm
from tests.docs import document, sale

CLOCK = "2025-07-15 12:00:00"


def _write(path: str, docs) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(docs, fh, indent=2, ensure_ascii=False)


def _bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("incremental_gold", [False, True])
def test_files_to_reports(spark, incremental_gold):
    lake = Lakehouse.create(spark)
    landing = lake.folder("landing").removeprefix("file:")
    # made-up deliveries: a redelivery, a changed redelivery, a rejected sale and an unsold property
    day1 = [
        document(property_id="P-1", transaction_history=[sale("T-1", 300000.0), sale("T-2", 0.0)]),
        document(property_id="P-2", address={"street": "s", "postal_code": "1", "borough": "Mitte"}),
        document(property_id="P-3", transaction_history=[]),
    ]
    day2 = [
        document(property_id="P-1", transaction_history=[sale("T-1", 300000.0), sale("T-2", 0.0)]),
        document(property_id="P-2", condition="renovated", address={"street": "s", "postal_code": "1", "borough": "Mitte"}),
        document(property_id="P-4", construction_year=1901),
    ]
    _write(f"{landing}/year=2025/2025-01-01/batch-1.json", day1)
    refresh.full_refresh(lake, landing, CLOCK, 2, incremental_gold)
    time.sleep(1.1)
    _write(f"{landing}/year=2025/2025-01-01/batch-1.json", day1 + day2)  # rewritten in place: not read again
    _write(f"{landing}/year=2025/2025-01-02/batch-2.json", day2)
    refresh.full_refresh(lake, landing, CLOCK, 2, incremental_gold)
    refresh.full_refresh(lake, landing, CLOCK, 2, incremental_gold)

    bronze = spark.table(lake.table(BRONZE))
    assert bronze.count() == 6
    docs = bronze.select(*DOCUMENT_COLUMNS)
    facts, dims = curate.silver_facts(docs, CLOCK), curate.silver_dimension(docs, CLOCK)
    assert _bag(spark.table(lake.table(FACTS))) == _bag(facts)
    assert _bag(spark.table(lake.table(DIMENSION))) == _bag(dims)
    assert spark.table(lake.table(DIMENSION)).count() == 3
    assert spark.table(lake.table(QUARANTINE)).count() == 2
    assert _bag(spark.table(lake.table(VALUATIONS))) == _bag(marts.borough_valuations(facts, dims))
    assert _bag(spark.table(lake.table(TRENDS))) == _bag(marts.neighborhood_trends(dims))

    counts = {r["table_name"]: r["rows"] for r in daily.daily_reports(spark, lake.catalog, lake.schema, lake.jobs_schema, CLOCK).collect()}
    assert counts == {"neighborhood_insight_reports": 2, "updated_valuations": 2}
