"""Scheduled runs in separate processes (a new driver and an empty catalog each time) continue one deployment."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap
from collections import Counter
from pathlib import Path

from parcelworks.model import BRONZE, DIMENSION, FACTS, QUARANTINE, QUARANTINE_COLUMNS, VALUATIONS
from parcelworks.operators import curate, marts
from parcelworks.plans import refresh
from parcelworks.sources.tables import Lakehouse
from tests.compare import norm
from tests.test_streams import _bronze

CLOCK = "2025-07-15 12:00:00"
REPO = Path(__file__).resolve().parents[1]

RUN = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    from parcelworks.plans import refresh, replay
    from parcelworks.sources.tables import Lakehouse

    root, name, delivery = sys.argv[1], sys.argv[2], sys.argv[3]
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").config("spark.checkpoint.dir", root)
             .config("spark.sql.warehouse.dir", root + "/warehouse").getOrCreate())
    lake = Lakehouse.create(spark, name=name)
    landing = lake.folder("landing_rows")
    if delivery != "-":
        replay.land_rows(spark.read.parquet(delivery), landing)
    refresh.ingest_rows(lake, landing, 2)
    refresh.refresh_silver(lake, "2025-07-15 12:00:00", 2)
    refresh.refresh_gold(lake)
    spark.stop()
    """
)


def _bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_runs_in_new_processes_continue_the_deployment(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    bronze = _bronze(spark)
    first = os.path.join(root, "delivery-1")
    second = os.path.join(root, "delivery-2")
    bronze.filter("landed_at < '2025-07-01'").write.parquet(first)
    bronze.filter("landed_at >= '2025-07-01'").write.parquet(second)
    script = os.path.join(root, "run.py")
    Path(script).write_text(RUN)
    env = dict(os.environ, PYTHONPATH=str(REPO))
    for delivery in (first, second, "-"):
        done = subprocess.run(
            [sys.executable, script, root, "scheduled", delivery], env=env, capture_output=True, text=True, timeout=600
        )
        assert done.returncode == 0, done.stderr[-2000:]

    # This process is one more scheduled run: it attaches the tables and must add nothing.
    lake = Lakehouse.create(spark, name="scheduled", root=root)
    landing = lake.folder("landing_rows")
    refresh.ingest_rows(lake, landing, 2)
    refresh.refresh_silver(lake, CLOCK, 2)
    refresh.refresh_gold(lake)
    table = lambda spec: spark.table(lake.table(spec))
    assert table(BRONZE).count() == bronze.count()
    facts, dims = curate.silver_facts(bronze, CLOCK), curate.silver_dimension(bronze, CLOCK)
    assert _bag(table(FACTS)) == _bag(facts)
    assert _bag(table(DIMENSION)) == _bag(dims)
    assert _bag(table(QUARANTINE).select(*QUARANTINE_COLUMNS)) == _bag(curate.silver_quarantine(bronze, CLOCK))
    assert _bag(table(VALUATIONS)) == _bag(marts.borough_valuations(facts, dims))
    assert table(QUARANTINE).schema["is_quarantined"].dataType.simpleString() == "boolean"
