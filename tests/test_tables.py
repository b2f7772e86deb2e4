"""Catalog tables: creation, refresh, append, and re-attachment to data already in place."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from parcelworks.model import QUARANTINE, QUARANTINE_COLUMNS, TableSpec
from parcelworks.operators import curate
from parcelworks.plans import refresh, replay
from parcelworks.sources.tables import Lakehouse, append_table, create_table, refresh_table, table_layer_properties
from parcelworks.streaming.runner import session_conf
from tests.compare import norm
from tests.test_streams import CLOCK, _bronze


def _bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_refresh_replaces_and_append_accumulates(spark):
    lake = Lakehouse.create(spark)
    spec = TableSpec("summary", "A summary", "gold")
    name = lake.table(spec)
    refresh_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), name, spec)
    refresh_table(spark.createDataFrame([(3, "c")], "k int, v string"), name, spec)
    assert _bag(spark.table(name)) == Counter({(3, "c"): 1})
    props = table_layer_properties(spark, [name]).collect()[0]
    assert (props["comment"], props["quality"]) == ("A summary", "gold")
    history = lake.table("history", jobs=True)
    for _ in range(2):
        append_table(spark.createDataFrame([(1, "a")], "k int, v string"), history)
    assert spark.table(history).count() == 2


def test_partitioned_table_reattaches_with_its_partitions(spark):
    lake = Lakehouse.create(spark)
    spec = TableSpec("bucketed", partition_by=("bucket",))
    name = lake.table(spec)
    rows = spark.createDataFrame([(i, f"v{i}", i % 3) for i in range(9)], "k int, v string, bucket int")
    create_table(spark, name, rows.schema, spec)
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(name, overwrite=True)
    spark.sql(f"DROP TABLE {name}")  # external: the data stays, as after losing the catalog
    create_table(spark, name, rows.schema, spec)
    assert _bag(spark.table(name)) == _bag(rows.select(*spark.table(name).columns))


def test_stream_sink_table_reattaches_with_boolean_partition(spark):
    bronze = _bronze(spark)
    lake = Lakehouse.create(spark)

    def run(lk, landing):
        refresh.ingest_rows(lk, landing, 2)
        refresh.refresh_silver(lk, CLOCK, 2)

    replay.replay(lake, bronze, [], run)
    name = lake.table(QUARANTINE)
    schema = spark.table(name).schema
    spark.sql(f"DROP TABLE {name}")
    create_table(spark, name, schema, QUARANTINE)
    table = spark.table(name)
    assert table.schema["is_quarantined"].dataType.simpleString() == "boolean"
    assert _bag(table.select(*QUARANTINE_COLUMNS)) == _bag(curate.silver_quarantine(bronze, CLOCK))
    assert table.filter(~F.col("is_quarantined")).count() == 0
