"""Current version and version history of each property, kept up to date as bronze rows stream in.

The table holds one row per property and landing time: the attributes of its
greatest valid row then, by file and attributes. Each micro-batch adds a
partition of its own and rewrites nothing, so a batch that stopped anywhere is
repeated with the same result, and deliveries may arrive in any order. The
current version is a property's last delivery; its history are the deliveries
that changed something.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelworks.model import LANDED_AT, LATEST_DIMENSION, PROPERTY_COLUMNS, SOURCE_FILE
from parcelworks.operators import curate
from parcelworks.operators.versions import ATTRIBUTES, version_spans
from parcelworks.sources.tables import Lakehouse, create_table
from parcelworks.streaming.runner import BATCH, start_foreach_batch, write_batch
from parcelworks.streaming.silver import bronze_stream

AsOf = str | _dt.datetime | Column | None

DELIVERIES = replace(LATEST_DIMENSION, partition_by=(BATCH,))
_COLUMNS = [*PROPERTY_COLUMNS, SOURCE_FILE, LANDED_AT]


def valid_with_lineage(bronze: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Valid flat rows of bronze rows, with the file and landing time of each."""
    flat = curate.flatten_properties(bronze, extra=(SOURCE_FILE, LANDED_AT))
    valid, _ = curate.split(flat, as_of)
    return valid


def greatest_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per non-null property_id and ``keys``: the last landed, then the greatest by file and attributes."""
    order = [c for c in (LANDED_AT, SOURCE_FILE, *ATTRIBUTES) if c not in keys]
    per_key = rows.filter("property_id IS NOT NULL").groupBy("property_id", *keys).agg(F.max(F.struct(*order)).alias("row"))
    return per_key.select("property_id", *keys, "row.*").select(*_COLUMNS)


def start_latest(lake: Lakehouse, as_of: AsOf = None, checkpoint: str = "latest_dimension_stream") -> StreamingQuery:
    """One run of the stream that records the deliveries of each property."""
    target = lake.table(DELIVERIES)
    rows = valid_with_lineage(bronze_stream(lake), as_of).select(*_COLUMNS)
    create_table(lake.spark, target, lake.spark.createDataFrame([], rows.schema).withColumn(BATCH, F.lit(0).cast("long")).schema, DELIVERIES)
    return start_foreach_batch(rows, lake.checkpoint(checkpoint), lambda batch, i: write_batch(greatest_rows(batch, LANDED_AT), target, i))


def deliveries(lake: Lakehouse) -> DataFrame:
    # Micro-batches write in a session of their own; this one may not know their partitions yet.
    lake.spark.catalog.refreshTable(lake.table(DELIVERIES))
    return lake.spark.table(lake.table(DELIVERIES)).select(*_COLUMNS)


def latest_table(lake: Lakehouse) -> DataFrame:
    """The current version of each property with its file and landing time."""
    return greatest_rows(deliveries(lake))


def version_history(lake: Lakehouse) -> DataFrame:
    """Every version of each property with the span in which it was current."""
    return version_spans(deliveries(lake))
