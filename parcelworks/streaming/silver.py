"""Silver: the bronze stream to deduplicated quarantine, fact and dimension tables.

Three independent streams read bronze, so each has its own exactly-once sink
and checkpoint. Each deduplicates on all its columns across all runs
(``dropDuplicates`` with no watermark): a sale years older than anything seen
before is still new, so no lateness cut-off may drop rows, and the dedup state
is kept for good. Use the RocksDB state store for large state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelworks.model import BRONZE, DIMENSION, FACTS, QUARANTINE, QUARANTINE_COLUMNS, TableSpec
from parcelworks.operators import curate
from parcelworks.sources.tables import Lakehouse
from parcelworks.streaming.runner import start_to_table

AsOf = str | _dt.datetime | Column | None


def bronze_stream(lake: Lakehouse) -> DataFrame:
    """The rows appended to bronze since the previous run of the reading stream."""
    return lake.stream_reader().table(lake.table(BRONZE))


def distinct_stream(rows: DataFrame) -> DataFrame:
    """Rows equal in every column once; zeros of either sign are equal, as in batch."""
    return curate.distinct_rows(curate.without_signed_zeros(rows))


def fact_stream(bronze: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct valid sale facts of the bronze rows (deduplicated across all runs when streamed)."""
    valid, _ = curate.split(curate.flatten_properties(bronze), as_of)
    return distinct_stream(curate.transaction_facts(valid))


def dimension_stream(bronze: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct property versions with a valid sale (deduplicated across all runs when streamed)."""
    return distinct_stream(curate.sold_properties(bronze, as_of))


def quarantine_stream(bronze: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct quarantine records (deduplicated across all runs when streamed)."""
    _, rejected = curate.split(curate.flatten_properties(bronze), as_of)
    return distinct_stream(rejected.select(*QUARANTINE_COLUMNS))


SILVER_STREAMS: dict[str, tuple[TableSpec, object]] = {
    QUARANTINE.name: (QUARANTINE, quarantine_stream),
    FACTS.name: (FACTS, fact_stream),
    DIMENSION.name: (DIMENSION, dimension_stream),
}


def start_silver(lake: Lakehouse, as_of: AsOf = None, tables: tuple[str, ...] | None = None) -> list[StreamingQuery]:
    """Start one run of each silver stream (all three unless ``tables`` names some)."""
    queries = []
    for name, (spec, build) in SILVER_STREAMS.items():
        if tables is not None and name not in tables:
            continue
        stream = build(bronze_stream(lake), as_of)
        queries.append(start_to_table(stream, lake.table(spec), lake.checkpoint(spec.name), spec))
    return queries
