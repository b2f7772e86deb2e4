"""Bronze: landed files to the append-only ``br_properties`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parcelworks.model import BRONZE, BRONZE_COLUMNS, DOCUMENT_SCHEMA, LANDED_AT, SOURCE_FILE
from parcelworks.sources.json_docs import json_document_stream
from parcelworks.sources.tables import Lakehouse
from parcelworks.streaming.runner import start_to_table

BRONZE_SCHEMA = T.StructType(
    list(DOCUMENT_SCHEMA.fields)
    + [T.StructField(SOURCE_FILE, T.StringType(), True), T.StructField(LANDED_AT, T.TimestampNTZType(), True)]
)


def start_json_ingest(lake: Lakehouse, landing: str, multi_line: bool = True) -> StreamingQuery:
    """One run of the JSON file stream into bronze: files present now that no earlier run read."""
    stream = json_document_stream(
        lake.spark, landing, multi_line=multi_line, max_files_per_trigger=lake.max_files_per_trigger
    )
    return start_to_table(stream, lake.table(BRONZE), lake.checkpoint(BRONZE.name), BRONZE)


def bronze_row_stream(lake: Lakehouse, landing: str) -> DataFrame:
    """Stream of already decoded bronze rows (Parquet files of the 19 bronze columns) landing under ``landing``."""
    reader = lake.stream_reader().schema(BRONZE_SCHEMA)
    return reader.parquet(landing).select(*BRONZE_COLUMNS)


def start_row_ingest(lake: Lakehouse, landing: str) -> StreamingQuery:
    """One run of the decoded-row stream into bronze."""
    return start_to_table(bronze_row_stream(lake, landing), lake.table(BRONZE), lake.checkpoint(BRONZE.name), BRONZE)
