"""Documents that were lost because a landed file was rewritten after it had been read.

A file stream reads each path once, so what a producer adds to a file later never
reaches bronze. The backfill compares the current text of every rewritten file
with the rows landed from that path, lands what is missing and runs the ingest.

It may stop anywhere. Rows count as done once they are landed: a later run finds
nothing missing among them, and the ingest stream takes every landed file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.model import DOCUMENT_COLUMNS, LANDED_AT, SOURCE_FILE
from parcelworks.plans import refresh, replay
from parcelworks.sources import json_docs
from parcelworks.sources.tables import Lakehouse, materialize


def rewritten_files(files: DataFrame) -> DataFrame:
    """The current version of every path that has several."""
    versions = files.groupBy("file_path").agg(
        F.max(LANDED_AT).alias(LANDED_AT), F.min(LANDED_AT).alias("first"), F.max_by("content", LANDED_AT).alias("content")
    )
    return versions.filter(F.col("first") < F.col(LANDED_AT)).drop("first")


def missing_documents(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Bronze rows, each once per path, that rewritten ``files`` hold and ``landed`` rows of that path do not.

    Documents are compared in all fields at every depth, null equal to null.
    Rows without any value, as from text that is not JSON, are left out.
    """
    current = rewritten_files(files)
    docs = json_docs.decode_documents(current, keep=("file_path",)).filter(F.greatest(*[F.col(c).isNotNull() for c in DOCUMENT_COLUMNS]))
    keyed = docs.select(F.col("file_path").alias(SOURCE_FILE), *DOCUMENT_COLUMNS)
    # Rows of files that were never rewritten need no comparison.
    known = landed.join(current.select(F.col("file_path").alias(SOURCE_FILE)), SOURCE_FILE, "left_semi")
    missing = keyed.subtract(known.select(*keyed.columns))
    return missing.join(current.select(F.col("file_path").alias(SOURCE_FILE), LANDED_AT), SOURCE_FILE)


def backfill_rewritten(lake: Lakehouse, files: DataFrame, landing: str, state_partitions: int | None = None) -> DataFrame:
    """Brings what rewritten ``files`` lost into bronze, by way of ``landing``, and returns the rows landed in this run."""
    missing = materialize(missing_documents(files, lake.spark.read.parquet(landing)))
    replay.land_rows(missing, landing)
    refresh.ingest_rows(lake, landing, state_partitions)
    return missing
