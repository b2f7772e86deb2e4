"""Intermediate tables in the folder that all executors share, and samples of bounded size."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.sources.tables import shared_root


def fresh_folder(df: DataFrame, name: str) -> str:
    """A new path under the shared folder; nothing exists there yet."""
    return f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: computed once, and safe from lost executors."""
    path = fresh_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: Column, folds: int) -> Column:
    """Fold of a row, from 0: crc32 of its id as text, modulo ``folds``; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")), F.lit(0)) % folds


def even_sample(df: DataFrame, by: list[str], key: str, size: int) -> DataFrame:
    """At most ``size`` rows of each group of ``by``: of every hash range of ``key`` the smallest key's row.

    The choice depends on the rows alone and combines before the shuffle, so
    neither a large group nor a large table gathers anywhere.
    """
    slot = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(size))
    return df.groupBy(*by, slot.alias("slot")).agg(F.min(key).alias(key)).drop("slot")
