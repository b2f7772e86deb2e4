"""Data-quality audits of the landed documents and the silver tables.

They explain where rows go: properties that never reach silver, repeated and
changed redeliveries, sale dates that do not parse, how late sales arrive,
what each file brought and which borough spellings split a summary group.
All are aggregations with map-side partial aggregation, so a hot key (one
borough or one empty id holding a large share of rows) is combined before
the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.text import name_key
from parcelworks.model import (
    DOCUMENT_COLUMNS,
    FACT_COLUMNS,
    LANDED_AT,
    PROPERTY_COLUMNS,
    QUARANTINE_COLUMNS,
    QUARANTINE_REASON,
    SALES_FIELD,
    SOURCE_FILE,
)
from parcelworks.operators import curate, quality

AsOf = str | _dt.datetime | Column | None


def _history_length(hist: Column) -> Column:
    return F.when(hist.isNull(), F.lit(0)).otherwise(F.size(hist))


def unsold_properties(docs: DataFrame) -> DataFrame:
    """Per property_id delivered with a null or empty history: deliveries, null histories, ever sold."""
    hist = F.col(SALES_FIELD)
    unsold = hist.isNull() | (F.size(hist) == 0)
    sold = hist.isNotNull() & (F.size(hist) > 0)
    per_id = docs.groupBy("property_id").agg(
        F.sum(unsold.cast("long")).alias("deliveries"),
        F.sum(hist.isNull().cast("long")).alias("null_history"),
        F.max(sold).alias("ever_sold"),
    )
    return per_id.filter(F.col("deliveries") > 0).select(
        "property_id",
        "deliveries",
        "null_history",
        (F.col("property_id").isNotNull() & F.col("ever_sold")).alias("ever_sold"),
    )


def _differs(c: str) -> Column:
    """True when column ``c`` takes two or more values in the group (null is a value, NaN equals NaN)."""
    col = F.col(c)
    both_null_and_not = (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
    return F.coalesce(F.min(col) != F.max(col), F.lit(False)) | both_null_and_not


def dimension_versions(dims: DataFrame) -> DataFrame:
    """Properties with several dimension versions and the attributes that differ between them."""
    others = sorted(c for c in PROPERTY_COLUMNS if c != "property_id")
    per_id = dims.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("versions"), *[_differs(c).alias(f"_d_{c}") for c in others]
    )
    names = F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others])
    return per_id.filter(F.col("versions") >= 2).select("property_id", "versions", F.array_compact(names).alias("differing_columns"))


def redelivered_documents(docs: DataFrame) -> DataFrame:
    """Documents delivered more than once unchanged: copies, files, first and last landing."""
    per_file = docs.groupBy(*DOCUMENT_COLUMNS, SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("copies"), F.min(LANDED_AT).alias("first"), F.max(LANDED_AT).alias("last")
    )
    per_doc = per_file.groupBy(*DOCUMENT_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )
    return per_doc.filter(F.col("copies") >= 2).select(
        "property_id", "copies", "files", "first_landed_at", "last_landed_at"
    )


def changed_redeliveries(docs: DataFrame) -> DataFrame:
    """Properties delivered in two or more distinct document versions."""
    per_doc = docs.filter(F.col("property_id").isNotNull()).groupBy(*DOCUMENT_COLUMNS).agg(
        F.min(LANDED_AT).alias("first"), F.max(LANDED_AT).alias("last")
    )
    per_id = per_doc.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )
    return per_id.filter(F.col("versions") >= 2)


def invalid_date_strings(docs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Sale date texts that parse to no date, with how many sales and valid sales carry each."""
    flat = curate.flatten_properties(docs, date_text="transaction_date_text")
    valid = ~quality.invalid_flag(quality.property_rules(as_of))
    return flat.filter(F.col("transaction_date").isNull()).groupBy("transaction_date_text").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.when(valid, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("valid_sales"),
    )


def fact_first_landing(docs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Each distinct valid sale fact with the earliest landing of a document that gives it."""
    flat = curate.flatten_properties(docs, extra=(LANDED_AT,))
    valid, _ = curate.split(flat, as_of)
    facts = curate.transaction_facts(valid, extra=(LANDED_AT,))
    return facts.groupBy(*FACT_COLUMNS).agg(F.min(LANDED_AT).alias("first_landed"))


def late_sales_by_lag(docs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct sale facts counted by calendar years between the sale and its first landing."""
    first = fact_first_landing(docs, as_of).filter(F.col("transaction_date").isNotNull())
    lag = (F.year("first_landed") - F.year("transaction_date")).cast("int")
    return first.groupBy(lag.alias("lag_years")).agg(F.count(F.lit(1)).alias("sales"))


def bronze_file_audit(docs: DataFrame) -> DataFrame:
    """Per landed file: landing time, documents, distinct documents, missing ids and sales."""
    return docs.groupBy(SOURCE_FILE).agg(
        F.min(LANDED_AT).alias(LANDED_AT),
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(F.struct(*DOCUMENT_COLUMNS)).alias("distinct_documents"),
        F.sum(F.col("property_id").isNull().cast("long")).alias("null_property_ids"),
        F.sum(_history_length(F.col(SALES_FIELD))).cast("long").alias("sales"),
    )


def borough_spelling_variants(docs: DataFrame) -> DataFrame:
    """Borough texts that share a normalised key with another text, with their row counts.

    The key is computed once per distinct text, after the rows are counted.
    """
    borough = F.col("address.borough")
    per_text = docs.filter(borough.isNotNull()).groupBy(borough.alias("borough")).agg(F.count(F.lit(1)).alias("rows"))
    keyed = per_text.withColumn("borough_key", name_key(F.col("borough")))
    texts_per_key = F.count(F.lit(1)).over(Window.partitionBy("borough_key"))
    return keyed.withColumn("_texts", texts_per_key).filter(F.col("_texts") >= 2).select(
        "borough", "borough_key", "rows"
    )


def latest_versions(valid_with_lineage: DataFrame) -> DataFrame:
    """Per property_id: the attributes of its latest valid row (landing time, then file) and that time.

    The input is valid flat rows carrying ``source_file`` and ``landed_at``.
    ``versions`` counts the distinct 31-column versions among them.
    """
    others = [c for c in PROPERTY_COLUMNS if c != "property_id"]
    # Distinct versions that tie on landing time and file resolve to the greatest
    # version, so the choice is reproducible.
    order = F.struct(F.col(LANDED_AT), F.col(SOURCE_FILE), F.struct(*others))
    latest = F.max_by(F.struct(*others), order)
    per_id = valid_with_lineage.filter(F.col("property_id").isNotNull()).groupBy("property_id").agg(
        latest.alias("_latest"),
        F.max(LANDED_AT).alias(LANDED_AT),
        F.count_distinct(F.struct(*others)).alias("versions"),
    )
    return per_id.select("property_id", *[F.col("_latest").getField(c).alias(c) for c in others], LANDED_AT, "versions")


def validation_by_file(docs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per landed file: flat rows and how many are valid, rejected or undecided.

    A file whose share of rejected rows jumps points at a producer that broke.
    """
    flag = quality.invalid_flag(quality.property_rules(as_of))
    flat = curate.flatten_properties(docs, extra=(SOURCE_FILE,))

    def count_when(cond: Column) -> Column:
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    return flat.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("flat_rows"),
        count_when(~flag).alias("valid_rows"),
        count_when(flag).alias("rejected_rows"),
        count_when(flag.isNull()).alias("undecided_rows"),
    )


def quarantine_reasons_by_month(docs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per landing month and reason: distinct quarantine records that first arrived then.

    A record landing again later adds nothing; one with any changed column is a new record.
    """
    _, rejected = curate.split(curate.flatten_properties(docs, extra=(LANDED_AT,)), as_of)
    first = rejected.groupBy(*QUARANTINE_COLUMNS).agg(F.min(LANDED_AT).alias("first_landed"))
    month = F.trunc(F.col("first_landed").cast("date"), "month")
    return first.groupBy(month.alias("landed_month"), QUARANTINE_REASON).agg(F.count(F.lit(1)).alias("rows"))
