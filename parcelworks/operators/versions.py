"""Property versions with the time each was current, and the version that a sale met when it landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.model import FACT_COLUMNS, LANDED_AT, PROPERTY_COLUMNS, SOURCE_FILE
from parcelworks.operators import curate

ATTRIBUTES = [c for c in PROPERTY_COLUMNS if c != "property_id"]


def version_spans(valid: DataFrame) -> DataFrame:
    """Per property and span: its 31 columns, ``valid_from`` and ``valid_to`` (null while current).

    ``valid`` are valid flat rows with the file and landing time of each. Of
    several rows of one landing time the greatest counts, by file and then by its
    attributes. A span begins with a delivery that differs from the one before;
    a version that returns begins another. Rows without a property id take no part.
    """
    rows = curate.without_signed_zeros(valid).filter("property_id IS NOT NULL")
    one = rows.groupBy("property_id", LANDED_AT).agg(F.max(F.struct(SOURCE_FILE, *ATTRIBUTES)).alias("row"))
    deliveries = one.select("property_id", LANDED_AT, F.struct(*[F.col("row")[c].alias(c) for c in ATTRIBUTES]).alias("version"))
    landing = Window.partitionBy("property_id").orderBy(LANDED_AT)
    spans = deliveries.withColumn("before", F.lag("version").over(landing)).filter(~F.col("version").eqNullSafe(F.col("before")))
    return spans.select("property_id", "version.*", F.col(LANDED_AT).alias("valid_from"), F.lead(LANDED_AT).over(landing).alias("valid_to"))


def sales_with_version(valid: DataFrame) -> DataFrame:
    """Each distinct sale fact with the one version of its property that was current when the fact first landed.

    Facts and spans of a property are read in one pass in order of time, so a
    property with many of both forms no pairs: the last span that has begun is
    carried along to the facts after it.
    """
    facts = curate.without_signed_zeros(curate.transaction_facts(valid, extra=(LANDED_AT,)))
    first = facts.groupBy(*FACT_COLUMNS).agg(F.min(LANDED_AT).alias("first_landed_at"))
    spans = version_spans(valid).select("property_id", F.col("valid_from").alias("at"), F.struct("valid_from", *ATTRIBUTES).alias("span"))
    sales = first.select("property_id", F.col("first_landed_at").alias("at"), F.struct(*FACT_COLUMNS, "first_landed_at").alias("sale"))
    # At the same moment a span comes before the sales that landed with it.
    order = Window.partitionBy("property_id").orderBy("at", F.col("sale").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = spans.unionByName(sales, allowMissingColumns=True).withColumn("span", F.last("span", ignorenulls=True).over(order))
    return met.filter("sale IS NOT NULL").select("sale.*", "span.*")
