"""Exact price quantiles per borough over fact-version pairs.

Neither the pairs nor a borough's prices are ever sorted as a whole. Equal
prices of a borough are one row with a weight. A first pass adds up the weights
of narrow price ranges, about 0.1 % wide, and finds the range that holds each
quantile; only the distinct prices inside that range are then put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.model import GROUP_KEY

PERCENTILES = (5, 25, 50, 75, 95)
#: Result column prefix of each fact column.
MEASURES = {"sale_price_eur": "sale_price_p{:02d}_eur", "transaction_price_per_sqm_eur": "price_per_sqm_p{:02d}_eur"}


def price_range(value: Column) -> Column:
    """Number of the range that holds ``value``: it never falls as values grow, and NaN has the last one."""
    return F.signum(value) * F.rint(F.log1p(F.abs(value)) * 1000)


def weighted_prices(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """Per borough, measure and distinct value (null included): in how many fact-version pairs it stands."""
    versions = dims.groupBy("property_id", GROUP_KEY).agg(F.count(F.lit(1)).alias("versions"))
    prices = facts.groupBy("property_id", *MEASURES).agg(F.count(F.lit(1)).alias("facts"))
    each = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES)))
    pairs = prices.join(versions, "property_id").select(GROUP_KEY, each.alias("price"), (F.col("versions") * F.col("facts")).alias("n"))
    return pairs.groupBy(GROUP_KEY, "price.measure", "price.value").agg(F.sum("n").alias("n"))


def borough_price_quantiles(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """Per borough: percentiles 5, 25, 50, 75 and 95 of sale price and of stated price per m^2 over all pairs.

    A percentile is the smallest value that at least so many percent of the
    values do not exceed, without interpolation or rounding. Nulls are left
    out, NaN is above every number, and a borough without a value has null.
    """
    values = weighted_prices(facts, dims).withColumn("range", price_range(F.col("value")))
    group = Window.partitionBy(GROUP_KEY, "measure")
    ranges = values.filter("value IS NOT NULL").groupBy(GROUP_KEY, "measure", "range").agg(F.sum("n").alias("held"))
    summed = ranges.select("*", F.sum("held").over(group.orderBy("range")).alias("upto"), F.sum("held").over(group).alias("total"))
    wanted = summed.withColumn("percent", F.explode(F.array(*map(F.lit, PERCENTILES))))
    wanted = wanted.filter("100 * (upto - held) < percent * total AND 100 * upto >= percent * total")
    found = wanted.select(F.col(GROUP_KEY).alias("in_borough"), F.col("measure").alias("of"), F.col("range").alias("in_range"), "percent", "total", (F.col("upto") - F.col("held")).alias("below"))
    near = values.join(found, F.col(GROUP_KEY).eqNullSafe(F.col("in_borough")) & (F.col("measure") == F.col("of")) & (F.col("range") == F.col("in_range")))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(GROUP_KEY, "measure", "percent").orderBy("value"))
    reached = near.withColumn("reached", 100 * upto >= F.col("percent") * F.col("total")).filter("reached")
    # Boroughs without any value keep their row.
    rows = reached.select(GROUP_KEY, "measure", "percent", "value").unionByName(
        values.filter("value IS NULL").select(GROUP_KEY, "measure", F.lit(0).alias("percent"), "value")
    )
    return rows.groupBy(GROUP_KEY).agg(*(
        F.min(F.when((F.col("measure") == m) & (F.col("percent") == p), F.col("value"))).alias(name.format(p))
        for m, name in MEASURES.items()
        for p in PERCENTILES
    ))
