"""Sale prices estimated from a property's attributes and its earlier sales.

The logarithm of a price is a linear function of the property, the date and the
market, plus a term of the property itself: how far its earlier sales lay above
or below that function. Spark sums the products of all features over the earlier
sales; these sums are all that least squares needs, however many sales there are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.model import PROPERTY_COLUMNS
from parcelworks.operators.price_index import dated_prices

#: Earlier sales of a property that weigh as much as the common function does.
PRIOR_SALES = 0.5
#: A price this far from the first fit, as a logarithm, is an error in the data and not learned from.
OUTLIER = 1.0
#: Keeps the solution finite where a feature never varies.
RIDGE = 1e-6
_ATTRIBUTES = ["size_sqm", "total_rooms", "construction_year", "avg_price_per_sqm_2003_eur", "avg_price_per_sqm_2025_eur", "median_income_eur", "condition", "property_type"]


def one_version(dims: DataFrame) -> DataFrame:
    """One version of each property with what estimates use: the greatest, for the table does not tell which is current."""
    picked = dims.select(*PROPERTY_COLUMNS).groupBy("property_id").agg(F.max(F.struct(*_ATTRIBUTES)).alias("version"))
    return picked.select("property_id", "version.*")


def _log(column: str, low: float, high: float, usual: float) -> list[Column]:
    """The logarithm of a value between bounds, as distance from the usual one, and whether the value is unusable."""
    value = F.col(column).cast("double")
    usable = F.coalesce(value.between(low, high), F.lit(False))
    return [F.when(usable, F.ln(value / usual)).otherwise(0.0), F.when(usable, 0.0).otherwise(1.0)]


def features() -> list[Column]:
    """Numbers that describe a sale without its price; a missing or impossible value counts as usual and is flagged."""
    time = (F.datediff("transaction_date", F.lit("2003-07-01").cast("date")) / 365.25 / 22).cast("double")
    size, no_size = _log("size_sqm", 10, 1000, 80)
    early, no_early = _log("avg_price_per_sqm_2003_eur", 100, 50_000, 2000)
    late, no_late = _log("avg_price_per_sqm_2025_eur", 100, 50_000, 5000)
    rooms, no_rooms = _log("total_rooms", 1, 50, 3)
    income, no_income = _log("median_income_eur", 1000, 1_000_000, 40_000)
    rate = F.coalesce(F.nanvl("interest_rate_percent", F.lit(4.0)), F.lit(4.0)) / 10
    demand = F.coalesce(F.col("demand_index"), F.lit(50)) / 100
    new = F.coalesce(F.col("construction_year") >= 2000, F.lit(False)).cast("double")
    known = [F.coalesce(F.col("condition") == c, F.lit(False)).cast("double") for c in ("new", "renovated", "needs_renovation", "first_occupancy")]
    return [F.lit(1.0), size, no_size, early, late, time * early, time * late, no_early, no_late, time, time * time, rooms, no_rooms, income, no_income, rate, demand, new, *known]


def expected(weights: np.ndarray) -> Column:
    """The logarithm of the price that the features ``x`` of a sale let expect."""
    return reduce(Column.__add__, [F.col("x")[i] * float(w) for i, w in enumerate(weights)])


def fitted_weights(sales: DataFrame) -> np.ndarray:
    """Least-squares weights of the ``x`` of each sale for its ``log_price``; all zero without sales."""
    width = len(features())
    row = F.concat("x", F.array("log_price"))
    products = [F.sum(row[i] * row[j]).alias(f"p{i}_{j}") for i in range(width + 1) for j in range(i, width + 1)]
    sums = sales.agg(F.count("*").alias("n"), *products).first()
    if not sums["n"]:
        return np.zeros(width)
    both = np.zeros((width + 1, width + 1))
    both[np.triu_indices(width + 1)] = list(sums)[1:]
    both += np.triu(both, 1).T
    return np.linalg.solve(both[:width, :width] + RIDGE * sums["n"] * np.eye(width), both[:width, width])


def sale_price_estimates(facts: DataFrame, dims: DataFrame, split: str) -> DataFrame:
    """An estimate for every sale on or after ``split``, learned from the sales before it.

    No price of a later sale enters any estimate. Facts without a date or a
    finite price take no part. With nothing to learn from, every estimate is 1.
    """
    sales = dated_prices(facts).join(one_version(dims), "property_id", "left").withColumn("x", F.array(*features()))
    later = F.col("transaction_date") >= F.lit(split).cast("date")
    earlier = sales.filter(~later).withColumn("log_price", F.ln("sale_price_eur"))
    first = expected(fitted_weights(earlier))
    usual = earlier.filter(F.abs(F.col("log_price") - first) < OUTLIER)
    common = expected(fitted_weights(usual))
    apart = usual.groupBy("property_id").agg((F.sum(F.col("log_price") - common) / (F.count("*") + PRIOR_SALES)).alias("own"))
    log_price = common + F.coalesce("own", F.lit(0.0))
    return sales.filter(later).join(apart, "property_id", "left").select(
        "property_id", "transaction_id", "transaction_date", "sale_price_eur", F.exp(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), log_price))).alias("estimated_price_eur")
    )
