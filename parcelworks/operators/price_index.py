"""A price index from repeated sales of the same property, free of a changing mix of properties."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.model import GROUP_KEY

BASE_YEAR = 2003


def dated_prices(facts: DataFrame) -> DataFrame:
    """Sale facts with a date and a finite price."""
    price = F.col("sale_price_eur")
    return facts.filter(F.col("transaction_date").isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf")))


def sale_pairs(facts: DataFrame) -> DataFrame:
    """Successive sale days of each property in different years: both years and the logarithm of the price ratio.

    Sales of one property on one day count as one at their mean price. Facts
    without a property id, a date or a finite price take no part.
    """
    days = dated_prices(facts).filter("property_id <> ''").groupBy("property_id", "transaction_date").agg(F.avg("sale_price_eur").alias("price"))
    before = Window.partitionBy("property_id").orderBy("transaction_date")
    pairs = days.select(
        "property_id",
        F.lag(F.year("transaction_date")).over(before).alias("from_year"),
        F.year("transaction_date").alias("to_year"),
        (F.ln("price") - F.ln(F.lag("price").over(before))).alias("log_ratio"),
    )
    return pairs.filter("from_year < to_year")


def fit_years(pairs: pd.DataFrame, base_year: int = BASE_YEAR) -> pd.DataFrame:
    """Index values of the years that chains of pairs link to ``base_year``.

    ``pairs`` has one row per two years: how many pairs they have and the sum of
    their log ratios, which is all that least squares needs.
    """
    linked, size = {base_year}, 0
    while len(linked) > size:
        size = len(linked)
        near = pairs[pairs.from_year.isin(linked) | pairs.to_year.isin(linked)]
        linked |= {*near.from_year, *near.to_year}
    if size == 1:
        return pd.DataFrame({"year": [], "price_index": [], "sale_pairs": []})
    years = sorted(linked)
    at = {year: i for i, year in enumerate(years)}
    matrix, right, touching = np.zeros((size, size)), np.zeros(size), np.zeros(size, np.int64)
    for a, b, n, ratio in near[["from_year", "to_year", "pairs", "log_ratio"]].itertuples(index=False):
        i, j = at[a], at[b]
        matrix[[i, j], [i, j]] += n
        matrix[[i, j], [j, i]] -= n
        right[[i, j]] += -ratio, ratio
        touching[[i, j]] += n
    free = np.arange(size) != at[base_year]
    levels = np.zeros(size)
    levels[free] = np.linalg.solve(matrix[np.ix_(free, free)], right[free])
    return pd.DataFrame({"year": years, "price_index": 100 * np.exp(levels), "sale_pairs": touching})


def repeat_sales_index(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """Per borough and year: the price level (2003 is 100) that fits all repeated sales best, and the pairs in that year.

    A pair counts once in each distinct borough text of its property. A borough
    without a pair that touches 2003 has no rows, nor has a year that no chain of
    its pairs links to 2003.
    """
    boroughs = dims.select("property_id", GROUP_KEY).distinct()
    pairs = sale_pairs(facts).join(boroughs, "property_id")
    sums = pairs.groupBy(GROUP_KEY, "from_year", "to_year").agg(F.count("*").alias("pairs"), F.sum("log_ratio").alias("log_ratio"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:  # at most one row for every two years
        found = fit_years(group)
        found.insert(0, GROUP_KEY, group[GROUP_KEY].iloc[0])
        return found

    return sums.groupBy(GROUP_KEY).applyInPandas(fit, f"{GROUP_KEY} string, year int, price_index double, sale_pairs long")
