"""Column-level functions shared by the operators."""

from parcelworks.functions.dates import clock, month_start, parse_sale_date, year_bound
from parcelworks.functions.rounding import MeanParts, exact_mean, round2, rounded_mean
from parcelworks.functions.text import name_key
from parcelworks.functions.uplift import random_unit, seeded_unit, uplifted

__all__ = [
    "MeanParts",
    "clock",
    "exact_mean",
    "month_start",
    "name_key",
    "parse_sale_date",
    "random_unit",
    "round2",
    "rounded_mean",
    "seeded_unit",
    "uplifted",
    "year_bound",
]
