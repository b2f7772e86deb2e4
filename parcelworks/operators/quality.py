"""Row validation with an ordered rule list.

One list of rules yields everything: the combined three-valued ``is_invalid``
flag, the valid / quarantined / undecided split and the reason of a rejected
row (its first broken rule). Rules use SQL three-valued logic, so a rule whose
input is null neither holds nor fails: a row is valid only when the combined
flag is false, rejected only when it is true, and otherwise undecided.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.dates import year_bound
from parcelworks.model import QUARANTINE_FLAG, QUARANTINE_REASON


@dataclass(frozen=True)
class Rule:
    """A named condition that rejects a row when it holds."""

    reason: str
    breaks: Column
    of_sale: bool = False


def property_rules(as_of: str | _dt.datetime | Column | None = None, sale: Column | None = None) -> list[Rule]:
    """The seven rules for flat property-sale rows, in priority order.

    With ``sale``, one element of a sales history, they judge that sale of a document.

    The reason texts are stored in the quarantine table, so they stay exactly
    as written here. ``as_of`` fixes the clock whose year bounds construction years.
    NaN is neither null nor <= 0, so a NaN price or size breaks no rule.
    """
    year = F.col("construction_year")
    price, per_sqm = (F.col(c) if sale is None else sale.getField(c) for c in ("sale_price_eur", "price_per_sqm_eur"))
    return [
        Rule("Missing construction year", year.isNull()),
        Rule("Construction year too old", year < 1960),
        Rule("Construction year in the future", year > year_bound(as_of)),
        Rule("Invalid or missing sale price", price.isNull() | (price <= 0), of_sale=True),
        Rule("Invalid or missing price per sqm", per_sqm.isNull() | (per_sqm <= 0), of_sale=True),
        Rule("Missing property ID", F.col("property_id").isNull()),
        Rule("Invalid size", F.col("size_sqm") <= 0),
    ]


def invalid_flag(rules: Sequence[Rule]) -> Column:
    """True if any rule holds; null if none holds but some is undecided; else false."""
    flag = rules[0].breaks
    for rule in rules[1:]:
        flag = flag | rule.breaks
    return flag


def first_reason(rules: Sequence[Rule], fallback: str = "Unknown reason") -> Column:
    """Reason of the lowest-numbered rule that holds."""
    chain = F.when(rules[0].breaks, F.lit(rules[0].reason))
    for rule in rules[1:]:
        chain = chain.when(rule.breaks, F.lit(rule.reason))
    return chain.otherwise(F.lit(fallback))


def with_invalid_flag(df: DataFrame, rules: Sequence[Rule], name: str = "is_invalid") -> DataFrame:
    """Add the three-valued combined flag as column ``name``."""
    return df.withColumn(name, invalid_flag(rules))


def valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows whose combined flag is false."""
    return df.filter(~invalid_flag(rules))


def quarantine_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows whose combined flag is true, flagged ``is_quarantined``."""
    return df.filter(invalid_flag(rules)).withColumn(QUARANTINE_FLAG, F.lit(True))


def with_reason(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``quarantine_reason``, the first broken rule."""
    return df.withColumn(QUARANTINE_REASON, first_reason(rules))


def quarantine_records(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rejected rows with flag and reason."""
    return with_reason(quarantine_rows(df, rules), rules)


def undecided_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows whose combined flag is null: neither valid nor rejected."""
    return df.filter(invalid_flag(rules).isNull())


def outcome(rules: Sequence[Rule], valid: str = "valid", undecided: str = "undecided") -> Column:
    """Per row: ``valid``, ``undecided`` or the reason of the first broken rule."""
    flag = invalid_flag(rules)
    return F.when(flag.isNull(), F.lit(undecided)).when(~flag, F.lit(valid)).otherwise(first_reason(rules))


def outcome_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Number of rows per outcome; the counts add up to the input row count."""
    return df.groupBy(outcome(rules).alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
