"""A document mix with given shares per source, language and topic, by iterative proportional fitting.

Token counts per combination of the mixed columns are raked: in turn for every
column, the weights of each of its values are scaled to that value's target
share, until all shares hold together. Documents are then sampled with the
probability that their combination's weight asks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.sources.tables import materialize

#: Up to so many combinations, their rates are sent to every task; beyond, both sides are shuffled.
SMALL_TABLE = 100_000


def tempered_shares(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Target shares of the values of ``column``: their own share of tokens to the power ``exponent``, scaled to 1 in sum."""
    own = cells.groupBy(column).agg(F.pow(F.sum("tokens"), exponent).alias("share"))
    return own.crossJoin(F.broadcast(own.agg(F.sum("share").alias("all")))).select(column, (F.col("share") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float, most_sweeps: int) -> DataFrame:
    """``cells`` with a ``weight`` each, summing to 1, whose sums per value come within ``tolerance`` of the target shares."""
    cells = materialize(cells.withColumn("weight", F.col("tokens").cast("double")))
    for _ in range(most_sweeps):
        for column, shares in targets.items():
            sums = cells.groupBy(F.col(column).alias("value")).agg(F.sum("weight").alias("sum"))
            factor = sums.join(shares.select(F.col(column).alias("target"), "share"), F.col("value").eqNullSafe(F.col("target")))
            factor = factor.select("value", (F.col("share") / F.col("sum")).alias("factor"))
            cells = cells.join(factor, F.col(column).eqNullSafe(F.col("value"))).drop("value")
            cells = cells.withColumn("weight", F.col("weight") * F.col("factor"))
            cells = cells.withColumn(f"off_{column}", F.abs(F.col("factor") - 1)).drop("factor")
        drift = [f"off_{c}" for c in targets]
        cells = materialize(cells.withColumn("off", F.greatest(*drift, F.lit(0.0))).drop(*drift))
        furthest = cells.agg(F.max("off")).first()[0]
        cells = cells.drop("off")
        if furthest is None or furthest <= tolerance:
            break
    return cells


def mix(
    docs: DataFrame,
    mixed: dict[str, Column],
    tokens: Column,
    id_column: str = "doc_id",
    targets: dict[str, DataFrame] | None = None,
    exponent: float = 0.9,
    seed: int = 0,
    tolerance: float = 1e-3,
    most_sweeps: int = 30,
) -> DataFrame:
    """The sampled rows of ``docs``, all columns kept, and ``sampling_rate`` (replaced if there is one).

    ``mixed`` names the columns to balance and how to get them; ``tokens`` is
    each row's weight. ``targets`` gives a table of values and shares (columns:
    the name, ``share``) for each; by default shares are tempered by
    ``exponent``, which lifts rare values. Rates are as high as they can be
    while the expected shares are right, so the combination most asked for is
    kept whole. Null is a value like any other. The draw depends on id and
    seed alone, so rows of one id stay or go together. Rows without tokens
    get the rate of their combination, or 1 if nothing in it has tokens.
    """
    names = {f"mixed_{i}_": column for i, column in enumerate(mixed.values())}
    spread = F.xxhash64(id_column, F.lit(seed))
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "sampling_rate")).alias("row"), spread.alias("spread"), tokens.cast("long").alias("tokens"), *(c.alias(n) for n, c in names.items()))
    cells = materialize(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"))
    shares = {n: targets[m].select(F.col(m).alias(n), "share") if targets else tempered_shares(cells, n, exponent) for n, m in zip(names, mixed, strict=True)}
    raked = rake(cells, shares, tolerance, most_sweeps).withColumn("ratio", F.col("weight") / F.col("tokens"))
    highest = raked.agg(F.max("ratio")).first()[0] or 1.0
    rates = raked.select(*(F.col(n).alias(f"{n}of") for n in names), (F.col("ratio") / highest).alias("rate"))
    if rates.count() <= SMALL_TABLE:
        rates = F.broadcast(rates)
    same = reduce(Column.__and__, (F.col(n).eqNullSafe(F.col(f"{n}of")) for n in names))
    drawn = rows.drop("tokens").join(rates, same, "left").withColumn("rate", F.coalesce("rate", F.lit(1.0)))
    drawn = drawn.filter(F.pmod("spread", F.lit(1 << 52)) / float(1 << 52) < F.col("rate"))
    return drawn.select("row.*", F.col("rate").alias("sampling_rate"))
