"""Borough summaries over the silver fact and dimension tables.

The dimension key is not unique: a property redelivered with a changed
attribute has one row per version, and every version pairs with each of the
property's sales. The valuation summary therefore counts a sale once per
version. Rather than materialising those pairs, facts are pre-aggregated per
property (exact decimal sums and counts) and joined to the dimension's
version counts per (property_id, borough): both join sides hold at most one
row per key and borough, so the join is linear in the number of properties
however many facts or versions share a key (an empty property id shared by a
large share of all rows stays one row on each side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.rounding import MeanParts, exact_mean, round2
from parcelworks.model import FACT_COLUMNS, GROUP_KEY, PROPERTY_COLUMNS

_PRICE = MeanParts("_price")
_PER_SQM = MeanParts("_sqm")

#: Facts, or versions, of one property that are paired as one block.
BLOCK = 1_000


def fact_dim_join(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """Every matching (fact, dimension version) pair on exact property_id text.

    Columns: the 7 fact columns, then the 30 other dimension columns. Null ids
    never match. The rows of a hot id take little space but make very many
    pairs, so they are cut into blocks, and each pair of blocks is joined on its own.
    """
    others = [c for c in PROPERTY_COLUMNS if c != "property_id"]
    facts, dims = facts.select(*FACT_COLUMNS), dims.select(*PROPERTY_COLUMNS)
    sizes = _block_counts(facts, "_fact_blocks").join(_block_counts(dims, "_version_blocks"), "property_id")
    hot = F.broadcast(sizes.filter((F.col("_fact_blocks") > 1) | (F.col("_version_blocks") > 1)))
    left = _in_blocks(facts, hot, own="_fact_block", other="_version_block")
    right = _in_blocks(dims, hot, own="_version_block", other="_fact_block")
    return left.join(right, ["property_id", "_fact_block", "_version_block"]).select(*FACT_COLUMNS, *others)


def _block_counts(rows: DataFrame, name: str) -> DataFrame:
    """Per property_id: the number of blocks its rows are cut into."""
    return rows.groupBy("property_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))


def _in_blocks(rows: DataFrame, hot: DataFrame, own: str, other: str) -> DataFrame:
    """Each row in one block of its own side, once for every block of the other side."""
    own_blocks, other_blocks = (F.coalesce(f"{name}s", F.lit(1)) for name in (own, other))
    placed = rows.join(hot, "property_id", "left").withColumn(own, F.pmod(F.xxhash64(*rows.columns), own_blocks).cast("int"))
    return placed.select(*rows.columns, own, F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(other))


def _fact_sums(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per property_id (and ``by`` keys): mergeable parts of the price and price-per-m^2 means."""
    return facts.groupBy("property_id", *by).agg(
        *_PRICE.partial(F.col("sale_price_eur")),
        *_PER_SQM.partial(F.col("transaction_price_per_sqm_eur")),
    )


def _version_counts(dims: DataFrame) -> DataFrame:
    """Per (property_id, borough): how many dimension versions carry that borough."""
    return dims.groupBy("property_id", GROUP_KEY).agg(F.count(F.lit(1)).alias("_versions"))


def borough_valuations(facts: DataFrame, dims: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per borough: mean sale price and mean stated price per m^2 over fact-version pairs.

    Each property's fact sums count once per version in the borough, which is
    the mean over all pairs without forming them. ``by`` names further fact
    columns to group on (for example a sale year). Means are exact decimal
    means rounded half away from zero to 2 places; nulls are skipped and a NaN
    makes the mean NaN.
    """
    joined = _version_counts(dims).join(_fact_sums(facts, by), on="property_id", how="inner")
    versions = F.col("_versions")
    weighted = joined.select(GROUP_KEY, *by, *_PRICE.weighted(versions), *_PER_SQM.weighted(versions))
    summed = weighted.groupBy(GROUP_KEY, *by).agg(*_PRICE.merge(), *_PER_SQM.merge())
    return summed.select(
        GROUP_KEY,
        *by,
        _PRICE.finish().alias("avg_sale_price_eur"),
        _PER_SQM.finish().alias("avg_price_per_sqm_eur"),
    )


def borough_yearly_prices(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """Per borough and sale year: the valuation means, giving the trend summary a time axis.

    Sales with no parsable date form the null year of their borough.
    """
    dated = facts.withColumn("sale_year", F.year("transaction_date"))
    return borough_valuations(dated, dims, by=("sale_year",))


def borough_sale_counts(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """Per borough: joined pairs, distinct facts and distinct properties behind the valuation."""
    fact_counts = facts.groupBy("property_id").agg(F.count(F.lit(1)).alias("_facts"))
    joined = _version_counts(dims).join(fact_counts, on="property_id", how="inner")
    return joined.groupBy(GROUP_KEY).agg(
        F.sum(F.col("_versions") * F.col("_facts")).alias("joined_rows"),
        F.sum("_facts").alias("distinct_facts"),
        F.count(F.lit(1)).alias("distinct_properties"),
    )


def neighborhood_trends(dims: DataFrame) -> DataFrame:
    """Per borough over dimension versions: three rounded means and the rounded maximum 2025 price."""
    return dims.groupBy(GROUP_KEY).agg(
        exact_mean(F.col("median_income_eur")).alias("avg_median_income_eur"),
        exact_mean(F.col("population_density_per_sqm")).alias("avg_population_density_per_sqm"),
        exact_mean(F.col("crime_rate_per_1000")).alias("avg_crime_rate_per_1000"),
        round2(F.max("avg_price_per_sqm_2025_eur")).alias("max_avg_price_per_sqm_2025_eur"),
    )
