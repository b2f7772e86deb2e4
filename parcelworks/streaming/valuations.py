"""Borough valuations maintained incrementally, exactly once, as silver rows stream in.

The valuation of borough b is a sum over properties p of ``n(p, b) * S(p)``:
``S(p)`` are the mergeable parts (exact decimal sums and counts) of p's sale
facts and ``n(p, b)`` is the number of p's dimension versions in b. Three
tables hold what each micro-batch added, in a partition of its own:

* ``gold_fact_parts``: per property, what the batch adds to ``S(p)``;
* ``gold_version_counts``: per (property, borough), what it adds to ``n(p, b)``;
* ``gold_valuation_parts``: per borough, what it adds to the sum.

State is the sum over partitions and nothing is ever rewritten in place. A
batch reads only partitions of earlier batches and its own, so one that stopped
anywhere is repeated with the same result: it replaces its own partitions. No
step forms fact-version pairs or gathers a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parcelworks.functions.rounding import MeanParts
from parcelworks.model import DIMENSION, FACTS, GROUP_KEY, VALUATIONS, TableSpec
from parcelworks.sources.tables import Lakehouse, create_table, refresh_table
from parcelworks.streaming.runner import BATCH, start_foreach_batch, write_batch

PRICE = MeanParts("price")
PER_SQM = MeanParts("sqm")
PART_TYPES = PRICE.types | PER_SQM.types

FACT_PARTS = TableSpec("gold_fact_parts", partition_by=(BATCH,))
VERSION_COUNTS = TableSpec("gold_version_counts", partition_by=(BATCH,))
BOROUGH_PARTS = TableSpec("gold_valuation_parts", partition_by=(BATCH,))


def _schema(keys: list[str], values: dict[str, T.DataType]) -> T.StructType:
    types = dict.fromkeys(keys, T.StringType()) | values | {BATCH: T.LongType()}
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


SCHEMAS = {
    FACT_PARTS: _schema(["property_id"], PART_TYPES),
    VERSION_COUNTS: _schema(["property_id", GROUP_KEY], {"versions": T.LongType()}),
    BOROUGH_PARTS: _schema([GROUP_KEY], PART_TYPES),
}


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(*PRICE.merge(), *PER_SQM.merge())


def apply_batch(lake: Lakehouse, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of new facts (``kind`` 'fact') and versions ('version') into the valuations."""
    spark = batch.sparkSession
    for spec, schema in SCHEMAS.items():
        create_table(spark, lake.table(spec), schema, spec)
    facts, versions, boroughs = map(lake.table, SCHEMAS)

    new_facts = batch.filter(F.col("kind") == "fact").groupBy("property_id")
    prices = PRICE.partial(F.col("sale_price_eur")) + PER_SQM.partial(F.col("transaction_price_per_sqm_eur"))
    write_batch(new_facts.agg(*prices), facts, batch_id)
    new_versions = batch.filter(F.col("kind") == "version").groupBy("property_id", GROUP_KEY)
    write_batch(new_versions.agg(F.count(F.lit(1)).alias("versions")), versions, batch_id)

    # With dn and dS added, n * S grows by dn * (S + dS) + n * dS.
    now, earlier = F.col(BATCH) == batch_id, F.col(BATCH) < batch_id
    added_facts, added_versions = spark.table(facts).filter(now), spark.table(versions).filter(now)
    all_facts = spark.table(facts).filter(now | earlier).join(added_versions.select("property_id"), "property_id", "left_semi")
    old_versions = spark.table(versions).filter(earlier).join(added_facts.select("property_id"), "property_id", "left_semi")
    old_versions = old_versions.groupBy("property_id", GROUP_KEY).agg(F.sum("versions").alias("versions"))
    columns = [GROUP_KEY, "versions", *PART_TYPES]
    grown = added_versions.join(_merged(all_facts, "property_id"), "property_id").select(*columns)
    grown = grown.unionByName(old_versions.join(added_facts, "property_id").select(*columns))
    weighted = grown.select(GROUP_KEY, *(c for p in (PRICE, PER_SQM) for c in p.weighted(F.col("versions"))))
    write_batch(_merged(weighted, GROUP_KEY), boroughs, batch_id)

    refresh_table(finish(_merged(spark.table(boroughs).filter(now | earlier), GROUP_KEY)), lake.table(VALUATIONS), VALUATIONS)


def finish(borough_parts: DataFrame) -> DataFrame:
    """The valuation summary from per-borough parts (a borough with no priced pair has null means)."""
    return borough_parts.select(
        GROUP_KEY,
        PRICE.finish().alias("avg_sale_price_eur"),
        PER_SQM.finish().alias("avg_price_per_sqm_eur"),
    )


def silver_rows(lake: Lakehouse) -> DataFrame:
    """New fact and version rows of the silver tables, reduced to what the valuation needs."""
    reader = lake.stream_reader()
    facts = reader.table(lake.table(FACTS)).select(
        F.lit("fact").alias("kind"),
        "property_id",
        F.lit(None).cast("string").alias(GROUP_KEY),
        "sale_price_eur",
        "transaction_price_per_sqm_eur",
    )
    versions = reader.table(lake.table(DIMENSION)).select(
        F.lit("version").alias("kind"),
        "property_id",
        GROUP_KEY,
        F.lit(None).cast("double").alias("sale_price_eur"),
        F.lit(None).cast("double").alias("transaction_price_per_sqm_eur"),
    )
    return reduce(DataFrame.unionByName, [facts, versions])


def start_incremental_valuations(lake: Lakehouse, checkpoint: str = "gold_valuations_incremental") -> StreamingQuery:
    """One run of the stream folding new silver rows into ``go_property_valuations``."""
    return start_foreach_batch(silver_rows(lake), lake.checkpoint(checkpoint), lambda b, i: apply_batch(lake, b, i))
