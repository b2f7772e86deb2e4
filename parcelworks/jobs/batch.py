"""Batch jobs over the landed tables.

Each job takes a session and the folder holding the input tables
(``property_docs``, ``json_files``, ``job_runs`` as Parquet) and returns its
result as a lazy DataFrame. Deduplicated silver results are computed in batch
here; they equal what the silver streams leave after any number of runs.
Clock-dependent jobs take ``as_of``, by default the fixed clock below, so their
results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.dates import parse_sale_date, year_bound
from parcelworks.functions.rounding import round2
from parcelworks.model import (
    DOCUMENT_COLUMNS,
    DOCUMENT_SCHEMA,
    LANDED_AT,
    QUARANTINE_REASON,
    SALES_FIELD,
    SOURCE_FILE,
)
from parcelworks.operators import audit, curate, drift, estimates, freshness, marts, price_index, quality, quantiles, reports, versions
from parcelworks.operators.reshape import flatten_structs as flatten_struct_leaves
from parcelworks.sources import json_docs
from parcelworks.sources.tables import read_parquet_table

# Clock of reproducible runs and seed of the seeded valuation update.
RUN_CLOCK = "2025-07-15 12:00:00"
SEED = 42


def property_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows: delivered documents with their file and landing time."""
    return read_parquet_table(spark, data_dir, "property_docs")


def json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON file texts, one row per file version."""
    return read_parquet_table(spark, data_dir, "json_files")


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's run log: task, start time and status per run."""
    return read_parquet_table(spark, data_dir, "job_runs")


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.flatten_properties(property_docs(spark, data_dir))


# ------------------------------------------------------------ reshaping ---


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 property leaves of every bronze row beside its untouched sales history."""
    return flatten_struct_leaves(property_docs(spark, data_dir), DOCUMENT_SCHEMA, keep=(SALES_FIELD,))


def explode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sale of every bronze row: property_id and the 6 raw sale leaves."""
    return curate.explode_sales(property_docs(spark, data_dir), parse_date=False)


def flatten_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat rows: one per sale, 31 property columns and 6 sale columns, date parsed."""
    return _flat(spark, data_dir)


def parse_transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sale date text with the date it parses to (null when not a date)."""
    sales = curate.explode_sales(property_docs(spark, data_dir), parse_date=False)
    texts = sales.select(F.col("transaction_date").alias("transaction_date_text")).distinct()
    parsed = parse_sale_date(F.col("transaction_date_text")).alias("transaction_date")
    return texts.select("transaction_date_text", parsed)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered documents (17 fields compared at every depth)."""
    return curate.distinct_rows(property_docs(spark, data_dir).select(*DOCUMENT_COLUMNS))


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct latitude with its value rounded half away from zero to 2 places."""
    lat = property_docs(spark, data_dir).select(F.col("coordinates.latitude").alias("latitude"))
    distinct = lat.filter(F.col("latitude").isNotNull()).distinct()
    return distinct.select("latitude", round2(F.col("latitude")).alias("latitude_2dp"))


# ----------------------------------------------------------- validation ---


def validation_rules(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Flat rows with the three-valued combined invalid flag."""
    return quality.with_invalid_flag(_flat(spark, data_dir), quality.property_rules(as_of))


def current_year_bound(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Each distinct construction year of the flat rows and whether it lies after the clock's year."""
    years = _flat(spark, data_dir).select("construction_year").filter(F.col("construction_year").isNotNull()).distinct()
    return years.select("construction_year", (F.col("construction_year") > year_bound(as_of)).alias("in_future"))


def valid_rows(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Flat rows that break no rule and whose size check is decided."""
    return quality.valid_rows(_flat(spark, data_dir), quality.property_rules(as_of))


def quarantine_rows(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Flat rows that break a rule, flagged as quarantined."""
    return quality.quarantine_rows(_flat(spark, data_dir), quality.property_rules(as_of))


def quarantine_reason(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Quarantine records: rejected flat rows with flag and first broken rule."""
    return quality.quarantine_records(_flat(spark, data_dir), quality.property_rules(as_of))


def undecided_rows(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Flat rows with a null size and no broken rule: neither valid nor rejected."""
    return quality.undecided_rows(_flat(spark, data_dir), quality.property_rules(as_of))


def flatten_and_validate(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Valid rows (flag false, no reason) and quarantine records in one pass."""
    return curate.flatten_and_validate(property_docs(spark, data_dir), as_of)


def validation_outcome_counts(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Flat rows per outcome: valid, undecided or the quarantine reason."""
    return quality.outcome_counts(_flat(spark, data_dir), quality.property_rules(as_of))


def transaction_facts(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Fact columns of every valid flat row (no deduplication)."""
    valid, _ = curate.split(_flat(spark, data_dir), as_of)
    return curate.transaction_facts(valid)


def property_dimension(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Property columns of every valid flat row (no deduplication)."""
    valid, _ = curate.split(_flat(spark, data_dir), as_of)
    return curate.property_dimension(valid)


# --------------------------------------------------- deduplicated silver ---


def silver_facts(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Distinct valid sale facts: what the fact table holds after any number of runs."""
    return curate.silver_facts(property_docs(spark, data_dir), as_of)


def silver_dimension(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Distinct 31-column property versions with a valid sale: the dimension table's rows."""
    return curate.silver_dimension(property_docs(spark, data_dir), as_of)


def silver_quarantine(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Distinct quarantine records (flat row, flag, reason): the quarantine table's rows."""
    return curate.silver_quarantine(property_docs(spark, data_dir), as_of)


def quarantine_reason_counts(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Distinct quarantine records per reason."""
    records = silver_quarantine(spark, data_dir, as_of)
    return records.groupBy(QUARANTINE_REASON).agg(F.count(F.lit(1)).alias("rows"))


def quarantine_reasons_by_month(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Distinct quarantine records per reason and the month they first landed: when a producer began to send bad rows."""
    return audit.quarantine_reasons_by_month(property_docs(spark, data_dir), as_of)


def borough_rejection_reasons(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Distinct quarantine records per borough and reason: which feed causes the rejections."""
    records = silver_quarantine(spark, data_dir, as_of)
    return records.groupBy("borough", QUARANTINE_REASON).agg(F.count(F.lit(1)).alias("rows"))


# ----------------------------------------------------------------- gold ---


def fact_dim_join(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Every (distinct fact, distinct dimension version) pair with equal property_id."""
    return marts.fact_dim_join(silver_facts(spark, data_dir, as_of), silver_dimension(spark, data_dir, as_of))


def borough_valuations(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Per borough: exact rounded means of sale price and stated price per m^2."""
    return marts.borough_valuations(silver_facts(spark, data_dir, as_of), silver_dimension(spark, data_dir, as_of))


def neighborhood_trends(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Per borough over dimension versions: income, density, crime means and top 2025 price."""
    return marts.neighborhood_trends(silver_dimension(spark, data_dir, as_of))


def borough_sale_counts(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Per borough: joined pairs, distinct facts and distinct properties behind the valuation."""
    return marts.borough_sale_counts(silver_facts(spark, data_dir, as_of), silver_dimension(spark, data_dir, as_of))


def borough_yearly_prices(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Per borough and sale year: exact rounded means of sale price and stated price per m^2."""
    return marts.borough_yearly_prices(silver_facts(spark, data_dir, as_of), silver_dimension(spark, data_dir, as_of))


def _valid_with_lineage(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    flat = curate.flatten_properties(property_docs(spark, data_dir), extra=(SOURCE_FILE, LANDED_AT))
    valid, _ = curate.split(flat, as_of)
    return valid


def latest_dimension_batch(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Current version of each property computed in one batch (no upsert table)."""
    return audit.latest_versions(_valid_with_lineage(spark, data_dir, as_of))


def borough_valuations_latest(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Per borough: valuation means counting each sale once, against the current property version."""
    latest = latest_dimension_batch(spark, data_dir, as_of)
    return marts.borough_valuations(silver_facts(spark, data_dir, as_of), latest)


# -------------------------------------------------------------- reports ---


def neighborhood_insights(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Insight rows of one report run over the trend summary."""
    return reports.neighborhood_insights(neighborhood_trends(spark, data_dir, as_of), as_of)


def report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per insight run of the run log: the first instant of its month."""
    return reports.run_report_months(job_runs(spark, data_dir))


def valuation_update(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Valuation rows with a randomly uplifted price and the run time."""
    return reports.valuation_update(borough_valuations(spark, data_dir, as_of), as_of)


def valuation_update_seeded(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK, seed: int = SEED) -> DataFrame:
    """Valuation rows with a seeded, reproducible uplift and the run time."""
    return reports.valuation_update(borough_valuations(spark, data_dir, as_of), as_of, seed=seed)


def update_timestamp(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Per borough: the run time stamped on its valuation row."""
    return valuation_update_seeded(spark, data_dir, as_of).select("borough", "update_timestamp")


# ---------------------------------------------------------------- audits ---


def unsold_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties delivered with no sales, which reach no silver table: deliveries, null histories, ever sold."""
    return audit.unsold_properties(property_docs(spark, data_dir))


def dimension_versions(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Properties with several dimension versions and the attributes that differ between them."""
    return audit.dimension_versions(silver_dimension(spark, data_dir, as_of))


def redelivered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents delivered more than once unchanged: copies, files, first and last landing."""
    return audit.redelivered_documents(property_docs(spark, data_dir))


def changed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties delivered in several distinct versions, the cause of repeated dimension keys."""
    return audit.changed_redeliveries(property_docs(spark, data_dir))


def invalid_date_strings(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Sale date texts that parse to no date, with the sales and valid sales carrying each."""
    return audit.invalid_date_strings(property_docs(spark, data_dir), as_of)


def late_sales_by_lag(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Distinct sale facts by calendar years between sale and first landing: why no lateness cut-off may drop rows."""
    return audit.late_sales_by_lag(property_docs(spark, data_dir), as_of)


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: landing time, documents, distinct documents, missing ids and sales."""
    return audit.bronze_file_audit(property_docs(spark, data_dir))


def quarantine_rate_by_file(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Per landed file: flat rows and how many are valid, rejected or undecided."""
    return audit.validation_by_file(property_docs(spark, data_dir), as_of)


def borough_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough texts that split one borough into several summary groups by case, spacing, hyphen or Unicode form."""
    return audit.borough_spelling_variants(property_docs(spark, data_dir))


# ------------------------------------------------------------ JSON texts ---


def json_schema_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents decoded from the current version of every landed file text."""
    return json_docs.decode_documents(json_docs.current_versions(json_files(spark, data_dir)))


def json_lines_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents decoded line by line from the current version of every ``.jsonl`` file."""
    files = json_docs.current_versions(json_files(spark, data_dir)).filter(F.col("file_path").endswith(".jsonl"))
    return json_docs.decode_json_lines(files)


def corrupt_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed file versions whose text silently yields no documents, a null row or only its first."""
    return json_docs.corrupt_files(json_files(spark, data_dir))




def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the landed documents that the fixed schema ignores or turns into null."""
    return drift.schema_drift(json_docs.current_versions(json_files(spark, data_dir)))


def report_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful report run: the refresh it was built on and the delivered files it missed."""
    return freshness.report_freshness(property_docs(spark, data_dir), job_runs(spark, data_dir))


def borough_price_quantiles(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Per borough: exact percentiles of sale price and stated price per m^2, which a few wrong prices cannot distort."""
    return quantiles.borough_price_quantiles(silver_facts(spark, data_dir, as_of), silver_dimension(spark, data_dir, as_of))


def repeat_sales_index(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Per borough and year: a price index from repeated sales of the same property, 2003 being 100."""
    return price_index.repeat_sales_index(silver_facts(spark, data_dir, as_of), silver_dimension(spark, data_dir, as_of))


def sale_price_estimates(spark: SparkSession, data_dir: str, split: str = "2022-01-01", as_of: str = RUN_CLOCK) -> DataFrame:
    """Every sale from ``split`` on beside the price estimated from what was known before."""
    return estimates.sale_price_estimates(silver_facts(spark, data_dir, as_of), silver_dimension(spark, data_dir, as_of), split)


def sales_with_version_at_landing(spark: SparkSession, data_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Each distinct sale fact with the property version that was current when it first landed."""
    flat = curate.flatten_properties(property_docs(spark, data_dir), extra=(SOURCE_FILE, LANDED_AT))
    return versions.sales_with_version(quality.valid_rows(flat, quality.property_rules(as_of)))
