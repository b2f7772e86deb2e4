"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``sql/<name>.sql`` file is named for what it computes and reads the
input tables as views under their own names (``property_docs``,
``job_runs``). A file starting with ``-- include: <file>`` is prefixed with
that file, a ``WITH`` list of shared intermediate relations. The tests run
these against DuckDB and compare with the Spark jobs; the SQL takes the run
clock 2025-07-15 12:00:00 and seed 42 that the jobs use by default.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> file computing its result.
QUERY_SQL = {
    "flatten_structs": "property_leaves",
    "explode_transactions": "exploded_sales",
    "flatten_properties": "flat_rows",
    "parse_transaction_date": "sale_date_texts",
    "distinct_rows": "distinct_documents",
    "round_measures": "latitude_rounding",
    "validation_rules": "flag_invalid_rows",
    "current_year_bound": "construction_year_bound",
    "valid_rows": "valid_flat_rows",
    "quarantine_rows": "flagged_rejected_rows",
    "quarantine_reason": "quarantine_records",
    "undecided_rows": "undecided_flat_rows",
    "flatten_and_validate": "valid_and_rejected_rows",
    "validation_outcome_counts": "outcome_counts",
    "transaction_facts": "valid_sale_facts",
    "property_dimension": "valid_property_rows",
    "stream_dedup_facts": "distinct_sale_facts",
    "stream_dedup_dimension": "distinct_property_versions",
    "stream_dedup_quarantine": "distinct_quarantine_records",
    "partitioned_stream_sink": "distinct_quarantine_records",
    "quarantine_reason_counts": "distinct_quarantine_reason_counts",
    "streaming_quarantine_counts": "distinct_quarantine_reason_counts",
    "fact_dim_join": "fact_version_pairs",
    "borough_valuations": "borough_valuation_means",
    "streaming_gold_valuations": "borough_valuation_means",
    "table_refresh_sink": "borough_valuation_means",
    "neighborhood_trends": "borough_trend_measures",
    "streaming_gold_trends": "borough_trend_measures",
    "borough_sale_counts": "borough_pair_counts",
    "neighborhood_insights": "month_insights",
    "insight_report_task": "month_insights",
    "table_append_sink": "month_insights_twice",
    "valuation_update_seeded": "seeded_valuation_update",
    "update_timestamp": "valuation_run_times",
    "late_sales_by_lag": "late_fact_lags",
    "invalid_date_strings": "unparsed_date_texts",
    "unsold_properties": "unsold_property_deliveries",
    "redelivered_documents": "repeated_documents",
    "changed_redeliveries": "changed_document_versions",
    "bronze_file_audit": "file_delivery_audit",
    "borough_spelling_variants": "borough_name_variants",
    "dimension_versions": "differing_version_attributes",
    "table_batch_scan": "bronze_rows",
    "stream_table_sink": "bronze_rows",
    "table_stream_scan": "bronze_rows_after_cutoff",
    "report_month": "insight_run_months",
    "silver_refresh": "silver_table_sizes",
    "gold_refresh": "gold_table_sizes",
    "refresh_after_restart": "restart_table_sizes",
    "daily_reports": "daily_report_sizes",
    "layer_table_properties": "layer_tables",
    "report_history_runs": "insight_history",
    "valuation_history_runs": "valuation_history",
    "borough_yearly_prices": "borough_year_means",
    "report_freshness": "report_file_coverage",
    "borough_price_quantiles": "borough_price_percentiles",
    "quarantine_rate_by_file": "file_validation_outcomes",
    "borough_rejection_reasons": "borough_reason_counts",
    "silver_rebuild_equivalence": "no_silver_surplus",
}


def load_sql(name: str) -> str:
    """Text of ``sql/<name>.sql`` with its include expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- include:"):
        prefix = first.split(":", 1)[1].strip()
        return (SQL_DIR / prefix).read_text() + "\n" + rest
    return text


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB SQL."""
    return {query: load_sql(name) for query, name in QUERY_SQL.items()}
