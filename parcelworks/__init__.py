"""Property-market lakehouse on Apache Spark.

Nested property documents land as JSON files; they are ingested into a bronze
table, flattened into one row per sale, validated into valid and quarantined
rows, deduplicated into a sale fact table and a property dimension, and
summarised per borough into valuation and neighbourhood trend tables, from
which daily report histories are appended.
"""
