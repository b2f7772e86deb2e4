SELECT * FROM (VALUES ('si_quarantine_records', 0, 0), ('si_fact_transaction', 0, 0), ('si_dim_properties', 0, 0)) AS t(table_name, streamed_only, rebuilt_only)
