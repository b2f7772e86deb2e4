-- The six pipeline tables with the comment and quality property each carries.
SELECT * FROM (VALUES
    ('br_properties', 'Raw property data in bronze layer (streaming via Auto Loader)', 'bronze'),
    ('si_quarantine_records', 'Quarantine records for silver layer', 'silver'),
    ('si_fact_transaction', 'Transaction fact table', 'silver'),
    ('si_dim_properties', 'Property dimension table', 'silver'),
    ('go_property_valuations', 'Aggregated property valuations in gold layer', 'gold'),
    ('go_neighborhood_trends', 'Neighborhood trends in gold layer', 'gold')
) AS t(table_name, comment, quality)
