SELECT source_file, min(landed_at) AS landed_at, count(*) AS documents,
    count(DISTINCT (property_id, address, coordinates, property_type, size_sqm, lot_size_sqm, rooms, construction_year, renovation_year, condition, features, energy_rating, energy_consumption_kwh_m2, transaction_history, proximity, neighborhood_metrics, market_trends)) AS distinct_documents,
    count(*) FILTER (WHERE property_id IS NULL) AS null_property_ids,
    sum(coalesce(len(transaction_history), 0)) AS sales
FROM property_docs
GROUP BY source_file
