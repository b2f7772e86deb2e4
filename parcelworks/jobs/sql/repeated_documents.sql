SELECT property_id, count(*) AS copies, count(DISTINCT source_file) AS files,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM property_docs
GROUP BY property_id, address, coordinates, property_type, size_sqm, lot_size_sqm, rooms, construction_year, renovation_year, condition, features, energy_rating, energy_consumption_kwh_m2, transaction_history, proximity, neighborhood_metrics, market_trends
HAVING count(*) >= 2
