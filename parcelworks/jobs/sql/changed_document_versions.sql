SELECT property_id, count(*) AS versions, min(first_landed) AS first_landed_at, max(last_landed) AS last_landed_at
FROM (
    SELECT property_id, min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM property_docs
    WHERE property_id IS NOT NULL
    GROUP BY property_id, address, coordinates, property_type, size_sqm, lot_size_sqm, rooms, construction_year, renovation_year, condition, features, energy_rating, energy_consumption_kwh_m2, transaction_history, proximity, neighborhood_metrics, market_trends
)
GROUP BY property_id
HAVING count(*) >= 2
