SELECT property_id, address.street AS street, address.postal_code AS postal_code, address.borough AS borough,
    coordinates.latitude AS latitude, coordinates.longitude AS longitude, property_type, size_sqm, lot_size_sqm,
    rooms.bedrooms AS bedrooms, rooms.bathrooms AS bathrooms, rooms.total_rooms AS total_rooms,
    construction_year, renovation_year, condition, features.balcony AS balcony, features.elevator AS elevator,
    features.heating_type AS heating_type, features.parking AS parking, energy_rating, energy_consumption_kwh_m2,
    proximity.public_transport_m AS public_transport_m, proximity.schools_m AS schools_m, proximity.parks_m AS parks_m,
    neighborhood_metrics.median_income_eur AS median_income_eur,
    neighborhood_metrics.population_density_per_sqm AS population_density_per_sqm,
    neighborhood_metrics.crime_rate_per_1000 AS crime_rate_per_1000,
    market_trends.avg_price_per_sqm_2003_eur AS avg_price_per_sqm_2003_eur,
    market_trends.avg_price_per_sqm_2025_eur AS avg_price_per_sqm_2025_eur,
    market_trends.cap_rate_percent AS cap_rate_percent, market_trends.rental_yield_percent AS rental_yield_percent,
    transaction_history
FROM property_docs
