-- include: silver_rows.sql
SELECT borough, quarantine_reason, count(*) AS rows FROM (SELECT DISTINCT property_id, street, postal_code, borough, latitude, longitude, property_type, size_sqm, lot_size_sqm, bedrooms, bathrooms, total_rooms, construction_year, renovation_year, condition, balcony, elevator, heating_type, parking, energy_rating, energy_consumption_kwh_m2, public_transport_m, schools_m, parks_m, median_income_eur, population_density_per_sqm, crime_rate_per_1000, avg_price_per_sqm_2003_eur, avg_price_per_sqm_2025_eur, cap_rate_percent, rental_yield_percent, transaction_id, sale_price_eur, transaction_date, price_per_sqm_eur, interest_rate_percent, demand_index, quarantine_reason FROM rejected) GROUP BY borough, quarantine_reason
