-- include: silver_rows.sql
SELECT property_id, count(*) AS versions,
    list_filter([
        CASE WHEN count(DISTINCT avg_price_per_sqm_2003_eur) + (CASE WHEN count(avg_price_per_sqm_2003_eur) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'avg_price_per_sqm_2003_eur' END,
        CASE WHEN count(DISTINCT avg_price_per_sqm_2025_eur) + (CASE WHEN count(avg_price_per_sqm_2025_eur) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'avg_price_per_sqm_2025_eur' END,
        CASE WHEN count(DISTINCT balcony) + (CASE WHEN count(balcony) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'balcony' END,
        CASE WHEN count(DISTINCT bathrooms) + (CASE WHEN count(bathrooms) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'bathrooms' END,
        CASE WHEN count(DISTINCT bedrooms) + (CASE WHEN count(bedrooms) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'bedrooms' END,
        CASE WHEN count(DISTINCT borough) + (CASE WHEN count(borough) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'borough' END,
        CASE WHEN count(DISTINCT cap_rate_percent) + (CASE WHEN count(cap_rate_percent) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'cap_rate_percent' END,
        CASE WHEN count(DISTINCT condition) + (CASE WHEN count(condition) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'condition' END,
        CASE WHEN count(DISTINCT construction_year) + (CASE WHEN count(construction_year) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'construction_year' END,
        CASE WHEN count(DISTINCT crime_rate_per_1000) + (CASE WHEN count(crime_rate_per_1000) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'crime_rate_per_1000' END,
        CASE WHEN count(DISTINCT elevator) + (CASE WHEN count(elevator) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'elevator' END,
        CASE WHEN count(DISTINCT energy_consumption_kwh_m2) + (CASE WHEN count(energy_consumption_kwh_m2) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'energy_consumption_kwh_m2' END,
        CASE WHEN count(DISTINCT energy_rating) + (CASE WHEN count(energy_rating) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'energy_rating' END,
        CASE WHEN count(DISTINCT heating_type) + (CASE WHEN count(heating_type) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'heating_type' END,
        CASE WHEN count(DISTINCT latitude) + (CASE WHEN count(latitude) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'latitude' END,
        CASE WHEN count(DISTINCT longitude) + (CASE WHEN count(longitude) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'longitude' END,
        CASE WHEN count(DISTINCT lot_size_sqm) + (CASE WHEN count(lot_size_sqm) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'lot_size_sqm' END,
        CASE WHEN count(DISTINCT median_income_eur) + (CASE WHEN count(median_income_eur) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'median_income_eur' END,
        CASE WHEN count(DISTINCT parking) + (CASE WHEN count(parking) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'parking' END,
        CASE WHEN count(DISTINCT parks_m) + (CASE WHEN count(parks_m) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'parks_m' END,
        CASE WHEN count(DISTINCT population_density_per_sqm) + (CASE WHEN count(population_density_per_sqm) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'population_density_per_sqm' END,
        CASE WHEN count(DISTINCT postal_code) + (CASE WHEN count(postal_code) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'postal_code' END,
        CASE WHEN count(DISTINCT property_type) + (CASE WHEN count(property_type) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'property_type' END,
        CASE WHEN count(DISTINCT public_transport_m) + (CASE WHEN count(public_transport_m) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'public_transport_m' END,
        CASE WHEN count(DISTINCT renovation_year) + (CASE WHEN count(renovation_year) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'renovation_year' END,
        CASE WHEN count(DISTINCT rental_yield_percent) + (CASE WHEN count(rental_yield_percent) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'rental_yield_percent' END,
        CASE WHEN count(DISTINCT schools_m) + (CASE WHEN count(schools_m) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'schools_m' END,
        CASE WHEN count(DISTINCT size_sqm) + (CASE WHEN count(size_sqm) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'size_sqm' END,
        CASE WHEN count(DISTINCT street) + (CASE WHEN count(street) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'street' END,
        CASE WHEN count(DISTINCT total_rooms) + (CASE WHEN count(total_rooms) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'total_rooms' END
    ], lambda x: x IS NOT NULL) AS differing_columns
FROM dims
GROUP BY property_id
HAVING count(*) >= 2
