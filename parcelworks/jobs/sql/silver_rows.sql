-- Flat rows, rule flags, valid rows, distinct facts, distinct dimension versions
-- and their pairs, computed from property_docs with the run clock 2025-07-15
-- (construction years after 2025 are in the future).
WITH flat AS (
    SELECT
        property_id,
        address.street AS street,
        address.postal_code AS postal_code,
        address.borough AS borough,
        coordinates.latitude AS latitude,
        coordinates.longitude AS longitude,
        property_type,
        size_sqm,
        lot_size_sqm,
        rooms.bedrooms AS bedrooms,
        rooms.bathrooms AS bathrooms,
        rooms.total_rooms AS total_rooms,
        construction_year,
        renovation_year,
        condition,
        features.balcony AS balcony,
        features.elevator AS elevator,
        features.heating_type AS heating_type,
        features.parking AS parking,
        energy_rating,
        energy_consumption_kwh_m2,
        proximity.public_transport_m AS public_transport_m,
        proximity.schools_m AS schools_m,
        proximity.parks_m AS parks_m,
        neighborhood_metrics.median_income_eur AS median_income_eur,
        neighborhood_metrics.population_density_per_sqm AS population_density_per_sqm,
        neighborhood_metrics.crime_rate_per_1000 AS crime_rate_per_1000,
        market_trends.avg_price_per_sqm_2003_eur AS avg_price_per_sqm_2003_eur,
        market_trends.avg_price_per_sqm_2025_eur AS avg_price_per_sqm_2025_eur,
        market_trends.cap_rate_percent AS cap_rate_percent,
        market_trends.rental_yield_percent AS rental_yield_percent,
        t.transaction_id AS transaction_id,
        t.sale_price_eur AS sale_price_eur,
        CASE WHEN regexp_matches(t.transaction_date, '(?s)^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?\s*$')
            THEN try_strptime(
                regexp_extract(t.transaction_date, '^\s*([0-9]{4})', 1) || '-'
                || lpad(coalesce(nullif(regexp_extract(t.transaction_date, '^\s*[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-'
                || lpad(coalesce(nullif(regexp_extract(t.transaction_date, '^\s*[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0'),
                '%Y-%m-%d')::DATE
        END AS transaction_date,
        t.price_per_sqm_eur AS price_per_sqm_eur,
        t.market_conditions.interest_rate_percent AS interest_rate_percent,
        t.market_conditions.demand_index AS demand_index,
        t.transaction_date AS transaction_date_text,
        source_file,
        landed_at
    FROM (SELECT *, unnest(transaction_history) AS t FROM property_docs)
),
checked AS (
    SELECT *,
        (construction_year IS NULL) AS r1,
        (construction_year < 1960) AS r2,
        (construction_year > 2025) AS r3,
        (sale_price_eur IS NULL OR sale_price_eur <= 0) AS r4,
        (price_per_sqm_eur IS NULL OR price_per_sqm_eur <= 0) AS r5,
        (property_id IS NULL) AS r6,
        (size_sqm <= 0) AS r7
    FROM flat
),
judged AS (
    SELECT *,
        (r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7) AS is_invalid,
        CASE
            WHEN r1 THEN 'Missing construction year'
            WHEN r2 THEN 'Construction year too old'
            WHEN r3 THEN 'Construction year in the future'
            WHEN r4 THEN 'Invalid or missing sale price'
            WHEN r5 THEN 'Invalid or missing price per sqm'
            WHEN r6 THEN 'Missing property ID'
            WHEN r7 THEN 'Invalid size'
        END AS quarantine_reason
    FROM checked
),
valid AS (
    SELECT * FROM judged WHERE is_invalid = false
),
rejected AS (
    SELECT * FROM judged WHERE is_invalid = true
),
facts AS (
    SELECT DISTINCT property_id, transaction_id, sale_price_eur, transaction_date,
        price_per_sqm_eur AS transaction_price_per_sqm_eur, interest_rate_percent, demand_index
    FROM valid
),
dims AS (
    SELECT DISTINCT property_id, street, postal_code, borough, latitude, longitude, property_type, size_sqm,
        lot_size_sqm, bedrooms, bathrooms, total_rooms, construction_year, renovation_year, condition, balcony,
        elevator, heating_type, parking, energy_rating, energy_consumption_kwh_m2, public_transport_m, schools_m,
        parks_m, median_income_eur, population_density_per_sqm, crime_rate_per_1000, avg_price_per_sqm_2003_eur,
        avg_price_per_sqm_2025_eur, cap_rate_percent, rental_yield_percent
    FROM valid
),
pairs AS (
    SELECT f.*, d.* EXCLUDE (property_id) FROM facts f JOIN dims d ON f.property_id = d.property_id
),
valuations AS (
    SELECT borough,
        CASE WHEN count(sale_price_eur) = 0 THEN NULL
             WHEN bool_or(NOT isfinite(sale_price_eur)) THEN avg(sale_price_eur)
             ELSE sign(sum(CASE WHEN isfinite(sale_price_eur::DOUBLE) THEN sale_price_eur::DECIMAL(38,8) END))::DOUBLE
                * ((200 * CAST(abs(sum(CASE WHEN isfinite(sale_price_eur::DOUBLE) THEN sale_price_eur::DECIMAL(38,8) END)) * 100000000 AS HUGEINT)
                    + count(sale_price_eur) * 100000000) // (2 * count(sale_price_eur) * 100000000))::DOUBLE / 100
        END AS avg_sale_price_eur,
        CASE WHEN count(transaction_price_per_sqm_eur) = 0 THEN NULL
             WHEN bool_or(NOT isfinite(transaction_price_per_sqm_eur)) THEN avg(transaction_price_per_sqm_eur)
             ELSE sign(sum(CASE WHEN isfinite(transaction_price_per_sqm_eur::DOUBLE) THEN transaction_price_per_sqm_eur::DECIMAL(38,8) END))::DOUBLE
                * ((200 * CAST(abs(sum(CASE WHEN isfinite(transaction_price_per_sqm_eur::DOUBLE) THEN transaction_price_per_sqm_eur::DECIMAL(38,8) END)) * 100000000 AS HUGEINT)
                    + count(transaction_price_per_sqm_eur) * 100000000)
                   // (2 * count(transaction_price_per_sqm_eur) * 100000000))::DOUBLE / 100
        END AS avg_price_per_sqm_eur
    FROM pairs
    GROUP BY borough
),
trends AS (
    SELECT borough,
        CASE WHEN count(median_income_eur) = 0 THEN NULL
             ELSE sign(sum(CASE WHEN isfinite(median_income_eur::DOUBLE) THEN median_income_eur::DECIMAL(38,8) END))::DOUBLE
                * ((200 * CAST(abs(sum(CASE WHEN isfinite(median_income_eur::DOUBLE) THEN median_income_eur::DECIMAL(38,8) END)) * 100000000 AS HUGEINT)
                    + count(median_income_eur) * 100000000) // (2 * count(median_income_eur) * 100000000))::DOUBLE / 100
        END AS avg_median_income_eur,
        CASE WHEN count(population_density_per_sqm) = 0 THEN NULL
             ELSE sign(sum(CASE WHEN isfinite(population_density_per_sqm::DOUBLE) THEN population_density_per_sqm::DECIMAL(38,8) END))::DOUBLE
                * ((200 * CAST(abs(sum(CASE WHEN isfinite(population_density_per_sqm::DOUBLE) THEN population_density_per_sqm::DECIMAL(38,8) END)) * 100000000 AS HUGEINT)
                    + count(population_density_per_sqm) * 100000000)
                   // (2 * count(population_density_per_sqm) * 100000000))::DOUBLE / 100
        END AS avg_population_density_per_sqm,
        CASE WHEN count(crime_rate_per_1000) = 0 THEN NULL
             WHEN bool_or(NOT isfinite(crime_rate_per_1000)) THEN avg(crime_rate_per_1000)
             ELSE sign(sum(CASE WHEN isfinite(crime_rate_per_1000::DOUBLE) THEN crime_rate_per_1000::DECIMAL(38,8) END))::DOUBLE
                * ((200 * CAST(abs(sum(CASE WHEN isfinite(crime_rate_per_1000::DOUBLE) THEN crime_rate_per_1000::DECIMAL(38,8) END)) * 100000000 AS HUGEINT)
                    + count(crime_rate_per_1000) * 100000000) // (2 * count(crime_rate_per_1000) * 100000000))::DOUBLE / 100
        END AS avg_crime_rate_per_1000,
        CASE WHEN max(avg_price_per_sqm_2025_eur) IS NULL OR NOT isfinite(max(avg_price_per_sqm_2025_eur))
             THEN max(avg_price_per_sqm_2025_eur)
             ELSE round(CAST(CAST(max(avg_price_per_sqm_2025_eur) AS VARCHAR) AS DECIMAL(38,12)), 2)::DOUBLE
        END AS max_avg_price_per_sqm_2025_eur
    FROM dims
    GROUP BY borough
),
insights AS (
    SELECT borough, TIMESTAMP '2025-07-01 00:00:00' AS report_month,
        CASE WHEN max(avg_median_income_eur) IS NULL OR NOT isfinite(max(avg_median_income_eur))
             THEN max(avg_median_income_eur)
             ELSE round(CAST(CAST(max(avg_median_income_eur) AS VARCHAR) AS DECIMAL(38,12)), 2)::DOUBLE
        END AS max_median_income_eur,
        CASE WHEN count(avg_population_density_per_sqm) = 0 THEN NULL
             WHEN bool_or(NOT isfinite(avg_population_density_per_sqm)) THEN avg(avg_population_density_per_sqm)
             ELSE sign(sum(CASE WHEN isfinite(avg_population_density_per_sqm::DOUBLE) THEN avg_population_density_per_sqm::DECIMAL(38,8) END))::DOUBLE
                * ((200 * CAST(abs(sum(CASE WHEN isfinite(avg_population_density_per_sqm::DOUBLE) THEN avg_population_density_per_sqm::DECIMAL(38,8) END)) * 100000000 AS HUGEINT)
                    + count(avg_population_density_per_sqm) * 100000000)
                   // (2 * count(avg_population_density_per_sqm) * 100000000))::DOUBLE / 100
        END AS avg_population_density_per_sqm
    FROM trends
    GROUP BY borough
)
