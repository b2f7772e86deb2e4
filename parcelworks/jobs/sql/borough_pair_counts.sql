-- include: silver_rows.sql
SELECT borough, count(*) AS joined_rows, count(DISTINCT (property_id, transaction_id, sale_price_eur, transaction_date, transaction_price_per_sqm_eur, interest_rate_percent, demand_index)) AS distinct_facts, count(DISTINCT property_id) AS distinct_properties FROM pairs GROUP BY borough
