-- include: silver_rows.sql
SELECT (year(first_landed) - year(transaction_date))::INTEGER AS lag_years, count(*) AS sales FROM (
    SELECT property_id, transaction_id, sale_price_eur, transaction_date, price_per_sqm_eur, interest_rate_percent, demand_index, min(landed_at) AS first_landed
    FROM valid GROUP BY ALL) WHERE transaction_date IS NOT NULL GROUP BY 1
