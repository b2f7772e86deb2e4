-- include: silver_rows.sql
SELECT property_id, transaction_id, sale_price_eur, transaction_date, price_per_sqm_eur AS transaction_price_per_sqm_eur, interest_rate_percent, demand_index FROM valid
