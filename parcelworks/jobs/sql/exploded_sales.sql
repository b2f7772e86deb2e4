SELECT property_id, t.transaction_id AS transaction_id, t.sale_price_eur AS sale_price_eur,
    t.transaction_date AS transaction_date, t.price_per_sqm_eur AS price_per_sqm_eur,
    t.market_conditions.interest_rate_percent AS interest_rate_percent,
    t.market_conditions.demand_index AS demand_index
FROM (SELECT property_id, unnest(transaction_history) AS t FROM property_docs)
