-- include: silver_rows.sql
, ranked AS (
  SELECT borough, sale_price_eur, transaction_price_per_sqm_eur,
    count(sale_price_eur) OVER (PARTITION BY borough ORDER BY sale_price_eur NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sale_price_eur_upto,
    count(sale_price_eur) OVER (PARTITION BY borough) AS sale_price_eur_total,
    count(transaction_price_per_sqm_eur) OVER (PARTITION BY borough ORDER BY transaction_price_per_sqm_eur NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS transaction_price_per_sqm_eur_upto,
    count(transaction_price_per_sqm_eur) OVER (PARTITION BY borough) AS transaction_price_per_sqm_eur_total
  FROM pairs
)
SELECT borough,
  min(sale_price_eur) FILTER (100 * sale_price_eur_upto >= 5 * sale_price_eur_total) AS sale_price_p05_eur,
  min(sale_price_eur) FILTER (100 * sale_price_eur_upto >= 25 * sale_price_eur_total) AS sale_price_p25_eur,
  min(sale_price_eur) FILTER (100 * sale_price_eur_upto >= 50 * sale_price_eur_total) AS sale_price_p50_eur,
  min(sale_price_eur) FILTER (100 * sale_price_eur_upto >= 75 * sale_price_eur_total) AS sale_price_p75_eur,
  min(sale_price_eur) FILTER (100 * sale_price_eur_upto >= 95 * sale_price_eur_total) AS sale_price_p95_eur,
  min(transaction_price_per_sqm_eur) FILTER (100 * transaction_price_per_sqm_eur_upto >= 5 * transaction_price_per_sqm_eur_total) AS price_per_sqm_p05_eur,
  min(transaction_price_per_sqm_eur) FILTER (100 * transaction_price_per_sqm_eur_upto >= 25 * transaction_price_per_sqm_eur_total) AS price_per_sqm_p25_eur,
  min(transaction_price_per_sqm_eur) FILTER (100 * transaction_price_per_sqm_eur_upto >= 50 * transaction_price_per_sqm_eur_total) AS price_per_sqm_p50_eur,
  min(transaction_price_per_sqm_eur) FILTER (100 * transaction_price_per_sqm_eur_upto >= 75 * transaction_price_per_sqm_eur_total) AS price_per_sqm_p75_eur,
  min(transaction_price_per_sqm_eur) FILTER (100 * transaction_price_per_sqm_eur_upto >= 95 * transaction_price_per_sqm_eur_total) AS price_per_sqm_p95_eur
FROM ranked GROUP BY borough
