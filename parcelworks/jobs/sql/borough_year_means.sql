-- include: silver_rows.sql
SELECT borough, year(transaction_date) AS sale_year,
    CASE WHEN count(sale_price_eur) = 0 THEN NULL
         WHEN bool_or(NOT isfinite(sale_price_eur)) THEN avg(sale_price_eur)
         ELSE sign(sum(CASE WHEN isfinite(sale_price_eur) THEN sale_price_eur::DECIMAL(38,8) END))::DOUBLE
            * ((200 * CAST(abs(sum(CASE WHEN isfinite(sale_price_eur) THEN sale_price_eur::DECIMAL(38,8) END)) * 100000000 AS HUGEINT)
                + count(sale_price_eur) * 100000000) // (2 * count(sale_price_eur) * 100000000))::DOUBLE / 100
    END AS avg_sale_price_eur,
    CASE WHEN count(transaction_price_per_sqm_eur) = 0 THEN NULL
         WHEN bool_or(NOT isfinite(transaction_price_per_sqm_eur)) THEN avg(transaction_price_per_sqm_eur)
         ELSE sign(sum(CASE WHEN isfinite(transaction_price_per_sqm_eur) THEN transaction_price_per_sqm_eur::DECIMAL(38,8) END))::DOUBLE
            * ((200 * CAST(abs(sum(CASE WHEN isfinite(transaction_price_per_sqm_eur) THEN transaction_price_per_sqm_eur::DECIMAL(38,8) END)) * 100000000 AS HUGEINT)
                + count(transaction_price_per_sqm_eur) * 100000000)
               // (2 * count(transaction_price_per_sqm_eur) * 100000000))::DOUBLE / 100
    END AS avg_price_per_sqm_eur
FROM pairs
GROUP BY borough, year(transaction_date)
