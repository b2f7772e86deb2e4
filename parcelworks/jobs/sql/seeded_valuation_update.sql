-- include: silver_rows.sql
SELECT borough, avg_sale_price_eur, avg_price_per_sqm_eur,
    CASE WHEN avg_sale_price_eur IS NULL OR NOT isfinite(avg_sale_price_eur) THEN avg_sale_price_eur
         ELSE round(CAST(CAST(avg_sale_price_eur * (1 + 0.05 * (('0x' || substr(md5('42|' || coalesce(borough, '')), 1, 8))::BIGINT / 4294967296.0)) AS VARCHAR) AS DECIMAL(38,12)), 2)::DOUBLE
    END AS adjusted_sale_price_eur,
    TIMESTAMP '2025-07-15 12:00:00' AS update_timestamp
FROM valuations
