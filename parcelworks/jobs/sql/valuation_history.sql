-- include: silver_rows.sql
SELECT v.borough, v.avg_sale_price_eur, v.avg_price_per_sqm_eur,
    CASE WHEN v.avg_sale_price_eur IS NULL OR NOT isfinite(v.avg_sale_price_eur) THEN v.avg_sale_price_eur
         ELSE round(CAST(CAST(v.avg_sale_price_eur * (1 + 0.05 * (('0x' || substr(md5(CAST(r.run_id AS VARCHAR) || '|' || coalesce(v.borough, '')), 1, 8))::BIGINT / 4294967296.0)) AS VARCHAR) AS DECIMAL(38,12)), 2)::DOUBLE
    END AS adjusted_sale_price_eur,
    r.started_at AS update_timestamp
FROM valuations v, (SELECT run_id, started_at FROM job_runs WHERE task = 'valuation_update' AND status = 'succeeded') r
