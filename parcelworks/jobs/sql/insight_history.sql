-- include: silver_rows.sql
SELECT t.borough, date_trunc('month', r.started_at) AS report_month,
    CASE WHEN t.avg_median_income_eur IS NULL OR NOT isfinite(t.avg_median_income_eur) THEN t.avg_median_income_eur
         ELSE round(CAST(CAST(t.avg_median_income_eur AS VARCHAR) AS DECIMAL(38,12)), 2)::DOUBLE
    END AS max_median_income_eur,
    t.avg_population_density_per_sqm
FROM trends t, (SELECT started_at FROM job_runs WHERE task = 'insight_report' AND status = 'succeeded') r
