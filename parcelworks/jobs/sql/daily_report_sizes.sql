-- include: silver_rows.sql
SELECT 'neighborhood_insight_reports' AS table_name, (SELECT count(*) FROM insights) AS rows
UNION ALL SELECT 'updated_valuations', (SELECT count(*) FROM valuations)
