-- include: silver_rows.sql
SELECT 'go_property_valuations' AS table_name, (SELECT count(*) FROM valuations) AS rows
UNION ALL SELECT 'go_neighborhood_trends', (SELECT count(*) FROM trends)
