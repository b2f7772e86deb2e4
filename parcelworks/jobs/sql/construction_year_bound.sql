-- include: silver_rows.sql
SELECT DISTINCT construction_year, construction_year > 2025 AS in_future FROM flat WHERE construction_year IS NOT NULL
