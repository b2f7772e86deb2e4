-- include: silver_rows.sql
SELECT i.* FROM insights i, (VALUES (1), (2)) AS copies(n)
