-- include: silver_rows.sql
SELECT * FROM pairs
