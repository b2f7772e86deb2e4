-- include: silver_rows.sql
SELECT DISTINCT transaction_date_text, transaction_date FROM flat
