-- include: silver_rows.sql
SELECT transaction_date_text, count(*) AS sales, count(*) FILTER (WHERE is_invalid = false) AS valid_sales FROM judged WHERE transaction_date IS NULL GROUP BY transaction_date_text
