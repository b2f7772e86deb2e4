-- include: silver_rows.sql
SELECT borough, TIMESTAMP '2025-07-15 12:00:00' AS update_timestamp FROM valuations
