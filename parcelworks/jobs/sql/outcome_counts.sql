-- include: silver_rows.sql
SELECT CASE WHEN is_invalid IS NULL THEN 'undecided' WHEN NOT is_invalid THEN 'valid' ELSE quarantine_reason END AS outcome, count(*) AS rows FROM judged GROUP BY 1
