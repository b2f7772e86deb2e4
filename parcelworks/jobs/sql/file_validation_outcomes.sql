-- include: silver_rows.sql
SELECT source_file, count(*) AS flat_rows,
    count(*) FILTER (WHERE is_invalid = false) AS valid_rows,
    count(*) FILTER (WHERE is_invalid = true) AS rejected_rows,
    count(*) FILTER (WHERE is_invalid IS NULL) AS undecided_rows
FROM judged
GROUP BY source_file
