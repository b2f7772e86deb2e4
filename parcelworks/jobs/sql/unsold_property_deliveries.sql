SELECT property_id,
    count(*) FILTER (WHERE transaction_history IS NULL OR len(transaction_history) = 0) AS deliveries,
    count(*) FILTER (WHERE transaction_history IS NULL) AS null_history,
    property_id IS NOT NULL AND coalesce(bool_or(len(transaction_history) > 0), false) AS ever_sold
FROM property_docs
GROUP BY property_id
HAVING count(*) FILTER (WHERE transaction_history IS NULL OR len(transaction_history) = 0) > 0
