SELECT * FROM property_docs WHERE landed_at >= TIMESTAMP '2025-07-01 00:00:00'
