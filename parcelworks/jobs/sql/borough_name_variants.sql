WITH texts AS (
    SELECT address.borough AS borough, count(*) AS rows
    FROM property_docs
    WHERE address.borough IS NOT NULL
    GROUP BY 1
),
keyed AS (
    SELECT borough, trim(regexp_replace(replace(lower(nfc_normalize(borough)), '-', ' '), '\s+', ' ', 'g')) AS borough_key, rows
    FROM texts
)
SELECT borough, borough_key, rows
FROM keyed
WHERE borough_key IN (SELECT borough_key FROM keyed GROUP BY borough_key HAVING count(*) >= 2)
