SELECT DISTINCT coordinates.latitude AS latitude,
    CASE WHEN NOT isfinite(coordinates.latitude) THEN coordinates.latitude
         ELSE round(CAST(CAST(coordinates.latitude AS VARCHAR) AS DECIMAL(38,12)), 2)::DOUBLE
    END AS latitude_2dp
FROM property_docs
WHERE coordinates.latitude IS NOT NULL
