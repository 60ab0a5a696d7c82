SELECT * FROM zip_geolocation WHERE prcs_d <> DATE '2025-01-06'
UNION ALL
SELECT * REPLACE (TIMESTAMP '2025-01-06 03:00:00' AS _ingested_at, DATE '2025-01-06' AS prcs_d)
FROM zip_geolocation WHERE prcs_d = (SELECT max(prcs_d) FROM zip_geolocation)
