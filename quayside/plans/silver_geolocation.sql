-- Newest geolocation snapshot, one row per zip prefix: smallest cleaned values, nulls last.
-- Rounding is half away from zero on the shortest decimal text of each double.
WITH newest AS (
  SELECT * FROM zip_geolocation WHERE prcs_d = (SELECT max(prcs_d) FROM zip_geolocation)
), cleaned AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
         CAST(round(CAST(CAST(geolocation_lat AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS latitude,
         CAST(round(CAST(CAST(geolocation_lng AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS longitude,
         upper(trim(geolocation_city, ' ')) AS city, upper(trim(geolocation_state, ' ')) AS state,
         prcs_d AS process_d
  FROM newest
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY latitude ASC NULLS LAST,
  longitude ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST) = 1
