-- Clean state vectors: typed slots of JSON position arrays with at least 14 slots; records
-- with a read slot of the wrong JSON type or a null required slot are dropped.
WITH t AS (
  SELECT partition, "offset", key, value,
    json_array_length(value) AS n,
    json_type(value, '$[0]') AS k0, json_type(value, '$[1]') AS k1, json_type(value, '$[2]') AS k2,
    json_type(value, '$[4]') AS k4, json_type(value, '$[5]') AS k5, json_type(value, '$[6]') AS k6,
    json_type(value, '$[8]') AS k8, json_type(value, '$[9]') AS k9, json_type(value, '$[11]') AS k11,
    json_type(value, '$[13]') AS k13, json_type(value, '$[17]') AS k17
  FROM state_messages
  WHERE json_valid(value) AND json_type(value) = 'ARRAY'
), ok AS (
  SELECT * FROM t WHERE n >= 14
    AND k0 = 'VARCHAR' AND k2 = 'VARCHAR' AND k8 = 'BOOLEAN'
    AND k4 IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND k5 IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND k6 IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND k11 IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND k13 IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND (k1 IS NULL OR k1 IN ('VARCHAR', 'NULL'))
    AND (k9 IS NULL OR k9 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
    AND (k17 IS NULL OR k17 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
)
SELECT partition, "offset", key,
  value ->> '$[0]' AS icao24,
  CASE WHEN k1 = 'VARCHAR' THEN regexp_replace(value ->> '$[1]', '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') ELSE 'UNKNOWN' END AS callsign,
  value ->> '$[2]' AS origin_country,
  CAST(trunc(CAST(value ->> '$[4]' AS DOUBLE)) AS BIGINT) AS last_contact,
  CAST(value ->> '$[5]' AS DOUBLE) AS longitude,
  CAST(value ->> '$[6]' AS DOUBLE) AS latitude,
  CAST(value ->> '$[11]' AS DOUBLE) AS vertical_rate,
  CAST(value ->> '$[13]' AS DOUBLE) AS geo_altitude,
  coalesce(CAST(value ->> '$[9]' AS DOUBLE), 0.0) AS velocity,
  CAST(value ->> '$[8]' AS BOOLEAN) AS on_ground,
  CASE WHEN k17 IS NULL OR k17 = 'NULL' THEN 'NO information provided'
    ELSE CASE CAST(trunc(CAST(value ->> '$[17]' AS DOUBLE)) AS BIGINT)
      WHEN 0 THEN 'No information at all' WHEN 1 THEN 'No ADS-B Emitter Category Information'
      WHEN 2 THEN 'Light (< 15500 lbs)' WHEN 3 THEN 'Small (15500 to 75000 lbs)'
      WHEN 4 THEN 'Large (75000 to 300000 lbs)' WHEN 5 THEN 'High Vortex Large'
      WHEN 6 THEN 'Heavy (> 300000 lbs)' WHEN 7 THEN 'High Performance (> 5g and > 400 knots)'
      WHEN 8 THEN 'Rotorcraft' WHEN 9 THEN 'Glider / Sailplane' WHEN 10 THEN 'Lighter-than-air'
      WHEN 14 THEN 'UAV' WHEN 20 THEN 'Space / Trans-atmospheric vehicle'
      ELSE 'Unknown Code: ' || CAST(CAST(trunc(CAST(value ->> '$[17]' AS DOUBLE)) AS BIGINT) AS VARCHAR) END
  END AS category
FROM ok
