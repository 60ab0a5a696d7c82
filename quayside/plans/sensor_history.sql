WITH once AS (SELECT DISTINCT ON (sensor_id, seq) * FROM sensor_changes),
marked AS (
  SELECT *, last_value(CASE WHEN op <> 'UPDATE' THEN op END IGNORE NULLS)
    OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM once
),
applied AS (
  SELECT *, lead(last_updated) OVER (PARTITION BY sensor_id ORDER BY seq) AS valid_to
  FROM marked WHERE op = 'INSERT' OR before = 'INSERT'
)
SELECT sensor_id, seq, device_type, temperature, status, last_updated AS valid_from, valid_to FROM applied WHERE op <> 'DELETE'
