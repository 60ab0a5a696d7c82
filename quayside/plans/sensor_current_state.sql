-- Live sensors: the last insert-or-delete of the key is an insert; values of the last change.
WITH c AS (SELECT DISTINCT * FROM sensor_changes),
life AS (
  SELECT sensor_id, arg_max(op, seq) AS lop FROM c WHERE op IN ('INSERT', 'DELETE') GROUP BY sensor_id
), last AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC) = 1
)
SELECT l.sensor_id, l.device_type, l.temperature, l.status, l.last_updated, l.seq AS last_seq
FROM last l JOIN life USING (sensor_id) WHERE life.lop = 'INSERT'
