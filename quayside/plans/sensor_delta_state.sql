-- Live sensors with relative updates: insert value plus the deltas of updates after the last insert.
WITH c AS (SELECT DISTINCT * FROM sensor_changes),
b AS (
  SELECT sensor_id, max(seq) FILTER (WHERE op = 'INSERT') AS ins, max(seq) FILTER (WHERE op = 'DELETE') AS del,
         arg_max(last_updated, seq) AS last_updated
  FROM c GROUP BY sensor_id
), live AS (SELECT * FROM b WHERE ins IS NOT NULL AND (del IS NULL OR del < ins))
SELECT live.sensor_id, i.device_type,
  CAST(i.temperature + coalesce((SELECT sum(u.delta) FROM c u WHERE u.sensor_id = live.sensor_id AND u.op = 'UPDATE' AND u.seq > live.ins), 0) AS DECIMAL(5, 2)) AS temperature,
  (SELECT count(*) FROM c u WHERE u.sensor_id = live.sensor_id AND u.op = 'UPDATE' AND u.seq > live.ins) AS updates,
  live.last_updated
FROM live JOIN c i ON i.sensor_id = live.sensor_id AND i.seq = live.ins
