-- Current registry: per exact key the latest (timestamp, offset) record, tombstones removing the key.
SELECT key, value, timestamp, "offset" FROM (
  SELECT * FROM aircraft_registry WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, "offset" DESC) = 1
) WHERE value IS NOT NULL
