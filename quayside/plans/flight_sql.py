"""DuckDB statements of what the telemetry jobs return, over the raw topic tables.

Used by the tests as an independent statement of each job's result. ``CLEAN`` states the
clean state vectors; the other statements build on it.
"""

from __future__ import annotations

from pathlib import Path

CLEAN = (Path(__file__).with_name("clean_state_vectors.sql")).read_text()
CLEAN_WITH_TS = CLEAN.replace('SELECT partition, "offset", key,\n  value ->> \'$[0]\' AS icao24',
                              'SELECT partition, "offset", key, timestamp,\n  value ->> \'$[0]\' AS icao24')
CLEAN_WITH_TS = CLEAN_WITH_TS.replace('SELECT partition, "offset", key, value,', 'SELECT partition, "offset", key, value, timestamp,')


def _attrs(value: str, first: str = "airline_manufacturer") -> str:
    obj = f"(json_valid({value}) AND json_type({value}) = 'OBJECT')"
    return ", ".join(
        f"CASE WHEN {obj} THEN coalesce({value} ->> '$.{f}', 'Unknown') ELSE 'Unknown' END AS {name}"
        for f, name in (("manufacturer", first), ("model", "aircraft_model"), ("airline", "airline")))


VERSIONS = """
SELECT c.partition, c."offset", r.value AS reg_value, r.key AS reg_key
FROM clean c JOIN aircraft_registry r ON r.key = c.key AND r.timestamp <= c.timestamp
QUALIFY row_number() OVER (PARTITION BY c.partition, c."offset" ORDER BY r.timestamp DESC, r."offset" DESC) = 1
"""

FLIGHT_ENRICHMENT = f"""
WITH clean AS ({CLEAN_WITH_TS}), v AS ({VERSIONS})
SELECT c.partition, c."offset", c.key, c.icao24, c.callsign, c.origin_country, c.last_contact, c.longitude,
       c.latitude, c.vertical_rate, c.geo_altitude, c.velocity, c.on_ground, c.category, {_attrs('v.reg_value')}
FROM clean c LEFT JOIN v ON c.partition = v.partition AND c."offset" = v."offset"
"""

ENRICH_INNER = f"""
WITH clean AS ({CLEAN_WITH_TS}), v AS ({VERSIONS})
SELECT c.partition, c."offset", c.key, c.velocity, c.last_contact, {_attrs('v.reg_value', 'aircraft_manufacturer')}
FROM clean c JOIN v ON c.partition = v.partition AND c."offset" = v."offset"
WHERE v.reg_value IS NOT NULL
"""

REGISTRY_CURRENT = (Path(__file__).with_name("registry_current_state.sql")).read_text()

ENRICH_BROADCAST = f"""
WITH clean AS ({CLEAN}), reg AS ({REGISTRY_CURRENT})
SELECT c.partition, c."offset", c.key, c.icao24, c.velocity, c.last_contact, {_attrs('reg.value')}
FROM clean c LEFT JOIN reg ON coalesce(c.icao24, c.key) = reg.key
"""

TELEMETRY_EVENT_TIME = """
WITH r AS (
  SELECT partition, "offset", timestamp,
    CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' AND json_type(value, '$[4]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN to_timestamp(CAST(trunc(CAST(value ->> '$[4]' AS DOUBLE)) AS BIGINT)) END AS own,
    "offset" = min("offset") OVER (PARTITION BY partition) AS is_first
  FROM state_messages
), c AS (
  SELECT *, CASE WHEN own IS NOT NULL THEN own WHEN is_first THEN timestamp END AS contrib FROM r
)
SELECT partition, "offset",
  coalesce(own, max(contrib) OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), timestamp) AS event_time,
  own IS NOT NULL AS has_own_time
FROM c
"""

LATEST = f"""
SELECT key, icao24, callsign, origin_country, last_contact, longitude, latitude, vertical_rate, geo_altitude,
       velocity, on_ground, category, "offset"
FROM ({CLEAN}) WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) = 1
"""

ACTIVE_FLIGHTS = f"""
SELECT * FROM ({LATEST})
WHERE on_ground = false AND last_contact >= (SELECT max(last_contact) FROM ({CLEAN})) - 900
"""

ACTIVE_FLIGHTS_ENRICHED = f"""
WITH a AS ({ACTIVE_FLIGHTS}), reg AS ({REGISTRY_CURRENT})
SELECT a.key, a.icao24, a.callsign, a.last_contact, a.longitude, a.latitude, a.velocity, {_attrs('reg.value')}
FROM a LEFT JOIN reg ON a.key = reg.key
"""

TIMED = f"""
SELECT partition, "offset", key, velocity, last_contact, to_timestamp(last_contact) AS event_time,
  max(to_timestamp(last_contact)) OVER (PARTITION BY partition ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
FROM ({CLEAN}) WHERE key IS NOT NULL
"""


def _windows(size: int, hop: int) -> str:
    return f"""
SELECT *, to_timestamp(ws) AS window_start, to_timestamp(ws + {size}) AS window_end
FROM (SELECT *, unnest(range(CAST((floor((last_contact - {size}) / {hop}) + 1) * {hop} AS BIGINT),
                             CAST(floor(last_contact / {hop}) * {hop} + 1 AS BIGINT), {hop})) AS ws
      FROM ({TIMED}))
"""


def _window_stats(size: int, hop: int, grace: int) -> str:
    return f"""
SELECT key, window_start, window_end, count(*) AS record_count, sum(velocity) AS total_velocity,
       sum(velocity) / count(*) AS avg_velocity
FROM ({_windows(size, hop)})
WHERE stream_time IS NULL OR stream_time < window_end + INTERVAL {grace} SECOND
GROUP BY key, window_start, window_end
"""


VELOCITY_TUMBLING_WINDOWS = _window_stats(300, 300, 60)
VELOCITY_HOPPING_WINDOWS = _window_stats(300, 120, 60)

LATE_TELEMETRY_DROPS = f"""
SELECT partition, "offset", key, event_time, window_start, stream_time FROM ({_windows(300, 300)})
WHERE stream_time >= window_end + INTERVAL 60 SECOND
"""

VELOCITY_SLIDING_WINDOWS = f"""
WITH kept AS (
  SELECT key, last_contact * 1000 AS t, velocity FROM ({TIMED})
  WHERE stream_time IS NULL OR last_contact * 1000 + 360000 > epoch_ms(stream_time)
), anchors AS (SELECT DISTINCT key, t FROM kept),
wins AS (
  SELECT key, t - 300000 AS ws, t AS we FROM anchors
  UNION SELECT key, t + 1, t + 300001 FROM anchors
), stats AS (
  SELECT w.key, w.ws, w.we, count(k.t) AS record_count, sum(k.velocity) AS total_velocity
  FROM wins w LEFT JOIN kept k ON k.key = w.key AND k.t BETWEEN w.ws AND w.we
  GROUP BY w.key, w.ws, w.we
)
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       record_count, total_velocity, total_velocity / record_count AS avg_velocity
FROM stats WHERE record_count > 0
"""

_INT32 = ["estDepartureAirportHorizDistance", "estDepartureAirportVertDistance", "estArrivalAirportHorizDistance",
          "estArrivalAirportVertDistance", "departureAirportCandidatesCount", "arrivalAirportCandidatesCount"]
_ok_parts = ["json_valid(value)", "json_type(value) = 'OBJECT'", "json_type(value, '$.icao24') = 'VARCHAR'",
             "length(value ->> '$.icao24') > 0"]
_ok_parts += [f"json_type(value, '$.{f}') IN ('BIGINT', 'UBIGINT')" for f in ("firstSeen", "lastSeen")]
_ok_parts += [f"(json_type(value, '$.{f}') IN ('BIGINT', 'UBIGINT') AND CAST(value ->> '$.{f}' AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"
              for f in _INT32]
_ok_parts += [f"coalesce(json_type(value, '$.{f}') IN ('VARCHAR', 'NULL'), true)"
              for f in ("estDepartureAirport", "estArrivalAirport", "callsign")]
_OK = " AND ".join(_ok_parts)

FLIGHTS = f"""
SELECT partition, "offset", key, timestamp, coalesce({_OK}, false) AS valid,
  CASE WHEN coalesce({_OK}, false) THEN value ->> '$.icao24' END AS icao24,
  CASE WHEN coalesce({_OK}, false) THEN CAST(value ->> '$.firstSeen' AS BIGINT) END AS firstSeen,
  CASE WHEN coalesce({_OK}, false) THEN value ->> '$.estDepartureAirport' END AS estDepartureAirport,
  CASE WHEN coalesce({_OK}, false) THEN CAST(value ->> '$.lastSeen' AS BIGINT) END AS lastSeen,
  CASE WHEN coalesce({_OK}, false) THEN value ->> '$.estArrivalAirport' END AS estArrivalAirport,
  CASE WHEN coalesce({_OK}, false) THEN value ->> '$.callsign' END AS callsign,
  {", ".join(f"CASE WHEN coalesce({_OK}, false) THEN CAST(value ->> '$.{f}' AS INTEGER) END AS {f}" for f in _INT32)}
FROM flight_messages
"""

FLIGHT_CONTRACT_VALIDATION = f"SELECT * EXCLUDE (key, timestamp) FROM ({FLIGHTS})"

PAIRS = f"""
SELECT f.partition AS flight_partition, f."offset" AS flight_offset, s.partition AS state_partition,
       s."offset" AS state_offset, f.key, f.timestamp AS flight_timestamp, s.timestamp AS state_timestamp,
       f.icao24 AS f_icao24, f.firstSeen AS f_firstSeen, f.estDepartureAirport AS f_dep, f.estArrivalAirport AS f_arr,
       f.estArrivalAirportHorizDistance AS f_dist, s.last_contact, s.geo_altitude, s.velocity, s.vertical_rate,
       s.latitude, s.longitude
FROM ({FLIGHTS}) f JOIN ({CLEAN_WITH_TS}) s ON f.key = s.key
WHERE f.valid AND s.timestamp BETWEEN f.timestamp - INTERVAL 10800 SECOND AND f.timestamp + INTERVAL 10800 SECOND
"""

FLIGHT_STATE_PAIRS = f"""
SELECT flight_partition, flight_offset, state_partition, state_offset, key, flight_timestamp, state_timestamp
FROM ({PAIRS})
"""

FLIGHT_FEATURE_VECTORS = f"""
SELECT flight_partition, flight_offset, state_partition, state_offset, f_icao24 AS icao24, last_contact AS timestamp,
  {{'departure_airport': coalesce(f_dep, 'Unknown'), 'arrival_airport': coalesce(f_arr, 'Unknown')}} AS intent_features,
  {{'altitude': geo_altitude, 'velocity': velocity, 'vertical_rate': vertical_rate}} AS kinematic_features,
  {{'seconds_since_departure': CASE WHEN last_contact > 0 AND f_firstSeen > 0 THEN last_contact - f_firstSeen ELSE -1 END,
    'hour_of_day': CAST(hour(to_timestamp(last_contact)) AS INTEGER),
    'day_of_week': CAST(isodow(to_timestamp(last_contact)) AS INTEGER)}} AS engineered_temporal_features,
  {{'current_latitude': latitude, 'current_longitude': longitude, 'distance_to_dest_km': f_dist / 1000.0}}
    AS engineered_spatial_features
FROM ({PAIRS})
"""
TELEMETRY_TAP = "SELECT key, value, timestamp, partition, \"offset\" FROM state_messages"

FLIGHT_TRACK_SUMMARY = f"""
WITH flights AS (
  SELECT DISTINCT ON (icao24, "firstSeen") * FROM ({FLIGHTS}) WHERE valid
  ORDER BY icao24, "firstSeen", timestamp DESC, "offset" DESC, partition DESC
),
points AS (
  SELECT DISTINCT ON (icao24, last_contact) * FROM ({CLEAN}) ORDER BY icao24, last_contact, "offset" DESC, partition DESC
),
met AS (
  SELECT f.icao24, f."firstSeen", p.last_contact, geo_altitude, velocity, radians(latitude) AS lat, radians(longitude) AS lon,
    lag(radians(latitude)) OVER flight AS lat0, lag(radians(longitude)) OVER flight AS lon0
  FROM flights f JOIN points p ON p.icao24 = f.icao24 AND p.last_contact BETWEEN f."firstSeen" AND f."lastSeen"
  WINDOW flight AS (PARTITION BY f.icao24, f."firstSeen" ORDER BY p.last_contact)
),
flown AS (
  SELECT icao24, "firstSeen", count(*) AS n, max(geo_altitude) AS top, avg(velocity) AS speed,
    sum(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((lat - lat0) / 2), 2) + cos(lat0) * cos(lat) * pow(sin((lon - lon0) / 2), 2))))) FILTER (WHERE lat0 IS NOT NULL) AS km
  FROM met GROUP BY 1, 2
)
SELECT f.icao24, f."firstSeen" AS first_seen, f."lastSeen" AS last_seen, f."estDepartureAirport" AS departure_airport,
  f."estArrivalAirport" AS arrival_airport, coalesce(n, 0) AS point_count, coalesce(km, 0.0) AS track_km, top AS max_altitude, speed AS avg_velocity
FROM flights f LEFT JOIN flown w ON w.icao24 = f.icao24 AND w."firstSeen" = f."firstSeen"
"""

_RULES = {"json_object": "json_valid(value) AND json_type(value) = 'OBJECT'",
          "icao24": "json_type(value, '$.icao24') = 'VARCHAR' AND length(value ->> '$.icao24') > 0"}
for _f in ("firstSeen", "estDepartureAirport", "lastSeen", "estArrivalAirport", "callsign", *_INT32):
    _RULES[_f] = next(part for part in _ok_parts if f"$.{_f}'" in part)

FLIGHT_QUARANTINE = f"""
SELECT * FROM (
  SELECT partition, "offset", key, value, timestamp,
    CASE {" ".join(f"WHEN NOT coalesce({rule}, false) THEN '{name}'" for name, rule in _RULES.items())} END AS failed_rule
  FROM flight_messages
) WHERE failed_rule IS NOT NULL
"""

PUBLISH_FLIGHT_RESPONSES = f"""
SELECT CAST(floor(epoch(timestamp) / 3600) * 3600 - 3600 AS BIGINT) AS request_begin, CAST(floor(epoch(timestamp) / 3600) * 3600 AS BIGINT) AS request_end,
  icao24 AS key, * EXCLUDE (partition, "offset", key, timestamp, valid, icao24)
FROM ({FLIGHTS}) WHERE valid
"""

TELEMETRY_BATCH_METRICS = f"""
SELECT to_timestamp(floor(epoch(m.timestamp) / 3600) * 3600) AS batch_start, count(*) AS records, count(*) FILTER (WHERE m.key IS NULL) AS null_keys,
  count(*) FILTER (WHERE c."offset" IS NULL) AS unusable
FROM state_messages m LEFT JOIN (SELECT DISTINCT partition, "offset" FROM ({CLEAN})) c ON c.partition = m.partition AND c."offset" = m."offset"
GROUP BY 1
"""

AIRCRAFT_SEPARATION = f"""
WITH placed AS (
  SELECT DISTINCT ON (key, minute) * FROM (
    SELECT *, CAST(to_timestamp(last_contact - ((last_contact % 60) + 60) % 60) AS TIMESTAMP) AS minute FROM ({CLEAN})
    WHERE key IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
  ORDER BY key, minute, last_contact DESC, "offset" DESC, partition DESC
),
flying AS (SELECT key, minute, geo_altitude, radians(latitude) AS lat, radians(longitude) AS lon FROM placed WHERE NOT on_ground),
met AS (
  SELECT a.key, a.minute, b.key AS nearest_key, abs(a.geo_altitude - b.geo_altitude) AS height_gap,
    CASE WHEN b.key IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) END AS distance_km
  FROM flying a LEFT JOIN flying b ON a.minute = b.minute AND a.key <> b.key
)
SELECT DISTINCT ON (key, minute) key, minute, nearest_key, distance_km, height_gap FROM met ORDER BY key, minute, distance_km, nearest_key
"""
