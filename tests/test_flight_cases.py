"""Hand-written cases for the telemetry jobs. Every record here is made up for the tests."""

import datetime as dt
import json
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from quayside.plans import flights
from quayside.sources.tables import read_table

TOPIC = "key string, value string, timestamp timestamp, partition int, offset bigint"
T0 = dt.datetime(2024, 1, 7, 13, 0, 0)


def state(icao="abc123", callsign="TST42  ", country="Norway", contact=1704632400, lon=10.5, lat=59.9,
          ground=False, velocity=210.0, vrate=-2.5, alt=9000.0, category=4, slots=18):
    arr = [icao, callsign, country, None, contact, lon, lat, None, ground, velocity, None, vrate, None, alt,
           None, False, 0, category]
    return json.dumps(arr[:slots])


def topic(spark, values, key="abc123", start_offset=0, ts=T0):
    rows = [(key, v, ts, 0, start_offset + i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


def test_clean_example_vector(spark):
    row = flights.clean_state_vectors(topic(spark, [state()])).collect()[0]
    assert row.callsign == "TST42"
    assert row.category == "Large (75000 to 300000 lbs)"
    assert (row.last_contact, row.velocity, row.on_ground) == (1704632400, 210.0, False)


def test_clean_defaults(spark):
    values = [state(callsign=None), state(velocity=None), state(slots=17), state(category=11),
              state(callsign="\tAB C \n"), state(contact=1704632400.9)]
    rows = flights.clean_state_vectors(topic(spark, values)).orderBy("offset").collect()
    assert rows[0].callsign == "UNKNOWN"
    assert rows[1].velocity == 0.0
    assert rows[2].category == "NO information provided"
    assert rows[3].category == "Unknown Code: 11"
    assert rows[4].callsign == "AB C"
    assert rows[5].last_contact == 1704632400


def test_clean_drops_unusable_records(spark):
    bad = [state(lon=None), state(vrate=None), state(alt=None), state(slots=13), '["abc123", "x"',
           json.dumps({"states": json.loads(state())}), state(country=None), state(ground=None),
           state().replace("10.5", '"10.5"'), state(velocity="fast"), "null", ""]
    assert flights.clean_state_vectors(topic(spark, bad)).count() == 0


def test_registry_enrichment_defaults(spark):
    clean = flights.clean_state_vectors(topic(spark, [state(), state(icao="def456")], ts=T0), keep_timestamp=True)
    clean = clean.withColumn("key", F.col("icao24"))
    registry = spark.createDataFrame([
        ("def456", json.dumps({"manufacturer": "M", "model": "X1", "airline": ""}), T0 - dt.timedelta(hours=1), 0, 0),
    ], TOPIC)
    got = {r.key: (r.airline_manufacturer, r.aircraft_model, r.airline)
           for r in flights.enrich_as_of(clean, registry).collect()}
    assert got == {"abc123": ("Unknown", "Unknown", "Unknown"), "def456": ("M", "X1", "")}


def test_enrichment_uses_version_current_at_record_time(spark):
    clean = flights.clean_state_vectors(topic(spark, [state()], ts=T0), keep_timestamp=True)
    registry = spark.createDataFrame([
        ("abc123", json.dumps({"manufacturer": "old"}), T0 - dt.timedelta(hours=2), 0, 0),
        ("abc123", json.dumps({"manufacturer": "same-time-low-offset"}), T0, 0, 1),
        ("abc123", json.dumps({"manufacturer": "same-time"}), T0, 0, 2),
        ("abc123", json.dumps({"manufacturer": "future"}), T0 + dt.timedelta(seconds=1), 0, 3),
    ], TOPIC)
    row = flights.enrich_as_of(clean, registry).collect()[0]
    assert (row.airline_manufacturer, row.aircraft_model) == ("same-time", "Unknown")
    deleted = registry.union(spark.createDataFrame([("abc123", None, T0, 0, 4)], TOPIC))
    assert flights.enrich_as_of(clean, deleted, inner=True).count() == 0


def flight_record(key="abc123", first=1704628800, dist=1500, ts=T0, offset=0, **extra):
    body = {"icao24": key, "firstSeen": first, "estDepartureAirport": None, "lastSeen": first + 7200,
            "estArrivalAirport": "ENGM", "callsign": "TST42 ", "estDepartureAirportHorizDistance": 10,
            "estDepartureAirportVertDistance": 10, "estArrivalAirportHorizDistance": dist,
            "estArrivalAirportVertDistance": 10, "departureAirportCandidatesCount": 1,
            "arrivalAirportCandidatesCount": 1}
    body.update(extra)
    return (key, json.dumps(body), ts, 0, offset)


def test_flight_contract(spark):
    rows = [flight_record(offset=0), flight_record(offset=1, firstSeen="1704628800"),
            flight_record(offset=2, estArrivalAirportHorizDistance=2 ** 31), flight_record(offset=3, icao24=""),
            flight_record(offset=4, unknown_field=1), flight_record(offset=5, callsign=None)]
    checked = flights.validate_flights(spark.createDataFrame(rows, TOPIC)).collect()
    got = {r.offset: r.valid for r in checked}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: True, 5: True}
    reasons = {r.offset: r.failed_rule for r in checked}
    assert [reasons[i] for i in (1, 2, 3)] == ["firstSeen", "estArrivalAirportHorizDistance", "icao24"]
    assert reasons[0] is None


def test_interval_pairs_bounds_inclusive(spark):
    flights_df = flights.validate_flights(spark.createDataFrame([flight_record(ts=T0)], TOPIC))
    states = topic(spark, [state(), state()], ts=T0)
    states = states.withColumn("timestamp", F.when(F.col("offset") == 0, F.lit(T0 + dt.timedelta(seconds=10800)))
                               .otherwise(F.lit(T0 - dt.timedelta(seconds=10801))))
    clean = flights.clean_state_vectors(states, keep_timestamp=True)
    pairs = flights.flight_state_pairs(flights_df, clean).collect()
    assert [p.state_offset for p in pairs] == [0]


def test_feature_example(spark):
    flights_df = flights.validate_flights(spark.createDataFrame([flight_record(ts=T0)], TOPIC))
    clean = flights.clean_state_vectors(topic(spark, [state()], ts=T0), keep_timestamp=True)
    row = flights.feature_vectors(flights.flight_state_pairs(flights_df, clean)).collect()[0]
    t = row.engineered_temporal_features
    assert (t.seconds_since_departure, t.hour_of_day, t.day_of_week) == (3600, 13, 7)
    assert row.engineered_spatial_features.distance_to_dest_km == 1.5
    assert row.intent_features.departure_airport == "Unknown"


def test_latest_state_follows_arrival_not_event_time(spark):
    clean = flights.clean_state_vectors(topic(spark, [state(contact=200), state(contact=100)], start_offset=1))
    row = flights.latest_state(clean).collect()[0]
    assert (row.offset, row.last_contact) == (2, 100)


WINDOW_INPUT = [(0, 100.0), (120, 200.0), (300, 300.0), (900, 400.0), (1501, 500.0)]


def window_clean(spark):
    values = [state(contact=t, velocity=v) for t, v in WINDOW_INPUT]
    return flights.clean_state_vectors(topic(spark, values))


def stats(rows, start="window_start"):
    return sorted(((getattr(r, start) - dt.datetime(1970, 1, 1)).total_seconds(), r.record_count, r.avg_velocity)
                  for r in rows)


def test_tumbling_windows(spark):
    got = stats(flights.velocity_windows(window_clean(spark), 300, 300, 60).collect())
    assert got == [(0, 2, 150.0), (300, 1, 300.0), (900, 1, 400.0), (1500, 1, 500.0)]


def test_hopping_windows(spark):
    got = stats(flights.velocity_windows(window_clean(spark), 300, 120, 60).collect())
    assert got == [(-240, 1, 100.0), (-120, 2, 150.0), (0, 2, 150.0), (120, 2, 250.0), (240, 1, 300.0),
                   (720, 1, 400.0), (840, 1, 400.0), (1320, 1, 500.0), (1440, 1, 500.0)]


def test_sliding_windows(spark):
    got = stats(flights.velocity_sliding(window_clean(spark)).collect())
    assert got == [(-300, 1, 100.0), (-180, 2, 150.0), (0, 3, 200.0), (0.001, 2, 250.0), (120.001, 1, 300.0),
                   (600, 1, 400.0), (1201, 1, 500.0)]


def test_sessions(spark):
    got = stats(flights.velocity_sessions(window_clean(spark)).collect(), "session_start")
    assert got == [(0, 4, 250.0), (1501, 1, 500.0)]


def sequential_sessions(rows, gap=600):
    """Brute force: records in arrival order, each joining or dropped as it arrives."""
    stream_time = {}
    sessions = {}
    for part, off, key, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        seen = stream_time.get(part)
        stream_time[part] = t if seen is None else max(seen, t)
        if key is None:
            continue
        mine = sessions.setdefault(key, [])
        touching = [s for s in mine if s[0] - gap <= t <= s[1] + gap]
        end = max([t] + [s[1] for s in touching])
        if seen is not None and end < seen:
            continue
        merged = [min([t] + [s[0] for s in touching]), end, 1 + sum(s[2] for s in touching),
                  v + sum(s[3] for s in touching)]
        sessions[key] = [s for s in mine if s not in touching] + [merged]
    return sorted((k, s[0], s[1], s[2]) for k, ss in sessions.items() for s in ss)


CLEAN_RECORD = "partition int, offset long, key string, last_contact long, velocity double"


def test_sessions_of_keys_in_several_partitions(spark):
    """Made-up records: a late one joins a session that another partition began, and random arrivals."""
    rng = random.Random(4)
    rows = [(0, 0, "B", 5000, 1.0), (0, 1, "A", 5000, 1.0), (1, 0, "B", 4600, 1.0), (1, 1, "A", 4500, 1.0)]
    got = {r.key: r.record_count for r in flights.velocity_sessions(spark.createDataFrame(rows, CLEAN_RECORD)).collect()}
    assert got == {"A": 2, "B": 2}
    rows = [(part, off, rng.choice("CDEF") + ("" if part % 2 else str(part)), rng.randint(0, 20) * 300 + 60 * off, 1.0)
            for part in range(4) for off in range(80)]
    rows += [(part, 100 + off, "G", rng.randint(0, 9000), 1.0) for part in range(4) for off in range(60)]
    got = sorted((r.key, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.record_count)
                 for r in flights.velocity_sessions(spark.createDataFrame(rows, CLEAN_RECORD)).collect())
    assert got == sequential_sessions(rows)


def test_sessions_match_arrival_order_brute_force(spark):
    clean = flights.clean_state_vectors(read_table(spark, data_dir("sf0.01"), "state_messages"))
    rows = [(r.partition, r.offset, r.key, r.last_contact, r.velocity) for r in clean.collect()]
    got = sorted((r.key, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.record_count)
                 for r in flights.velocity_sessions(clean).collect())
    assert got == sequential_sessions(rows)


def test_late_record_dropped_once_stream_time_passes(spark):
    values = [state(contact=0), state(contact=400, icao="zzz999"), state(contact=10)]
    raw = topic(spark, values)
    raw = raw.withColumn("key", F.when(F.col("offset") == 1, F.lit("zzz999")).otherwise(F.col("key")))
    drops = flights.late_states(flights.clean_state_vectors(raw)).collect()
    assert [(d.offset, d.key) for d in drops] == [(2, "abc123")]


def test_event_time_fallback(spark):
    values = ["broken", state(contact=1000), "[1, 2]", state(contact=900), "{}"]
    raw = topic(spark, values, ts=T0)
    got = [(r.offset, int(r.event_time.timestamp()), r.has_own_time)
           for r in flights.event_time(raw).orderBy("offset").collect()]
    t0 = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    assert got == [(0, t0, False), (1, 1000, True), (2, t0, False), (3, 900, True), (4, t0, False)]


@pytest.mark.parametrize("value,expected", [('{"states": [["a1", 1], ["b2", 2]]}', ["a1", "b2"]),
                                            ('{"states": ["c3", 3]}', ["c3"]), ('["d4", 4]', ["d4"]),
                                            ('{"states": null}', []), ("oops", [])])
def test_explode_responses(spark, value, expected):
    out = flights.explode_state_responses(spark.createDataFrame([(None, value, T0, 0, 0)], TOPIC))
    assert [r.key for r in out.orderBy("index").collect()] == expected


def test_prepare_registry_round_trip(spark, tmp_path):
    from quayside.sources.tables import read_csv_strings, write_csv_strings
    # A made-up registry export with a blank id, padded fields and a quoted comma.
    rows = [(" abc123 ", " Maker ", "M1", "Air, Line"), ("   ", "x", "y", "z"), ("def456", "", None, "Solo")]
    df = spark.createDataFrame(rows, "icao24 string, manufacturername string, model string, operator string")
    path = str(tmp_path / "export")
    write_csv_strings(df, path)
    prepared = flights.prepare_registry(read_csv_strings(spark, path, df.columns)).orderBy("icao24").collect()
    assert [(r.icao24, r.manufacturer, r.model, r.airline) for r in prepared] == [
        ("abc123", "Maker", "M1", "Air, Line"), ("def456", None, None, "Solo")]


def test_contract_defaults_keep_records(spark):
    values = [state(vrate=None), state(alt=None)]
    assert flights.clean_state_vectors(topic(spark, values)).count() == 0
    rows = flights.clean_state_vectors(topic(spark, values), contract_defaults=True).orderBy("offset").collect()
    assert [(r.vertical_rate, r.geo_altitude) for r in rows] == [(0.0, 9000.0), (-2.5, -1.0)]


def test_explode_flight_responses(spark):
    body = json.dumps([{"icao24": "a1", "firstSeen": 1}, {"icao24": "", "firstSeen": 2}, {"firstSeen": 3},
                       {"icao24": "b2"}])
    out = flights.explode_flight_responses(spark.createDataFrame([(None, body, T0, 0, 0), (None, "x", T0, 0, 1)], TOPIC))
    assert [r.key for r in out.orderBy("index").collect()] == ["a1", "b2"]


def test_late_records_join_the_session_holding_stream_time(spark):
    # made-up arrival sequence: one aircraft, then late reports chaining downwards
    times = [1000, 500, -50, -700, 1500, 1200]
    values = [state(contact=t, velocity=float(i)) for i, t in enumerate(times)]
    clean = flights.clean_state_vectors(topic(spark, values))
    got = stats(flights.velocity_sessions(clean).collect(), "session_start")
    rows = [(0, i, "abc123", t, float(i)) for i, t in enumerate(times)]
    expected = sequential_sessions(rows)
    assert [(s, n) for s, n, _ in got] == [(e[1], e[3]) for e in expected]
    assert [(s, n) for s, n, _ in got] == [(-50, 5)]


def test_sessions_of_an_aircraft_with_very_many_late_records(spark):
    """Made-up records of one aircraft, every second one late: each is decided without going through all before it."""
    late = F.col("id") % 2
    rows = spark.range(200_000).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("A").alias("key"),
                                       (F.col("id") - late * 500 + 5000).alias("last_contact"), F.lit(1.0).alias("velocity"))
    start = time.monotonic()
    got = flights.velocity_sessions(rows).collect()
    assert [(r.key, r.record_count) for r in got] == [("A", 200_000)]
    assert time.monotonic() - start < 60


def test_the_jvm_compiles_the_cleaning_of_state_records(spark, capsys):
    """Methods above 8000 bytes are only ever interpreted, at half the speed."""
    flights.clean_state_vectors(topic(spark, [state()])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
