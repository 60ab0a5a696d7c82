"""Nearest aircraft and arrival times on made-up positions and flights."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from quayside.plans import arrival, separation

MINUTE = dt.datetime(2025, 6, 1, 12)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_aircraft_everywhere_on_earth(spark):
    rng = random.Random(4)
    places = {"east": (10.0, 179.99), "west": (10.0, -179.99), "pole1": (89.9, 0.0), "pole2": (89.9, 180.0), "south": (-90.0, 5.0),
              "tie1": (0.0, 50.0), "tie0": (0.0, 52.0), "middle": (0.0, 51.0), "same1": (-40.0, 7.0), "same2": (-40.0, 7.0)}
    places |= {f"r{i}": (rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(60)}
    places |= {f"crowd{i}": (rng.uniform(48, 48.5), rng.uniform(8, 8.5)) for i in range(60)}
    rows = [(key, MINUTE, *at, float(len(key))) for key, at in places.items()] + [("alone", MINUTE + dt.timedelta(minutes=1), 1.0, 1.0, 5.0)]
    frame = spark.createDataFrame(rows, "key string, minute timestamp, latitude double, longitude double, geo_altitude double")
    got = {r.key: r for r in separation.nearest_aircraft(frame).collect()}
    assert len(got) == len(rows) and tuple(got["alone"])[2:] == (None, None, None)
    for key, at in places.items():
        distance, nearest = min((km(at, other), name) for name, other in places.items() if name != key)
        assert got[key].nearest_key == nearest and math.isclose(got[key].distance_km, distance, abs_tol=1e-6)
        assert got[key].height_gap == abs(len(key) - len(nearest))
    assert got["east"].nearest_key == "west" and got["middle"].nearest_key == "tie0"
    assert separation.nearest_aircraft(frame.limit(0)).count() == 0


def test_aircraft_are_not_sent_whole_to_every_executor(spark, capsys):
    """The join of a few positions with themselves shuffles, however small the tables look."""
    rows = [(f"a{i}", MINUTE, 10.0 + i / 100, 20.0, 0.0, float(i), 0.0, 0.0) for i in range(40)]
    points = spark.createDataFrame(rows, "key string, minute timestamp, latitude double, longitude double, geo_altitude double, x double, y double, z double")
    near = separation._nearest_within(points, points, 25.0)
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert near.count() == 40


def flights_and_points(spark, longer=0):
    """Sixty flights of an hour or two that slow down as they come in; ``longer`` extends the held-out ones."""
    flights, points = [], []
    for i in range(60):
        first = 1_700_000_000 + 7001 * i
        length = 3600 + 60 * i
        flights.append((True, None, i, 0, f"a{i}", first, "AAAA" if i % 2 else None, first + length + (longer if first % 5 == 0 else 0),
                        None if i % 7 else "BBBB", None, *[None] * 6))
        points += [(0, 1000 * i + n, f"a{i}", f"a{i}", "", "", first + 120 * n, 1.0, 2.0, 0.0, 9000.0, 250.0 - 120 * n / length * 100, False, "")
                   for n in range(30)]
    flight_schema = ("valid boolean, timestamp timestamp, offset long, partition int, icao24 string, firstSeen long, estDepartureAirport string, "
                     "lastSeen long, estArrivalAirport string, callsign string, " + ", ".join(f"{c} int" for c in arrival.FLIGHT_COLUMNS[6:]))
    point_schema = ("partition int, offset long, key string, icao24 string, callsign string, origin_country string, last_contact long, "
                    "longitude double, latitude double, vertical_rate double, geo_altitude double, velocity double, on_ground boolean, category string")
    return spark.createDataFrame(flights, flight_schema), spark.createDataFrame(points, point_schema)


def predictions(features):
    rows = arrival.predict_arrivals(features, arrival.fit_arrival_model(features)).collect()
    return {(r.icao24, r.last_contact): r for r in rows}


def test_arrival_times_of_flights_never_seen(spark):
    found = predictions(arrival.arrival_features(*flights_and_points(spark)))
    assert len(found) == 60 * 30 and all(r.predicted_seconds >= 0 for r in found.values())
    learned = [r.remaining_seconds for r in found.values() if not r.held_out]
    held = [r for r in found.values() if r.held_out]
    mean = sum(learned) / len(learned)
    assert sum(abs(r.predicted_seconds - r.remaining_seconds) for r in held) < 0.5 * sum(abs(mean - r.remaining_seconds) for r in held)
    later = predictions(arrival.arrival_features(*flights_and_points(spark, longer=5000)))
    assert all(later[k].predicted_seconds == r.predicted_seconds for k, r in found.items())
    assert all(later[k].remaining_seconds == r.remaining_seconds + 5000 * r.held_out for k, r in found.items())


def test_no_flights_to_learn_from(spark):
    features = arrival.arrival_features(*flights_and_points(spark)).where(F.col("held_out"))
    assert {r.predicted_seconds for r in predictions(features).values()} == {None}
    assert predictions(features.limit(0)) == {}
