"""What each flight did between its first and last sighting, from its aircraft's telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.dedup import keep_greatest
from quayside.operators.stream_time import prior_max
from quayside.plans.flights import FLIGHT_COLUMNS, clean_state_vectors, validate_flights
from quayside.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
SLICE_S = 3600


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance between two points in degrees along the surface of a sphere (haversine)."""
    north, east = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    h = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def track_points(clean: DataFrame) -> DataFrame:
    """One point per aircraft and contact time, with the time of the aircraft's point before it and the way from there.

    Legs are measured once per aircraft, in bounded stretches of time; a flight adds up those of its points.
    """
    points = keep_greatest(clean.select("icao24", "last_contact", "longitude", "latitude", "geo_altitude", "velocity", "offset", "partition"),
                           ["icao24", "last_contact"], [F.col("offset"), F.col("partition")])
    points = prior_max(points.withColumn("here", F.struct("last_contact", "latitude", "longitude")), "here", ["last_contact"], ["icao24"],
                       F.floor(F.col("last_contact") / 86_400), out="before")
    leg = great_circle_km(F.col("before.latitude"), F.col("before.longitude"), F.col("latitude"), F.col("longitude"))
    return points.select("icao24", "last_contact", "geo_altitude", "velocity", F.col("before.last_contact").alias("previous"), leg.alias("leg_km"))


def known_flights(flights: DataFrame) -> DataFrame:
    """The valid flights, one per ``icao24`` and ``firstSeen``; the last arrived record holds."""
    return keep_greatest(flights.where("valid").select("timestamp", "offset", "partition", *FLIGHT_COLUMNS),
                         ["icao24", "firstSeen"], [F.col("timestamp"), F.col("offset"), F.col("partition")])


def points_of_flights(flights: DataFrame, points: DataFrame) -> DataFrame:
    """Every flight with each point of its aircraft from ``firstSeen`` to ``lastSeen``.

    Flights meet points by aircraft and hour, so a busy address is spread over its hours.
    """
    points = points.withColumn("hour", F.floor(F.col("last_contact") / SLICE_S))
    hours = points.agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))  # no hours outside the telemetry
    first = F.greatest(F.floor(F.col("firstSeen") / SLICE_S), F.col("first_hour"))
    last = F.least(F.floor(F.col("lastSeen") / SLICE_S), F.col("last_hour"))
    spans = (flights.crossJoin(F.broadcast(hours)).where(first <= last)  # a single row
                    .select(*flights.columns, F.explode(F.sequence(first, last)).alias("hour")))
    return (spans.join(points, ["icao24", "hour"]).where(F.col("last_contact").between(F.col("firstSeen"), F.col("lastSeen")))
                 .drop("hour"))


def track_summary(flights: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per known flight, also without points."""
    known = known_flights(flights)
    met = points_of_flights(known.select("icao24", "firstSeen", "lastSeen"), track_points(clean))
    flown = met.groupBy("icao24", "firstSeen").agg(
        F.count("*").alias("point_count"), F.sum(F.when(F.col("previous") >= F.col("firstSeen"), F.col("leg_km"))).alias("track_km"),
        F.max("geo_altitude").alias("max_altitude"), F.avg("velocity").alias("avg_velocity"))
    return known.join(flown, ["icao24", "firstSeen"], "left").select(
        "icao24", F.col("firstSeen").alias("first_seen"), F.col("lastSeen").alias("last_seen"), F.col("estDepartureAirport").alias("departure_airport"),
        F.col("estArrivalAirport").alias("arrival_airport"), F.coalesce("point_count", F.lit(0)).alias("point_count"),
        F.coalesce("track_km", F.lit(0.0)).alias("track_km"), "max_altitude", "avg_velocity")


def flight_track_summary(spark: SparkSession, folder: str) -> DataFrame:
    return track_summary(validate_flights(read_table(spark, folder, "flight_messages")),
                         clean_state_vectors(read_table(spark, folder, "state_messages")))
