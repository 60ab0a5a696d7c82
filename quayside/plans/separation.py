"""The nearest other aircraft of every aircraft in the air, minute by minute.

Positions are cut into cubes of space around the earth's centre, so the poles and the 180th
meridian need no care. An aircraft is compared with those of the cubes that lie within its reach,
eight at most; who finds nobody within reach asks again further out. Crowded regions are thus
settled in small cubes and only remote aircraft look far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.dedup import keep_greatest
from quayside.plans.flights import clean_state_vectors
from quayside.plans.tracks import EARTH_RADIUS_KM, great_circle_km
from quayside.sources.storage import checkpoint_root
from quayside.sources.tables import read_table

FIRST_REACH_KM = 25.0
GROWTH = 4


def minute_positions(clean: DataFrame) -> DataFrame:
    """Where each aircraft (``key``) in the air was last seen in every minute."""
    placed = clean.where(F.col("key").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    minute = F.timestamp_seconds(F.floor(F.col("last_contact") / 60) * 60)
    rows = placed.select("key", minute.alias("minute"), "latitude", "longitude", "geo_altitude", "on_ground", "last_contact", "offset", "partition")
    last = keep_greatest(rows, ["key", "minute"], [F.col("last_contact"), F.col("offset"), F.col("partition")])
    return last.where("not on_ground").select("key", "minute", "latitude", "longitude", "geo_altitude")


def nearest_aircraft(positions: DataFrame) -> DataFrame:
    """``key, minute, nearest_key, distance_km, height_gap`` for every row of ``minute_positions``.

    Of equally near aircraft the smallest key is taken. An aircraft alone in its minute has nulls.
    """
    checkpoint_root(positions.sparkSession)  # sets a folder for checkpoints where the session has none
    north, east = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}
    points = positions.select("*", *[(EARTH_RADIUS_KM * at).alias(axis) for axis, at in axes.items()]).checkpoint()
    alone, settled, reach = points, [], FIRST_REACH_KM
    while True:
        near = _nearest_within(alone, points, reach).checkpoint()
        if reach > 2 * EARTH_RADIUS_KM:  # that holds the whole earth
            settled.append(near)
            break
        near = near.where(F.col("nearest.distance_km") < reach)  # nobody in another cube is as near
        settled.append(near)
        alone = alone.join(near, ["minute", "key"], "left_anti").checkpoint()
        reach *= GROWTH
    found = reduce(DataFrame.union, settled)
    return points.join(found, ["minute", "key"], "left").select(
        "key", "minute", F.col("nearest.key").alias("nearest_key"), "nearest.distance_km",
        F.abs(F.col("geo_altitude") - F.col("nearest.geo_altitude")).alias("height_gap"))


def _nearest_within(asking: DataFrame, points: DataFrame, reach: float) -> DataFrame:
    """``minute, key, nearest``: the nearest of ``points`` in the cubes that lie within ``reach`` km of each asking aircraft.

    A cube is two reaches long. Spark takes the table of askers and their cubes for no larger than
    that of the askers and might send it whole to every executor, so the join is told to shuffle.
    """
    def cube(at: Column) -> Column:
        return F.floor(at / (2 * reach))

    others = points.select("minute", *[cube(F.col(axis)).alias(f"c{axis}") for axis in "xyz"],
                           F.struct("key", "latitude", "longitude", "geo_altitude").alias("other"))
    around = asking.select("minute", "key", "latitude", "longitude",
                           *[F.sequence(cube(F.col(axis) - reach), cube(F.col(axis) + reach)).alias(f"c{axis}") for axis in "xyz"])
    for axis in "xyz":
        around = around.withColumn(f"c{axis}", F.explode(f"c{axis}"))
    met = around.hint("merge").join(others, ["minute", "cx", "cy", "cz"]).where(F.col("key") != F.col("other.key"))
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other.latitude"), F.col("other.longitude"))
    return met.groupBy("minute", "key").agg(
        F.min(F.struct(km.alias("distance_km"), F.col("other.key").alias("key"), F.col("other.geo_altitude").alias("geo_altitude"))).alias("nearest"))


def aircraft_separation(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_aircraft(minute_positions(clean_state_vectors(read_table(spark, folder, "state_messages"))))
