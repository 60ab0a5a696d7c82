"""Sensor table change feed: current state with full-row updates, and with relative
(delta) updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import changes as C
from quayside.operators.stream_time import prior_max
from quayside.sources.tables import read_table

VALUES = ["device_type", "temperature", "status", "last_updated"]


def current_state(feed: DataFrame) -> DataFrame:
    """Live sensors after applying inserts, full-row updates and deletes in sequence order."""
    state = C.fold_full_row_changes(feed, "sensor_id", "seq", "op", VALUES)
    return C.live_rows(state, "sensor_id", VALUES)


def delta_state(feed: DataFrame) -> DataFrame:
    """Live sensors when updates carry a relative temperature change."""
    once = C.distinct_changes(feed, "sensor_id", "seq")
    return C.relative_state(once, "sensor_id", "seq", "op", "temperature", "delta", ["device_type"], "last_updated")


def sensor_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(read_table(spark, folder, "sensor_changes")).select(
        "sensor_id", "device_type", "temperature", "status", "last_updated", "last_seq")


def sensor_delta_state(spark: SparkSession, folder: str) -> DataFrame:
    return delta_state(read_table(spark, folder, "sensor_changes")).select(
        "sensor_id", "device_type", F.col("temperature"), "updates", "last_updated")


def history(feed: DataFrame) -> DataFrame:
    """Every version of each sensor's row, with the time from which it held and, unless it still does, until when.

    Changes count in sequence order and once each. A version starts with an insert, or with an
    update of a live row, and ends with the next change that applies; after a delete there is a gap.
    What comes before and after a change is looked up in bounded stretches of the sequence.
    """
    once = C.distinct_changes(feed, "sensor_id", "seq")
    begun = once.withColumn("begun", F.when(F.col("op") != "UPDATE", F.struct("seq", "op")))
    applied = (prior_max(begun, "begun", ["seq"], ["sensor_id"], out="before")
               .where((F.col("op") == "INSERT") | (F.col("before.op") == "INSERT"))
               .withColumn("back", -F.col("seq")).withColumn("step", F.struct("back", "last_updated")))
    followed = prior_max(applied, "step", ["back"], ["sensor_id"], out="next")
    return followed.where("op <> 'DELETE'").select("sensor_id", "seq", "device_type", "temperature", "status",
                                                   F.col("last_updated").alias("valid_from"), F.col("next.last_updated").alias("valid_to"))


def sensor_history(spark: SparkSession, folder: str) -> DataFrame:
    return history(read_table(spark, folder, "sensor_changes"))


def device_summary(current: DataFrame) -> DataFrame:
    """Live sensors per device type with their mean and range of temperature."""
    return current.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("sensors"),
        F.avg("temperature").cast("decimal(9,4)").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"))


def sensor_device_summary(spark: SparkSession, folder: str) -> DataFrame:
    return device_summary(current_state(read_table(spark, folder, "sensor_changes")))
