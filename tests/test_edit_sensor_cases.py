"""Hand-written cases for the edit-trend and sensor jobs. All messages and changes are made
up for the tests."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

import oracle
from table_folders import data_dir
from quayside.plans import sensors
from quayside.sources import sinks
from quayside.sources.tables import read_table

MESSAGES = "message_id string, payload string, publish_time timestamp"
BASE = dt.datetime(2025, 6, 2, 0, 0, 0)


def message(i, seconds, domain="a.example", type_="edit", bot=False, dt_text=None):
    when = BASE + dt.timedelta(seconds=seconds)
    body = {"meta": {"dt": dt_text or when.strftime("%Y-%m-%dT%H:%M:%S.%fZ")}, "type": type_, "bot": bot,
            "server_name": domain, "title_url": f"https://{domain}/wiki/T", "id": i}
    return (f"m{i:03d}", json.dumps(body), BASE + dt.timedelta(minutes=i))


def test_a_repeated_batch_replaces_its_rows(spark, tmp_path):
    schema = spark.createDataFrame([], "entity string, batch_id bigint").schema
    table = sinks.register_table(spark, "`default`.`repeated_batches`", schema, str(tmp_path / "table"), "batch_id")
    for batch, rows in [(0, ["a", "b"]), (1, ["c"]), (1, ["d", "d"]), (2, [])]:
        sinks.write_batch(spark, table, spark.createDataFrame([(r,) for r in rows], "entity string"), batch)
    assert sorted(map(tuple, spark.table(table).collect())) == [("a", 0), ("b", 0), ("d", 1), ("d", 1)]


CHANGES = ("sensor_id string, device_type string, temperature decimal(5,2), status string, "
           "last_updated timestamp, op string, seq bigint, delta decimal(5,2)")


def change(key, op, seq, temp=None, delta=None, device="HVAC"):
    when = BASE + dt.timedelta(seconds=seq)
    if op == "DELETE":
        return (key, None, None, None, when, op, seq, None)
    return (key, device, Decimal(temp) if temp else None, "ACTIVE", when, op, seq, Decimal(delta) if delta else None)


def test_delta_state(spark):
    rows = [change("a", "INSERT", 1, "20.00"), change("a", "UPDATE", 2, "21.50", "1.50"),
            change("a", "UPDATE", 3, "21.25", "-0.25"), change("a", "UPDATE", 3, "21.25", "-0.25"),
            change("b", "INSERT", 4, "10.00"), change("b", "DELETE", 5), change("b", "UPDATE", 6, "11.00", "1.00"),
            change("c", "UPDATE", 7, "5.00", "5.00")]
    got = [(r.sensor_id, r.temperature, r.updates) for r in sensors.delta_state(spark.createDataFrame(rows, CHANGES)).collect()]
    assert got == [("a", Decimal("21.25"), 2)]


def test_current_state_is_order_and_replay_independent(spark):
    rows = [change("a", "INSERT", 1, "20.00"), change("a", "UPDATE", 2, "22.00"), change("b", "INSERT", 3, "9.00"),
            change("b", "DELETE", 4), change("b", "UPDATE", 5, "9.50"), change("c", "DELETE", 6),
            change("d", "INSERT", 7, "1.00"), change("d", "DELETE", 8), change("d", "INSERT", 9, "3.00")]
    forward = spark.createDataFrame(rows, CHANGES)
    shuffled = spark.createDataFrame(list(reversed(rows)) + rows[:3], CHANGES)
    a = sorted((r.sensor_id, r.temperature, r.last_seq) for r in sensors.current_state(forward).collect())
    b = sorted((r.sensor_id, r.temperature, r.last_seq) for r in sensors.current_state(shuffled).collect())
    assert a == b == [("a", Decimal("22.00"), 2), ("d", Decimal("3.00"), 9)]


def test_current_state_folds_in_batches(spark):
    from quayside.operators import changes
    feed = read_table(spark, data_dir("sf0.001"), "sensor_changes")
    first, second = feed.where(F.col("seq") % 2 == 0), feed.where(F.col("seq") % 2 == 1)
    state = changes.merge_full_row_states(
        changes.fold_full_row_changes(first, "sensor_id", "seq", "op", sensors.VALUES).unionByName(
            changes.fold_full_row_changes(second, "sensor_id", "seq", "op", sensors.VALUES)), "sensor_id")
    split = changes.live_rows(state, "sensor_id", sensors.VALUES)
    cols = ["sensor_id", "temperature", "last_seq"]
    assert oracle.rows_of_spark(split, cols) == oracle.rows_of_spark(sensors.current_state(feed), cols)


def test_sensor_stream_with_replays_equals_batch(spark):
    from quayside.streaming import sensors as stream_sensors
    feed = read_table(spark, data_dir("sf0.001"), "sensor_changes")
    root = tempfile.mkdtemp(prefix="sensors-", dir="/tmp")
    source = os.path.join(root, "changes")
    hi = feed.agg(F.max("seq")).collect()[0][0]
    cuts = [0, hi // 3, 2 * hi // 3, hi + 1]
    for lo, up in zip(cuts, cuts[1:]):
        feed.where((F.col("seq") >= lo) & (F.col("seq") < up)).coalesce(1).write.mode("append").parquet(source)
    # a replayed slice arriving after later changes
    feed.where(F.col("seq") < cuts[1]).coalesce(1).write.mode("append").parquet(source)
    stream_sensors.run_sensor_state(spark, source, os.path.join(root, "job"), max_files_per_trigger=1)
    cols = ["sensor_id", "temperature", "last_updated"]
    got = stream_sensors.current_sensors(spark, os.path.join(root, "job"))
    assert oracle.rows_of_spark(got, cols) == oracle.rows_of_spark(sensors.current_state(feed), cols)
    got_delta = stream_sensors.delta_sensors(spark, os.path.join(root, "job"))
    dcols = ["sensor_id", "device_type", "temperature", "updates", "last_updated"]
    assert oracle.rows_of_spark(got_delta, dcols) == oracle.rows_of_spark(sensors.delta_state(feed), dcols)


def test_sensor_stream_counts_changes_that_arrive_late(spark, tmp_path):
    """Made-up changes, newest batch first and one batch twice, with a stop between."""
    from quayside.streaming import sensors as stream_sensors
    batches = [[change("a", "UPDATE", 3, "21.25", "-0.25"), change("b", "DELETE", 6), change("c", "INSERT", 9, "5.00")],
               [change("a", "UPDATE", 2, "21.50", "1.50"), change("b", "INSERT", 4, "9.00"), change("c", "UPDATE", 8, "7.00", "2.00")],
               [change("a", "INSERT", 1, "20.00"), change("c", "INSERT", 7, "1.00"), change("d", "UPDATE", 10, "5.00", "1.00")]]
    source, root = str(tmp_path / "changes"), str(tmp_path / "job")
    for n in (0, 1, 0, 2):
        spark.createDataFrame(batches[n], CHANGES).coalesce(1).write.mode("append").parquet(source)
        if n:
            stream_sensors.run_sensor_state(spark, source, root, max_files_per_trigger=1)
    feed = spark.createDataFrame([row for batch in batches for row in batch], CHANGES)
    cols = ["sensor_id", "device_type", "temperature", "last_updated", "last_seq"]
    assert oracle.rows_of_spark(stream_sensors.current_sensors(spark, root), cols) == oracle.rows_of_spark(sensors.current_state(feed), cols)
    cols = ["sensor_id", "device_type", "temperature", "updates", "last_updated"]
    assert oracle.rows_of_spark(stream_sensors.delta_sensors(spark, root), cols) == oracle.rows_of_spark(sensors.delta_state(feed), cols)
