"""Hand-written cases for the commerce operators and jobs. All rows are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from table_folders import data_dir
from quayside.functions.time import parse_timestamp
from quayside.operators import maintenance
from quayside.operators.dedup import keep_greatest
from quayside.operators.upsert import merge_listed_columns
from quayside.plans import commerce
from quayside.plans.lakehouse import Lakehouse
from quayside.sources import incremental, landing, sinks
from quayside.sources.tables import read_parquet, read_table


def fresh(prefix="case-"):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def order_row(status, purchase="2023-01-01 10:00:00", day=dt.date(2023, 1, 1), order_id="o1"):
    return (order_id, "c1", status, purchase, None, None, None, "2023-01-20 00:00:00", day)


def test_most_advanced_status_wins(spark):
    rows = [order_row(s) for s in ["created", "delivered", "shipped", "bogus"]]
    best = commerce.rebuild_orders(spark.createDataFrame(rows, commerce.BRONZE_ORDERS))
    assert [r.status for r in best.collect()] == ["Delivered"]


def test_status_rank_ignores_case_and_padding(spark):
    rows = [order_row("  SHIPPED "), order_row("Approved")]
    best = commerce.rebuild_orders(spark.createDataFrame(rows, commerce.BRONZE_ORDERS)).collect()
    assert best[0].status == "Shipped"


def test_merge_takes_incoming_rank_upsert_keeps_newer(spark):
    schema = "id string, v string, ts timestamp"
    stored = spark.createDataFrame([("k", "stored", dt.datetime(2024, 1, 9))], schema)
    incoming = spark.createDataFrame([("k", "incoming", dt.datetime(2024, 1, 5))], schema)
    merged = merge_listed_columns(incoming, stored, ["id"]).collect()
    assert merged[0].v == "incoming"
    ranked = keep_greatest(stored.unionByName(incoming), ["id"], [F.col("ts")]).collect()
    assert ranked[0].v == "stored"


def test_merge_listed_columns_keeps_unlisted_and_inserts_new(spark):
    schema = "id string, a string, b string"
    target = spark.createDataFrame([("k1", "a-old", "b-old"), ("k2", "a2", "b2")], schema)
    source = spark.createDataFrame([("k1", "a-new", "b-new"), ("k3", "a3", "b3"), (None, "an", "bn")], schema)
    got = {r.id: (r.a, r.b) for r in merge_listed_columns(source, target, ["id"], ["b"]).collect()}
    assert got == {"k1": ("a-old", "b-new"), "k2": ("a2", "b2"), "k3": ("a3", "b3"), None: ("an", "bn")}


def test_parse_timestamp_is_24_hour_and_strict(spark):
    df = spark.createDataFrame([("2018-01-01 13:00:00",), ("2018-01-01 12:30:00",), ("junk",),
                                ("2023-02-30 10:00:00",), ("31/12/2023 10:00",), ("",)], "s string")
    got = [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()]
    assert got[:2] == [dt.datetime(2018, 1, 1, 13, 0), dt.datetime(2018, 1, 1, 12, 30)]
    assert got[2:] == [None, None, None, None]


def test_incremental_scan_takes_oldest_days_after_mark(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    bronze = spark.createDataFrame([(d, 1) for d in days], "prcs_d date, x int")
    mark_path = os.path.join(fresh(), "mark")
    assert incremental.read_mark(spark, mark_path) == incremental.FIRST_MARK
    incremental.write_mark(spark, mark_path, "2024-01-01")
    first = incremental.next_partitions(bronze, incremental.read_mark(spark, mark_path), 2)
    assert first == days[1:3]
    incremental.write_mark(spark, mark_path, incremental.new_mark(first, "2024-01-01"))
    second = incremental.next_partitions(bronze, incremental.read_mark(spark, mark_path), 2)
    assert second == days[3:]
    incremental.write_mark(spark, mark_path, incremental.new_mark(second, "x"))
    third = incremental.next_partitions(bronze, incremental.read_mark(spark, mark_path), 2)
    assert third == [] and incremental.new_mark(third, "2024-01-04") == "2024-01-04"


def test_short_checkpoint_line_means_first_run(spark):
    path = os.path.join(fresh(), "mark")
    incremental.write_mark(spark, path, "2024")
    assert incremental.read_mark(spark, path) == incremental.FIRST_MARK


def test_partition_overwrite_leaves_other_days(spark):
    path = os.path.join(fresh(), "fact")
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "x int, event_d date")
    sinks.overwrite_partitions(df, path, "event_d")
    sinks.overwrite_partitions(spark.createDataFrame([(3, dt.date(2024, 1, 2))], "x int, event_d date"), path, "event_d")
    got = sorted((r.x, r.event_d.day) for r in spark.read.parquet(path).collect())
    assert got == [(1, 1), (3, 2)]


def test_expiry_drops_only_old_snapshots_beyond_keep():
    now = dt.datetime(2024, 12, 31)
    days = [dt.date(2024, 12, 21) - dt.timedelta(days=i) for i in range(7)]
    expired = maintenance.expired_snapshots(days, now, dt.timedelta(days=3), 5)
    assert sorted(expired) == sorted(days)[:2]
    recent = [dt.date(2024, 12, 30) - dt.timedelta(days=i) for i in range(7)]
    assert maintenance.expired_snapshots(recent, now, dt.timedelta(days=3), 5) == [dt.date(2024, 12, 25), dt.date(2024, 12, 24)]


def test_rounding_is_half_away_from_zero_on_decimal_text(spark):
    df = spark.createDataFrame([(-6.795,), (1.005,), (2.675,), (-0.005,)], "x double")
    got = [r.r for r in df.select(F.round("x", 2).alias("r")).collect()]
    assert got == [-6.8, 1.01, 2.68, -0.01]


def test_order_loads_in_any_split_equal_full_rebuild(spark):
    folder = data_dir("sf0.001")
    bronze = read_table(spark, folder, "shop_orders")
    expected = commerce.rebuild_orders(bronze)
    lake = Lakehouse.at(spark, fresh("orders-"))
    commerce.run_until_caught_up(lambda: commerce.load_orders(lake, bronze, max_n=7))
    got = commerce.read_orders(lake)
    cols = commerce.ORDERS.fieldNames()
    assert oracle.rows_of_spark(got, cols) == oracle.rows_of_spark(expected, cols)


def test_order_load_stopped_before_its_mark_is_repeated(spark, monkeypatch):
    bronze = read_table(spark, data_dir("sf0.001"), "shop_orders")
    lake = Lakehouse.at(spark, fresh("orders-"))
    commerce.load_orders(lake, bronze, max_n=20)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Lakehouse, "set_mark", stop)
        commerce.load_orders(lake, bronze, max_n=20)
    assert commerce.load_orders(lake, bronze)[0] == incremental.next_partitions(bronze, incremental.FIRST_MARK, None)[20]
    cols = commerce.ORDERS.fieldNames()
    assert oracle.rows_of_spark(commerce.read_orders(lake), cols) == oracle.rows_of_spark(commerce.rebuild_orders(bronze), cols)


def test_order_replay_after_crash_changes_nothing(spark):
    folder = data_dir("sf0.001")
    bronze = read_table(spark, folder, "shop_orders")
    lake = Lakehouse.at(spark, fresh("orders-"))
    commerce.load_orders(lake, bronze)
    before = oracle.rows_of_spark(commerce.read_orders(lake), commerce.ORDERS.fieldNames())
    days = incremental.next_partitions(bronze, incremental.FIRST_MARK, None)
    lake.set_mark("orders", days[len(days) // 2].isoformat())
    commerce.load_orders(lake, bronze)
    after = oracle.rows_of_spark(commerce.read_orders(lake), commerce.ORDERS.fieldNames())
    assert before == after


def test_dimension_loads_one_at_a_time_equal_rebuild(spark):
    folder = data_dir("sf0.001")
    got = commerce.silver_customers(spark, folder)
    expected = commerce.rebuild_customers(read_table(spark, folder, "shop_customers"))
    cols = commerce.CUSTOMERS.fieldNames()
    assert oracle.rows_of_spark(got, cols) == oracle.rows_of_spark(expected, cols)


def test_fact_rerun_of_a_day_is_idempotent(spark):
    folder = data_dir("sf0.001")
    bronze = read_table(spark, folder, "order_payments")
    lake = Lakehouse.at(spark, fresh("payments-"))
    commerce.load_fact_days(lake, "payments", bronze, commerce.clean_order_payments)
    once = oracle.rows_of_spark(lake.read_fact("payments", commerce.ORDER_PAYMENTS), commerce.ORDER_PAYMENTS.fieldNames())
    lake.set_mark("payments", incremental.FIRST_MARK)
    commerce.load_fact_days(lake, "payments", bronze, commerce.clean_order_payments)
    twice = oracle.rows_of_spark(lake.read_fact("payments", commerce.ORDER_PAYMENTS), commerce.ORDER_PAYMENTS.fieldNames())
    assert once == twice


def test_reference_replace_switches_location_in_one_step(spark):
    lake = Lakehouse.at(spark, fresh("geo-"))
    schema = commerce.GEOLOCATION
    lake.ensure_table("geo", schema)
    first = sinks.table_location(spark, lake.table("geo"))
    rows = spark.createDataFrame([("01234", 1.0, 2.0, "A", "B", dt.date(2024, 1, 1))], schema)
    lake.replace("geo", rows)
    assert sinks.table_location(spark, lake.table("geo")) != first
    assert lake.read_table("geo").count() == 1


def test_landing_is_one_pass_and_idempotent(spark):
    root = os.path.join(fresh(), "orders")
    rows = spark.createDataFrame([order_row("created", "2023-05-01 10:00:00"), order_row("created", "2023-05-02 23:59:59"),
                                  order_row("created", "N/A"), order_row("created", None)], commerce.BRONZE_ORDERS)
    landing.land_by_event_day(rows, root, landing.purchase_day())
    landing.land_by_event_day(rows, root, landing.purchase_day())
    got = sorted(r.prcs_d.isoformat() for r in read_parquet(spark, root).collect())
    assert got == ["2023-05-01", "2023-05-02"]


def test_compaction_keeps_rows_and_bounds_files(spark):
    root = fresh("compact-")
    small = os.path.join(root, "small")
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).cast("string").alias("s"))
    df.repartition(40).write.parquet(small)
    database = "compact_case"
    sinks.ensure_database(spark, database, os.path.join(root, "catalog"))
    spark.sql(f"CREATE TABLE {database}.t USING parquet LOCATION '{small}'")
    from quayside.plans.bronze import compact_table
    location = compact_table(spark, f"{database}.t", os.path.join(root, "versions"))
    files = [f for f in os.listdir(location.replace("file:", "")) if f.endswith(".parquet")]
    assert len(files) <= 2
    assert sorted(r.id for r in spark.table(f"{database}.t").collect()) == list(range(5000))


@pytest.mark.parametrize("n", [1, 3])
def test_orders_catch_up_equals_full_load(spark, n):
    folder = data_dir("sf0.001")
    full = commerce.silver_orders(spark, folder)
    lake = Lakehouse.at(spark, fresh("catch-"))
    bronze = read_table(spark, folder, "shop_orders")
    days = incremental.next_partitions(bronze, incremental.FIRST_MARK, None)[:12]
    part = bronze.where(F.col("prcs_d").isin(days))
    commerce.run_until_caught_up(lambda: commerce.load_orders(lake, part, max_n=n, known_days=days))
    expected = commerce.rebuild_orders(part)
    cols = commerce.ORDERS.fieldNames()
    assert oracle.rows_of_spark(commerce.read_orders(lake), cols) == oracle.rows_of_spark(expected, cols)
    assert lake.mark("orders") == max(days).isoformat()
    assert full.count() > 0


def test_conform_schema_casts_fills_drops_and_orders(spark):
    from quayside.operators.schema import conform_schema, rename_columns
    from quayside.sources.tables import ddl_schema
    df = spark.createDataFrame([("7", "x", "extra", "bad")], "b string, a string, z string, c string")
    df = rename_columns(df, {"z": "zz", "missing": "nothing"})
    out = conform_schema(df, ddl_schema("a string, b int, c int, d date"))
    assert out.columns == ["a", "b", "c", "d"]
    assert out.collect()[0].asDict() == {"a": "x", "b": 7, "c": None, "d": None}


def test_rank_upsert_reads_only_stored_rows_of_incoming_keys(spark):
    from quayside.operators.upsert import rank_upsert
    schema = "id string, v int, ts timestamp"
    stored = spark.createDataFrame([("a", 1, dt.datetime(2024, 1, 9)), ("b", 2, dt.datetime(2024, 1, 1))], schema)
    batch = spark.createDataFrame([("a", 3, dt.datetime(2024, 1, 5)), ("c", 4, dt.datetime(2024, 1, 5))], schema)
    winners, affected = rank_upsert(batch, stored, ["id"], lambda df: keep_greatest(df, ["id"], [F.col("ts")]))
    assert sorted((r.id, r.v) for r in winners.collect()) == [("a", 1), ("c", 4)]
    assert [r.id for r in affected.collect()] == ["a"]


def test_mark_that_is_not_a_date_compares_as_text(spark):
    bronze = spark.createDataFrame([(dt.date(2024, 1, d), 1) for d in (1, 2)], "prcs_d date, x int")
    assert incremental.next_partitions(bronze, "2024-01-01x", None) == [dt.date(2024, 1, 2)]
    assert incremental.next_partitions(bronze, "2024-00-00", None) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_ingest_helpers_land_by_day_and_snapshot(spark, tmp_path):
    root = str(tmp_path / "bronze")
    orders = spark.createDataFrame([order_row("created", "2023-05-01 10:00:00")], commerce.BRONZE_ORDERS)
    landing.ingest_facts_by_date({"orders": (orders, "order_purchase_timestamp")}, root)
    assert [r.prcs_d for r in read_parquet(spark, f"{root}/orders").collect()] == [dt.date(2023, 5, 1)]
    dims = {"customers": spark.createDataFrame([("c1", "x")], "customer_id string, city string")}
    day = landing.ingest_dimensions(dims, root, dt.datetime(2025, 1, 5, 2, 2, 21))
    row = read_parquet(spark, f"{root}/customers").collect()[0]
    assert (day, row._created_dttm, row.prcs_d) == (dt.date(2025, 1, 5), dt.datetime(2025, 1, 5, 2, 2, 21), day)
    landing.ingest_snapshots(dims, str(tmp_path / "snap"), dt.datetime(2025, 2, 1, 8, 0))
    assert read_parquet(spark, str(tmp_path / "snap" / "customers")).collect()[0]._ingested_at == dt.datetime(2025, 2, 1, 8, 0)


def test_union_with_priority(spark):
    from quayside.operators.upsert import union_with_priority
    new = spark.createDataFrame([("a", 1)], "k string, v int")
    stored = spark.createDataFrame([(2, "a")], "v int, k string")
    assert sorted(tuple(r) for r in union_with_priority(new, stored).collect()) == [("a", 1, 1), ("a", 2, 2)]
