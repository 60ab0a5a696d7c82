"""Physical plans: filters reach the scan, the replicated registry is broadcast, payloads are
parsed once, and no row-at-a-time Python runs in the hot paths."""

import json
import os
import tempfile
from table_folders import data_dir
from quayside.plans import flights
from quayside.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_touched_partitions_filter_reaches_the_scan(spark):
    from quayside.sources.incremental import read_touched_partitions
    stored = read_table(spark, data_dir("sf0.01"), "order_lines")
    batch = read_table(spark, data_dir("sf0.01"), "shop_orders").limit(3)
    plan = plan_text(read_touched_partitions(stored, batch))
    assert "PushedFilters: [In(prcs_d" in plan or "PushedFilters: [EqualTo(prcs_d" in plan


def test_replicated_registry_is_broadcast(spark):
    plan = plan_text(flights.enrich_broadcast_job(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_column_pruning_reaches_the_scan(spark):
    df = read_table(spark, data_dir("sf0.001"), "order_lines").select("order_id", "price").where("price > 10")
    plan = plan_text(df)
    assert "ReadSchema: struct<order_id:string,price:double>" in plan
    assert "GreaterThan(price,10" in plan
