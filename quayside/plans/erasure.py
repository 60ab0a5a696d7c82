"""Erasing people from the stored commerce tables.

An erasure first works out what to delete, per table and day, and copies the rows that stay of every
touched day into tables of its own. Only then are those days replaced. A job that stops before the
plan is written has changed nothing; one that stops later is called again with the same name and
replaces the days once more from the copies. Until it has finished, no load may write to these tables.
Replaced files are deleted and the copies dropped, so no stored version keeps an erased row.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.maintenance import drop_snapshots
from quayside.plans.lakehouse import Lakehouse
from quayside.sources import sinks
from quayside.sources.tables import ddl_schema

TABLES = {"shop_customers": "customer_id", "shop_orders": "order_id", "order_lines": "order_id", "order_payments": "order_id",
          "order_reviews": "order_id"}  # each table with the key that its rows are erased by
DAY = "prcs_d"
PLAN_SCHEMA = ddl_schema(f"table_name string, {DAY} date, rows_before bigint, rows_erased bigint, copies string")


def erase_customers(lake: Lakehouse, requests: DataFrame, name: str) -> DataFrame:
    """Delete all rows of the people in ``requests(customer_unique_id)`` from the managed ``TABLES`` of ``lake``.

    Erased are the customers of those people, and the orders that any stored row gives to such a
    customer. ``name`` identifies the erasure. Returns one row per table and day stored before it:
    ``table_name, prcs_d, rows_before, rows_erased, rows_left``.
    """
    record = f"erasures/{name}"
    if lake.read_fact(record, PLAN_SCHEMA).isEmpty():
        _plan(lake, requests).coalesce(1).write.mode("overwrite").parquet(lake.fact_path(record))  # a row per table and day
    plan = lake.read_fact(record, PLAN_SCHEMA)
    for copies in [r[0] for r in plan.select("copies").distinct().collect()]:  # one name
        if lake.spark.catalog.databaseExists(copies):
            for table in TABLES:
                _replace_days(lake, plan.where(F.col("table_name") == table), table, copies)
            lake.spark.sql(f"DROP DATABASE `{copies}` CASCADE")
    left = reduce(DataFrame.union, [lake.read_table(t).groupBy(F.lit(t).alias("table_name"), DAY).agg(F.count("*").alias("rows_left"))
                                    for t in TABLES])
    return (plan.drop("copies").join(left, ["table_name", DAY], "left")
                .withColumn("rows_left", F.coalesce("rows_left", F.lit(0))))


def _plan(lake: Lakehouse, requests: DataFrame) -> DataFrame:
    """The counts of ``PLAN_SCHEMA``, after copying the rows that stay of every touched day."""
    spark, copies = lake.spark, f"erasure_{uuid.uuid4().hex[:12]}"
    sinks.ensure_database(spark, copies, f"{lake.root}/{copies}")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.format("parquet").saveAsTable(f"`{copies}`.`{name}`")
        return spark.table(f"`{copies}`.`{name}`")

    people = lake.read_table("shop_customers").join(requests, "customer_unique_id", "left_semi")
    customers = stored(people.select("customer_id").distinct(), "erased_customers")
    orders = stored(lake.read_table("shop_orders").join(customers, "customer_id", "left_semi").select("order_id").distinct(), "erased_orders")
    counts = []
    for table, key in TABLES.items():
        rows, erased = lake.read_table(table), customers if key == "customer_id" else orders
        per_day = stored(rows.select(DAY, key).join(erased.withColumn("erased", F.lit(True)), key, "left").groupBy(DAY)
                             .agg(F.count("*").alias("rows_before"), F.count("erased").alias("rows_erased")), f"{table}_counts")
        touched = [r[0] for r in per_day.where("rows_erased > 0").select(DAY).collect()]
        stored(rows.where(F.col(DAY).isin(touched)).join(erased, key, "left_anti").select(rows.columns), table)
        counts.append(per_day.select(F.lit(table).alias("table_name"), DAY, "rows_before", "rows_erased", F.lit(copies).alias("copies")))
    return reduce(DataFrame.union, counts)


def _replace_days(lake: Lakehouse, plan: DataFrame, table: str, copies: str) -> None:
    """Put the copied rows in the place of their days and drop the days that keep none; doing it again changes nothing."""
    emptied = [r[0] for r in plan.where("rows_erased = rows_before").select(DAY).collect()]
    drop_snapshots(lake.spark, lake.table(table), DAY, emptied)
    if lake.spark.catalog.tableExists(f"`{copies}`.`{table}`"):
        sinks.overwrite_partitions(lake.spark.table(f"`{copies}`.`{table}`"), sinks.table_location(lake.spark, lake.table(table)), DAY)
        lake.spark.catalog.refreshTable(lake.table(table))
