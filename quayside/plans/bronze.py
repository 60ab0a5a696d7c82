"""Bronze-layer jobs of the commerce lakehouse: landing extracts by day, choosing and
reading partitions incrementally, point-in-time reads and table upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import maintenance
from quayside.sources import landing, sinks
from quayside.sources.incremental import (next_partitions, partition_row_counts, read_mark,
                                          read_touched_partitions, write_mark)
from quayside.sources.storage import run_folder
from quayside.sources.tables import ddl_schema, read_parquet, read_table

DAY = "prcs_d"

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                 "order_delivered_carrier_date", "order_delivered_customer_date",
                 "order_estimated_delivery_date"]
LINE_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                "freight_value"]
CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                    "customer_state", "_created_dttm"]

# Load time of the customer snapshot landed by ``land_dimension_snapshot``.
SNAPSHOT_LOAD_TS = dt.datetime(2025, 1, 5, 2, 2, 21)


def land_facts_by_event_day(spark: SparkSession, folder: str) -> DataFrame:
    """Land raw order rows into day folders of their purchase day, read back."""
    root = f"{run_folder(spark, 'land-orders')}/orders"
    landing.land_by_event_day(read_table(spark, folder, "shop_orders"), root, landing.purchase_day())
    return read_parquet(spark, root).select(*ORDER_COLUMNS, DAY)


def land_child_facts_by_parent_day(spark: SparkSession, folder: str) -> DataFrame:
    """Land order lines under their parent order's purchase day, read back."""
    root = f"{run_folder(spark, 'land-lines')}/order_lines"
    landing.land_children_by_parent_day(read_table(spark, folder, "order_lines"),
                                        read_table(spark, folder, "shop_orders"), "order_id",
                                        landing.purchase_day(), root)
    return read_parquet(spark, root).select(*LINE_COLUMNS, DAY)


def land_dimension_snapshot(spark: SparkSession, folder: str, load_ts: dt.datetime = SNAPSHOT_LOAD_TS) -> DataFrame:
    """Land the newest customer extract as the snapshot of ``load_ts``, read back."""
    from quayside.plans.commerce import newest_snapshot

    root = f"{run_folder(spark, 'land-customers')}/customers"
    extract = newest_snapshot(read_table(spark, folder, "shop_customers")).select(*CUSTOMER_COLUMNS)
    day = landing.land_snapshot(extract, root, load_ts)
    return read_parquet(spark, root).where(F.col(DAY) == F.lit(day)).select(*CUSTOMER_COLUMNS, DAY)


def incremental_partition_scan(spark: SparkSession, folder: str, mark: str = "2023-06-30",
                               max_n: int = 5) -> DataFrame:
    """The next ``max_n`` order partitions after a stored mark, with their row counts and
    the mark to store once they are written."""
    checkpoint = f"{run_folder(spark, 'scan-orders')}/mark"
    write_mark(spark, checkpoint, mark)
    bronze = read_table(spark, folder, "shop_orders")
    days = next_partitions(bronze, read_mark(spark, checkpoint), max_n)
    return partition_row_counts(bronze, days).select(DAY, "rows", "new_mark")


def read_touched_order_lines(spark: SparkSession, folder: str,
                             first: dt.date = dt.date(2024, 3, 1), last: dt.date = dt.date(2024, 3, 7)) -> DataFrame:
    """Stored order-line partitions touched by the order rows landed from ``first`` to ``last``."""
    stored = read_table(spark, folder, "order_lines")
    batch = read_table(spark, folder, "shop_orders").where(F.col(DAY).between(F.lit(first), F.lit(last)))
    return read_touched_partitions(stored, batch).select(*LINE_COLUMNS, DAY)


def read_geolocation_as_of(spark: SparkSession, folder: str,
                           as_of: dt.datetime = dt.datetime(2024, 6, 30, 23, 59, 59)) -> DataFrame:
    """The geolocation snapshot current at ``as_of``."""
    return maintenance.snapshot_as_of(read_table(spark, folder, "zip_geolocation"), as_of)


def compact_table(spark: SparkSession, table: str, versions_root: str,
                  target_bytes: int = maintenance.TARGET_FILE_BYTES) -> str:
    """Rewrite an unpartitioned catalog table into files near ``target_bytes``.

    The compacted copy is written to a new location and the table switched to it in one
    catalog operation, so readers see the old files or the new ones, never a mix.
    """
    source = spark.table(table)
    total = maintenance.total_file_bytes(spark, sinks.table_location(spark, table))
    files = maintenance.compacted_file_count(total, target_bytes)
    compacted = maintenance.compact(source, files, source.rdd.getNumPartitions())
    new_location = f"{versions_root.rstrip('/')}/compacted-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    compacted.write.mode("errorifexists").parquet(new_location)
    sinks.switch_table_location(spark, table, new_location)
    return new_location


def expire_snapshots(spark: SparkSession, table: str, now: dt.datetime, age: dt.timedelta,
                     keep: int, column: str = DAY) -> list[dt.date]:
    """Drop the snapshot partitions of a managed table that are older than ``now - age`` and
    not among the ``keep`` newest. The partition list comes from the catalog, not a scan."""
    days = [dt.date.fromisoformat(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    expired = maintenance.expired_snapshots(days, now, age, keep)
    maintenance.drop_snapshots(spark, table, column, expired)
    return expired


def append_by_day(spark: SparkSession, table: str, rows: DataFrame, column: str = DAY) -> None:
    """Append rows to a table partitioned by ``column`` in one write, each day's rows
    clustered together (a heavy day is still split over several tasks). Appending never
    replaces rows, so repeats stay."""
    sinks.append_to_table(spark, table, rows, column)


PAYMENT_DDL = ("order_id string, payment_sequential int, payment_type string, payment_installments int, "
               "payment_value double, prcs_d date")


def append_silver_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Create a day-partitioned payments table if absent and append every day's rows to it."""

    root = run_folder(spark, "append-payments")
    database = f"append_{root.rsplit('-', 1)[-1]}"
    sinks.ensure_database(spark, database, f"{root}/catalog")
    table = f"`{database}`.`order_payments`"
    sinks.create_table_if_absent(spark, table, ddl_schema(PAYMENT_DDL), f"{root}/order_payments", [DAY])
    rows = read_table(spark, folder, "order_payments")
    append_by_day(spark, table, rows)
    return spark.table(table)


def land_reference_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Land the newest geolocation extract again as the snapshot of 2025-01-06, beside the snapshots already stored."""
    root = f"{run_folder(spark, 'land-reference')}/zip_geolocation"
    stored = read_table(spark, folder, "zip_geolocation")
    sinks.overwrite_partitions(stored, root, DAY)
    newest = stored.agg(F.max(DAY)).first()[0]
    landing.land_snapshot(stored.where(F.col(DAY) == F.lit(newest)), root, dt.datetime(2025, 1, 6, 3, tzinfo=dt.timezone.utc), "_ingested_at")
    return spark.read.parquet(root)
