"""Commerce lakehouse: bronze extracts -> cleaned, deduplicated, upserted silver tables -> gold.

Bronze tables are extracts landed by day (``prcs_d``). Silver tables come in four kinds:

* type-1 dimensions (customers, sellers, products): the latest row per key, merged into the
  stored table one load at a time;
* reference dimensions (geolocation, category translation): replaced whole from the newest
  snapshot;
* the accumulating order fact: one row per order holding its most advanced status row;
  runs store the best rows of their days, and an order's best stored row is its current one;
* transactional facts (items, payments, reviews): deduplicated within each bronze day and
  written by day with partition overwrite.

Each silver table has a pure "rebuild" function (the whole bronze table in, the silver
table out) and an incremental job that processes the days after its stored mark. The jobs
are built so that processing days one at a time, several at a time or all at once gives
the same table, which the tests check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.codes import status_rank
from quayside.functions.text import lower_trimmed, title_trimmed, trim_spaces, upper_trimmed
from quayside.functions.time import date_of, month_start, parse_timestamp
from quayside.operators.dedup import asc, keep_greatest, keep_least
from quayside.operators.schema import conform_schema
from quayside.operators.upsert import merge_listed_columns
from quayside.plans.lakehouse import Lakehouse
from quayside.sources import sinks
from quayside.sources.incremental import FIRST_MARK, new_mark, next_partitions, scan_partitions
from quayside.sources.storage import run_folder
from quayside.sources.tables import ddl_schema, read_table

DAY = "prcs_d"


def _schema(ddl: str) -> T.StructType:
    return ddl_schema(ddl)


CUSTOMERS = _schema("customer_id string, customer_unique_id string, zip_code_prefix string, city string, "
                    "state string, created_date_time timestamp, event_d date")
SELLERS = _schema("seller_id string, zip_code_prefix string, city string, state string, "
                  "created_date_time timestamp, event_d date")
PRODUCTS = _schema("product_id string, category string, name_length int, description_length int, "
                   "number_of_photos int, weight double, length double, height double, width double, "
                   "created_date_time timestamp, event_d date")
GEOLOCATION = _schema("zip_code_prefix string, latitude double, longitude double, city string, state string, "
                      "process_d date")
CATEGORY_TRANSLATION = _schema("category_name string, category_english_translation string, process_d date")
ORDERS = _schema("order_id string, customer_id string, status string, purchase_timestamp timestamp, "
                 "delivered_carrier_timestamp timestamp, delivered_customer_timestamp timestamp, "
                 "estimated_delivery_timestamp timestamp, prcs_d date")
ORDER_ITEMS = _schema("order_id string, order_item_id string, product_id string, seller_id string, "
                      "shipping_limit_date timestamp, price double, freight_value double, event_d date")
ORDER_PAYMENTS = _schema("order_id string, payment_sequential int, payment_type string, "
                         "payment_installments int, payment_value double, event_d date")
ORDER_REVIEWS = _schema("review_id string, order_id string, score int, comment_message string, "
                        "creation_date timestamp, answer_timestamp timestamp, event_d date")

# Raw order status rows as they land in bronze.
BRONZE_ORDERS = _schema("order_id string, customer_id string, order_status string, "
                        "order_purchase_timestamp string, order_approved_at string, "
                        "order_delivered_carrier_date string, order_delivered_customer_date string, "
                        "order_estimated_delivery_date string, prcs_d date")


# --------------------------------------------------------------------------------------
# Cleaning: bronze rows -> silver columns (row by row, no shuffle)
# --------------------------------------------------------------------------------------

def clean_customers(bronze: DataFrame) -> DataFrame:
    """Rename, upper-case city and state, take the load stamp and its date. Keeps ``prcs_d``."""
    return bronze.select(
        F.col("customer_id"),
        F.col("customer_unique_id"),
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        upper_trimmed("customer_city").alias("city"),
        upper_trimmed("customer_state").alias("state"),
        F.col("_created_dttm").cast("timestamp").alias("created_date_time"),
        date_of("_created_dttm").alias("event_d"),
        F.col(DAY),
    )


def clean_sellers(bronze: DataFrame) -> DataFrame:
    """Trim the seller key, upper-case place names, take the load stamp. Keeps ``prcs_d``."""
    return bronze.select(
        trim_spaces("seller_id").alias("seller_id"),
        trim_spaces("seller_zip_code_prefix").alias("zip_code_prefix"),
        upper_trimmed("seller_city").alias("city"),
        upper_trimmed("seller_state").alias("state"),
        F.col("_created_dttm").cast("timestamp").alias("created_date_time"),
        date_of("_created_dttm").alias("event_d"),
        F.col(DAY),
    )


def _whole_number(c: str) -> Column:
    # Measures arrive as doubles holding whole numbers; go through double so "40.0" casts.
    return F.col(c).cast("double").cast("int")


def clean_products(bronze: DataFrame) -> DataFrame:
    """Rename, trim the category (case kept), type the measures. Keeps ``prcs_d``."""
    return bronze.select(
        F.col("product_id"),
        trim_spaces("product_category_name").alias("category"),
        _whole_number("product_name_lenght").alias("name_length"),
        _whole_number("product_description_lenght").alias("description_length"),
        _whole_number("product_photos_qty").alias("number_of_photos"),
        F.col("product_weight_g").cast("double").alias("weight"),
        F.col("product_length_cm").cast("double").alias("length"),
        F.col("product_height_cm").cast("double").alias("height"),
        F.col("product_width_cm").cast("double").alias("width"),
        F.col("_created_dttm").cast("timestamp").alias("created_date_time"),
        date_of("_created_dttm").alias("event_d"),
        F.col(DAY),
    )


def latest_per_key(cleaned: DataFrame, key: str, stamp: str = "created_date_time") -> DataFrame:
    """Type-1 source rows: per key the row of the latest load, then the latest stamp, then
    the greatest remaining columns. Over one load this is the within-load dedup; over
    several it equals applying the loads one at a time."""
    return keep_greatest(cleaned, [key], [F.col(DAY), F.col(stamp)])


def clean_geolocation(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        # Spark rounds the shortest decimal text of a double half away from zero.
        F.round(F.col("geolocation_lat").cast("double"), 2).alias("latitude"),
        F.round(F.col("geolocation_lng").cast("double"), 2).alias("longitude"),
        upper_trimmed("geolocation_city").alias("city"),
        upper_trimmed("geolocation_state").alias("state"),
        F.col(DAY).alias("process_d"),
    )


def clean_category_translation(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        lower_trimmed("product_category_name").alias("category_name"),
        lower_trimmed("product_category_name_english").alias("category_english_translation"),
        F.col(DAY).alias("process_d"),
    )


def newest_snapshot(bronze: DataFrame, column: str = DAY) -> DataFrame:
    """Rows of the greatest snapshot day only.

    The greatest day is one scalar, fetched first and applied as a literal filter, so the
    scan of the rows prunes every older snapshot.
    """
    newest = bronze.agg(F.max(column)).collect()[0][0]
    return bronze.where(F.col(column) == F.lit(newest)) if newest is not None else bronze.limit(0)


def order_ranking(df: DataFrame) -> list[Column]:
    """Total order of order status rows: most advanced status, then the greatest purchase
    time text, then the latest landing day (remaining columns break further ties)."""
    return [asc(status_rank("order_status")), F.col("order_purchase_timestamp"), F.col(DAY)]


def best_order_rows(bronze_orders: DataFrame) -> DataFrame:
    """Per order the winning raw status row."""
    rows = bronze_orders.where(F.col(DAY).isNotNull())
    return keep_greatest(rows, ["order_id"], order_ranking(rows))


def clean_orders(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("order_id"),
        F.col("customer_id"),
        title_trimmed("order_status").alias("status"),
        parse_timestamp("order_purchase_timestamp").alias("purchase_timestamp"),
        parse_timestamp("order_delivered_carrier_date").alias("delivered_carrier_timestamp"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_customer_timestamp"),
        parse_timestamp("order_estimated_delivery_date").alias("estimated_delivery_timestamp"),
        F.col(DAY),
    )


def clean_order_items(bronze_days: DataFrame) -> DataFrame:
    """Dedup lines within each bronze day, parse the shipping limit, event day = bronze day."""
    typed = bronze_days.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        F.col("price").cast("double").alias("price"),
        F.col("freight_value").cast("double").alias("freight_value"),
        F.col(DAY).alias("event_d"),
    )
    return keep_greatest(typed, ["order_id", "order_item_id", "event_d"])


def clean_order_payments(bronze_days: DataFrame) -> DataFrame:
    typed = bronze_days.select(
        "order_id",
        F.col("payment_sequential").cast("int").alias("payment_sequential"),
        "payment_type",
        F.col("payment_installments").cast("int").alias("payment_installments"),
        F.col("payment_value").cast("double").alias("payment_value"),
        F.col(DAY).alias("event_d"),
    )
    return keep_greatest(typed, ["order_id", "payment_sequential", "event_d"])


def clean_order_reviews(bronze_days: DataFrame) -> DataFrame:
    """Latest answer per review and order within each bronze day; review fields renamed.

    The dedup compares the raw answer text (then the other raw columns) before parsing, so
    an unparseable answer time still orders the same way it would in the extract.
    """
    ranked = keep_greatest(bronze_days.where(F.col(DAY).isNotNull()),
                           ["review_id", "order_id", DAY], [F.col("review_answer_timestamp")])
    return ranked.select(
        "review_id", "order_id",
        F.col("review_score").cast("int").alias("score"),
        F.col("review_comment_message").alias("comment_message"),
        parse_timestamp("review_creation_date").alias("creation_date"),
        parse_timestamp("review_answer_timestamp").alias("answer_timestamp"),
        F.col(DAY).alias("event_d"),
    )


# --------------------------------------------------------------------------------------
# Full rebuilds (whole bronze table -> silver table), used by gold reports and as checks
# --------------------------------------------------------------------------------------

def rebuild_customers(bronze: DataFrame) -> DataFrame:
    return latest_per_key(clean_customers(bronze), "customer_id").select(*CUSTOMERS.fieldNames())


def rebuild_orders(bronze: DataFrame) -> DataFrame:
    return clean_orders(best_order_rows(bronze))


def rebuild_order_items(bronze: DataFrame) -> DataFrame:
    return clean_order_items(bronze)


def rebuild_order_payments(bronze: DataFrame) -> DataFrame:
    return clean_order_payments(bronze)


def rebuild_order_reviews(bronze: DataFrame) -> DataFrame:
    return clean_order_reviews(bronze)


def latest_day_rows(silver_fact: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key of a by-day fact: the row of the latest event day."""
    return keep_greatest(silver_fact, keys, [F.col("event_d")])


# --------------------------------------------------------------------------------------
# Incremental jobs
# --------------------------------------------------------------------------------------

def load_type1_dimension(lake: Lakehouse, name: str, bronze: DataFrame, schema: T.StructType,
                         clean, key: str, max_n: int | None = 1,
                         update_columns: list[str] | None = None) -> list[dt.date]:
    """One run of a type-1 dimension load: the next ``max_n`` bronze loads after the mark,
    deduplicated per key, merged into the stored table (matched keys take the incoming
    values, new keys are inserted, nothing is deleted); the mark moves after the write.
    Returns the loads processed (empty when caught up)."""
    spark = lake.spark
    table = lake.ensure_table(name, schema)
    mark = lake.mark(name)
    days = next_partitions(bronze, mark, max_n)
    if not days:
        return []
    source = conform_schema(latest_per_key(clean(scan_partitions(bronze, days)), key), schema)
    merged = merge_listed_columns(source, spark.table(table), [key], update_columns)
    lake.replace(name, merged)
    lake.set_mark(name, new_mark(days, mark))
    return days


def load_reference_dimension(lake: Lakehouse, name: str, bronze: DataFrame, schema: T.StructType,
                             clean, key: str) -> None:
    """Replace a reference dimension from the newest bronze snapshot, one row per key
    (smallest cleaned values first, nulls last). The new table is written in full to a
    new location before the catalog switches to it."""
    lake.ensure_table(name, schema)
    rows = keep_least(clean(newest_snapshot(bronze)), [key], [c for c in schema.fieldNames() if c != key])
    lake.replace(name, conform_schema(rows, schema))


def load_fact_days(lake: Lakehouse, name: str, bronze: DataFrame, clean,
                   max_n: int | None = None) -> list[dt.date]:
    """One run of a transactional fact load: the bronze days after the mark are cleaned and
    deduplicated within their day, then written by event day, replacing only those days."""
    mark = lake.mark(name)
    days = next_partitions(bronze, mark, max_n)
    if not days:
        return []
    out = clean(scan_partitions(bronze, days))
    sinks.overwrite_partitions(out, lake.fact_path(name), "event_d")
    lake.set_mark(name, new_mark(days, mark))
    return days


def load_orders(lake: Lakehouse, bronze: DataFrame, max_n: int | None = None,
                name: str = "orders", known_days: list[dt.date] | None = None) -> list[dt.date]:
    """One run of the accumulating order load.

    The table keeps, for every landing day, the best status row of each order that landed
    that day; of an order's stored rows the best one counts (``read_orders``). A run therefore
    writes only its own days and never rewrites rows of earlier ones: a run that stops at any
    point loses nothing that its replay does not write again, and a run costs as much as its
    batch, however large the table is. The mark moves last.

    ``known_days`` (the bronze day list, when the caller has listed it already) spares the
    listing of each run.
    """
    mark = lake.mark(name)
    if known_days is None:
        days = next_partitions(bronze, mark, max_n)
    else:
        later = sorted(d for d in known_days if d.isoformat() > mark)
        days = later if max_n is None else later[:max_n]
    if not days:
        return []
    batch = scan_partitions(bronze, days).select(*BRONZE_ORDERS.fieldNames())
    sinks.overwrite_partitions(keep_greatest(batch, ["order_id", DAY], order_ranking(batch)), lake.fact_path(name), DAY)
    lake.set_mark(name, new_mark(days, mark))
    return days


def run_until_caught_up(step) -> int:
    """Repeat one incremental run until a run finds nothing new; returns the runs that did work."""
    runs = 0
    while step():
        runs += 1
    return runs


def read_orders(lake: Lakehouse, name: str = "orders") -> DataFrame:
    """The current order fact: the most advanced stored row of each order, cleaned and typed."""
    return rebuild_orders(lake.read_fact(name, BRONZE_ORDERS)).select(*ORDERS.fieldNames())


# --------------------------------------------------------------------------------------
# Gold reports (Doc-level features: definitions are ours)
# --------------------------------------------------------------------------------------

def delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean days from purchase to delivery and share of late deliveries, by customer state
    and purchase month, over delivered orders with both times known."""
    delivered = orders.where((F.col("status") == "Delivered")
                             & F.col("purchase_timestamp").isNotNull()
                             & F.col("delivered_customer_timestamp").isNotNull())
    joined = delivered.join(customers.select("customer_id", "state"), "customer_id", "left")
    seconds = (F.unix_micros("delivered_customer_timestamp") - F.unix_micros("purchase_timestamp")) / 1e6
    late = F.coalesce(F.col("delivered_customer_timestamp") > F.col("estimated_delivery_timestamp"), F.lit(False))
    return (joined.groupBy("state", month_start("purchase_timestamp").alias("month"))
                  .agg(F.count(F.lit(1)).alias("delivered_orders"),
                       F.avg(seconds / 86400.0).alias("avg_delivery_days"),
                       F.avg(late.cast("double")).alias("late_share")))


def customer_satisfaction(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review count and mean score by purchase month and on-time delivery."""
    current = latest_day_rows(reviews, ["review_id", "order_id"])
    delivered = orders.where((F.col("status") == "Delivered")
                             & F.col("purchase_timestamp").isNotNull()
                             & F.col("delivered_customer_timestamp").isNotNull()
                             & F.col("estimated_delivery_timestamp").isNotNull())
    joined = current.join(delivered.select("order_id", "purchase_timestamp", "delivered_customer_timestamp",
                                           "estimated_delivery_timestamp"), "order_id")
    return (joined.groupBy(month_start("purchase_timestamp").alias("month"),
                           (F.col("delivered_customer_timestamp") <= F.col("estimated_delivery_timestamp")).alias("on_time"))
                  .agg(F.count(F.lit(1)).alias("review_count"), F.avg("score").alias("avg_score")))


def seller_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly revenue per seller and its change on the seller's previous calendar month.

    The previous month is found with an equi-join on (seller, month - 1) instead of a
    window over each seller's months, so a seller with a very long history is never
    gathered into one task.
    """
    lines = latest_day_rows(items, ["order_id", "order_item_id"])
    dated = (lines.join(orders.where(F.col("purchase_timestamp").isNotNull())
                              .select("order_id", month_start("purchase_timestamp").alias("month")), "order_id"))
    monthly = (dated.groupBy("seller_id", "month")
                    .agg(F.count(F.lit(1)).alias("line_count"),
                         F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")))
    previous = monthly.select(F.col("seller_id").alias("p_seller"),
                              F.add_months("month", 1).alias("p_month"),
                              F.col("revenue").alias("p_revenue"))
    cond = F.col("seller_id").eqNullSafe(F.col("p_seller")) & (F.col("month") == F.col("p_month"))
    return (monthly.join(previous, cond, "left")
                   .select("seller_id", "month", "line_count", "revenue",
                           (F.col("revenue") - F.col("p_revenue")).alias("revenue_change")))


def order_totals(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per current order: item count, item value (price + freight) and amount paid.

    Lines and payments are aggregated per order before the joins, so the joins see one row
    per order on each side.
    """
    lines = latest_day_rows(items, ["order_id", "order_item_id"])
    pays = latest_day_rows(payments, ["order_id", "payment_sequential"])
    line_totals = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        (F.coalesce(F.sum("price"), F.lit(0.0)) + F.coalesce(F.sum("freight_value"), F.lit(0.0))).alias("items_value"))
    pay_totals = pays.groupBy("order_id").agg(F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("payment_value"))
    return (orders.select("order_id", "status")
                  .join(line_totals, "order_id", "left")
                  .join(pay_totals, "order_id", "left")
                  .select("order_id", "status",
                          F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
                          F.coalesce("items_value", F.lit(0.0)).alias("items_value"),
                          F.coalesce("payment_value", F.lit(0.0)).alias("payment_value")))


def customer_id_suffix(customers: DataFrame, n: int = 4) -> DataFrame:
    """Distinct customer ids with their last ``n`` characters, for masked display extracts."""
    ids = customers.select("customer_id").distinct()
    return ids.select("customer_id", F.right(F.col("customer_id"), F.lit(n)).alias("id_suffix"))


# --------------------------------------------------------------------------------------
# Jobs over a folder of extracts: (spark, folder) -> result table
# --------------------------------------------------------------------------------------

def _lake(spark: SparkSession, name: str) -> Lakehouse:
    return Lakehouse.at(spark, run_folder(spark, name))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension loaded one bronze load per run until caught up."""
    lake = _lake(spark, "silver-customers")
    bronze = read_table(spark, folder, "shop_customers")
    run_until_caught_up(lambda: load_type1_dimension(lake, "customers", bronze, CUSTOMERS, clean_customers,
                                                     "customer_id", max_n=1))
    lake.ensure_table("customers", CUSTOMERS)
    return lake.read_table("customers")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension loaded one bronze load per run until caught up."""
    lake = _lake(spark, "silver-products")
    bronze = read_table(spark, folder, "shop_products")
    run_until_caught_up(lambda: load_type1_dimension(lake, "products", bronze, PRODUCTS, clean_products,
                                                     "product_id", max_n=1))
    lake.ensure_table("products", PRODUCTS)
    return lake.read_table("products")


def silver_sellers_from(spark: SparkSession, bronze: DataFrame) -> DataFrame:
    """Seller dimension from a bronze seller table, one load per run until caught up."""
    lake = _lake(spark, "silver-sellers")
    run_until_caught_up(lambda: load_type1_dimension(lake, "sellers", bronze, SELLERS, clean_sellers,
                                                     "seller_id", max_n=1))
    lake.ensure_table("sellers", SELLERS)
    return lake.read_table("sellers")


def silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, "silver-geolocation")
    load_reference_dimension(lake, "geolocation", read_table(spark, folder, "zip_geolocation"),
                             GEOLOCATION, clean_geolocation, "zip_code_prefix")
    return lake.read_table("geolocation")


def silver_category_translation_from(spark: SparkSession, bronze: DataFrame) -> DataFrame:
    lake = _lake(spark, "silver-category-translation")
    load_reference_dimension(lake, "category_translation", bronze, CATEGORY_TRANSLATION,
                             clean_category_translation, "category_name")
    return lake.read_table("category_translation")


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact: all pending bronze days in one run (equal to any split into runs)."""
    lake = _lake(spark, "silver-orders")
    load_orders(lake, read_table(spark, folder, "shop_orders"), max_n=None)
    return read_orders(lake)


def silver_orders_catch_up(spark: SparkSession, folder: str, max_n: int = 3) -> DataFrame:
    """Order fact built by repeated runs of at most ``max_n`` days until none is left."""
    lake = _lake(spark, "silver-orders-catch-up")
    bronze = read_table(spark, folder, "shop_orders")
    days = next_partitions(bronze, FIRST_MARK, None)
    run_until_caught_up(lambda: load_orders(lake, bronze, max_n=max_n, known_days=days))
    return read_orders(lake)


def _fact_job(spark: SparkSession, folder: str, table: str, name: str, clean, schema) -> DataFrame:
    lake = _lake(spark, f"silver-{name}")
    run_until_caught_up(lambda: load_fact_days(lake, name, read_table(spark, folder, table), clean))
    return lake.read_fact(name, schema).select(*schema.fieldNames())


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_job(spark, folder, "order_lines", "order_items", clean_order_items, ORDER_ITEMS)


def silver_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_job(spark, folder, "order_payments", "order_payments", clean_order_payments, ORDER_PAYMENTS)


def silver_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_job(spark, folder, "order_reviews", "order_reviews", clean_order_reviews, ORDER_REVIEWS)


def gold_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_performance(rebuild_orders(read_table(spark, folder, "shop_orders")),
                                rebuild_customers(read_table(spark, folder, "shop_customers")))


def gold_customer_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    return customer_satisfaction(rebuild_order_reviews(read_table(spark, folder, "order_reviews")),
                                 rebuild_orders(read_table(spark, folder, "shop_orders")))


def gold_seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return seller_revenue(rebuild_order_items(read_table(spark, folder, "order_lines")),
                          rebuild_orders(read_table(spark, folder, "shop_orders")))


def order_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    return order_totals(rebuild_orders(read_table(spark, folder, "shop_orders")),
                        rebuild_order_items(read_table(spark, folder, "order_lines")),
                        rebuild_order_payments(read_table(spark, folder, "order_payments")))


def customer_id_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    return customer_id_suffix(read_table(spark, folder, "shop_customers"))


def merge_product_loads(first_load: DataFrame, later_loads: DataFrame) -> DataFrame:
    """Merge later product loads into a table built from the first load: matched products
    take only the incoming weight and load stamp, new products are inserted whole."""
    target = latest_per_key(clean_products(first_load), "product_id").select(*PRODUCTS.fieldNames())
    source = latest_per_key(clean_products(later_loads), "product_id").select(*PRODUCTS.fieldNames())
    return merge_listed_columns(source, target, ["product_id"], ["weight", "created_date_time"])


def merge_listed_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products of the first load, merged with all later loads on weight and stamp only."""
    bronze = read_table(spark, folder, "shop_products")
    first = bronze.agg(F.min(DAY)).collect()[0][0]
    return merge_product_loads(bronze.where(F.col(DAY) == F.lit(first)), bronze.where(F.col(DAY) > F.lit(first)))


def daily_refresh(lake: Lakehouse, bronze: dict[str, DataFrame]) -> DataFrame:
    """Run every silver load once, for its next unprocessed bronze day, dimensions before
    facts. Each table keeps its own mark, so a stopped refresh resumes where each table
    stands. Returns one row per table: the day processed (null when it was up to date)
    and the mark after the run."""
    steps = [
        ("customers", lambda: load_type1_dimension(lake, "customers", bronze["customers"], CUSTOMERS,
                                                   clean_customers, "customer_id", max_n=1)),
        ("sellers", lambda: load_type1_dimension(lake, "sellers", bronze["sellers"], SELLERS,
                                                 clean_sellers, "seller_id", max_n=1)),
        ("products", lambda: load_type1_dimension(lake, "products", bronze["products"], PRODUCTS,
                                                  clean_products, "product_id", max_n=1)),
        ("geolocation", lambda: _replace_if_new(lake, "geolocation", bronze["geolocation"], GEOLOCATION,
                                                clean_geolocation, "zip_code_prefix")),
        ("category_translation", lambda: _replace_if_new(lake, "category_translation", bronze["category_translation"],
                                                         CATEGORY_TRANSLATION, clean_category_translation,
                                                         "category_name")),
        ("orders", lambda: load_orders(lake, bronze["orders"], max_n=1)),
        ("order_items", lambda: load_fact_days(lake, "order_items", bronze["order_items"], clean_order_items, 1)),
        ("order_payments", lambda: load_fact_days(lake, "order_payments", bronze["order_payments"],
                                                  clean_order_payments, 1)),
        ("order_reviews", lambda: load_fact_days(lake, "order_reviews", bronze["order_reviews"],
                                                 clean_order_reviews, 1)),
    ]
    report = []
    for name, step in steps:
        days = step()
        report.append((name, days[0] if days else None, lake.mark(name)))
    return lake.spark.createDataFrame(report, "table string, processed_day date, mark string")


def _replace_if_new(lake: Lakehouse, name: str, bronze: DataFrame, schema: T.StructType, clean, key: str) -> list[dt.date]:
    """Replace a reference dimension when a snapshot newer than its mark has landed."""
    newest = bronze.agg(F.max(DAY)).collect()[0][0]
    mark = lake.mark(name)
    if newest is None or newest.isoformat() <= mark:
        return []
    load_reference_dimension(lake, name, bronze, schema, clean, key)
    lake.set_mark(name, newest.isoformat())
    return [newest]


def status_by_month(orders: DataFrame) -> DataFrame:
    """Current orders per purchase month and status (orders without a purchase time are
    counted under a null month)."""
    return (orders.groupBy(month_start("purchase_timestamp").alias("month"), "status")
                  .agg(F.count(F.lit(1)).alias("orders")))


def order_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return status_by_month(rebuild_orders(read_table(spark, folder, "shop_orders")))
