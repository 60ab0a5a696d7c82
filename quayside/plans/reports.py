"""Tables that dashboards and reports read, built over the clean commerce tables and the edit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import commerce, edits
from quayside.plans.lakehouse import Lakehouse
from quayside.sources.storage import run_folder
from quayside.sources.tables import read_table

#: (referring table, its column, table referred to, its column)
REFERENCES = [("order_lines", "order_id", "shop_orders", "order_id"), ("order_payments", "order_id", "shop_orders", "order_id"),
              ("order_reviews", "order_id", "shop_orders", "order_id"), ("order_lines", "product_id", "shop_products", "product_id"),
              ("shop_orders", "customer_id", "shop_customers", "customer_id"),
              ("shop_customers", "customer_zip_code_prefix", "zip_geolocation", "geolocation_zip_code_prefix")]


def published(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """``table`` as the whole contents of the catalog table ``name``; publishing again replaces them."""
    lake = Lakehouse.at(spark, run_folder(spark, name))
    lake.ensure_table(name, table.schema)
    lake.replace(name, table)
    return lake.read_table(name)


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many people of each first-purchase month order again, by months since then.

    Orders are first reduced to one row per person and month, so people who order often weigh no more.
    """
    month = F.to_date(F.date_trunc("month", "purchase_timestamp"))
    active = (orders.where(F.col("purchase_timestamp").isNotNull()).join(customers.select("customer_id", "customer_unique_id"), "customer_id")
                    .select("customer_unique_id", month.alias("month")).distinct())
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counted = (active.join(first, "customer_unique_id")
                     .groupBy("cohort_month", later.cast("int").alias("months_later")).agg(F.count("*").alias("customers")))
    sizes = counted.where("months_later = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return counted.join(sizes, "cohort_month").withColumn("retention", F.col("customers") / F.col("cohort_size"))


def order_line_mart(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, places: DataFrame) -> DataFrame:
    """Every order line once, with its order, customer, product and the customer's place where they are known."""
    return (commerce.latest_day_rows(lines, ["order_id", "order_item_id"])
            .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
            .join(orders.select("order_id", "customer_id", "status", "purchase_timestamp", "delivered_customer_timestamp"), "order_id", "left")
            .join(customers.select("customer_id", "customer_unique_id", F.col("city").alias("customer_city"),
                                   F.col("state").alias("customer_state"), "zip_code_prefix"), "customer_id", "left")
            .join(products.select("product_id", "category"), "product_id", "left")
            .join(places.select("zip_code_prefix", "latitude", "longitude"), "zip_code_prefix", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "status", "purchase_timestamp",
                    "delivered_customer_timestamp", "customer_unique_id", "customer_city", "customer_state", "category", "latitude", "longitude"))


def dangling_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys that point to no row, with how many rows use them and since when.

    Referring rows are counted per key before they are compared, so a common key costs one row.
    """
    found = []
    for table, column, target, key in REFERENCES:
        used = (tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_key"))
                .agg(F.count("*").alias("row_count"), F.min("prcs_d").alias("first_day"), F.max("prcs_d").alias("last_day")))
        missing = used.join(tables[target].select(F.col(key).alias("missing_key")), "missing_key", "left_anti")
        found.append(missing.select(F.lit(f"{table}.{column}").alias("reference"), "missing_key", "row_count", "first_day", "last_day"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def edit_activity_cube(events: DataFrame) -> DataFrame:
    """Edits, distinct editors and distinct articles for every mix of hour, domain and bot flag, totals included.

    A dimension that is summed over is null. Editors and articles are made distinct within the
    finest groups first, so the totals count far fewer rows than there are edits.
    """
    dims = ["hour", "server_name", "is_bot"]
    edited = (events.where("type = 'edit'").dropDuplicates(["message_id"])
                    .select(F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600).alias("hour"),
                            F.coalesce("server_name", F.lit(edits.UNKNOWN)).alias("server_name"),
                            F.coalesce("bot", F.lit(False)).alias("is_bot"), "user", "title_url"))
    cube = edited.groupBy(*dims).agg(F.count("*").alias("edits")).cube(*dims).agg(F.sum("edits").alias("edits"))
    for column, name in (("user", "editors"), ("title_url", "articles")):
        each = (edited.select(*dims, column).distinct().cube(*dims).agg(F.count_distinct(column).alias(name))
                      .select(*(F.col(dim).alias(f"_{dim}") for dim in dims), name))
        same = [F.col(dim).eqNullSafe(F.col(f"_{dim}")) for dim in dims]
        cube = cube.join(each, same).select(*[c for c in cube.columns], name)
    return cube


# --------------------------------------------------------------------------------------
# Jobs over a folder of tables: (spark, folder) -> published table
# --------------------------------------------------------------------------------------

def customer_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    return customer_retention(commerce.rebuild_orders(read_table(spark, folder, "shop_orders")),
                              commerce.rebuild_customers(read_table(spark, folder, "shop_customers")))


def order_line_mart_table(spark: SparkSession, folder: str) -> DataFrame:
    products = commerce.latest_per_key(commerce.clean_products(read_table(spark, folder, "shop_products")), "product_id")
    return published(spark, "order_line_mart", order_line_mart(
        commerce.rebuild_order_items(read_table(spark, folder, "order_lines")), commerce.rebuild_orders(read_table(spark, folder, "shop_orders")),
        commerce.rebuild_customers(read_table(spark, folder, "shop_customers")), products, commerce.silver_geolocation(spark, folder)))


def dangling_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    return dangling_keys({name: read_table(spark, folder, name) for name in {r[0] for r in REFERENCES} | {r[2] for r in REFERENCES}})


def edit_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    events = edits.parse_events(read_table(spark, folder, "edit_messages"), more=["user"])
    return published(spark, "edit_activity", edit_activity_cube(events))
