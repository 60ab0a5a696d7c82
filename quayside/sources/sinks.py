"""Writing tables.

* Partitioned fact tables are Parquet folders partitioned by a day column. A write replaces
  only the partitions present in the written frame (dynamic partition overwrite), so
  rerunning a day is idempotent and other days are never touched.
* Dimension tables are catalog tables. A whole-table replacement is written in full to a
  new location first and then switched with ``ALTER TABLE ... SET LOCATION``, so readers
  see either the old or the new table, never a partial one, and the job never overwrites
  the files it is reading.
* Writes are clustered with a ``rebalance`` hint on the partition column: rows of one day
  land together, but AQE splits a heavy day over several tasks and files instead of
  funnelling it through a single task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def clustered(df: DataFrame, column: str | None) -> DataFrame:
    """Cluster rows by ``column`` for a partitioned write without a one-task-per-value funnel."""
    if column is None:
        return df
    return df.hint("rebalance", column).sortWithinPartitions(column)


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions of ``path`` present in ``df``; others stay as they are."""
    (clustered(df, column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column).parquet(path))


def overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace one batch's partition of ``path``; all rows belong to it, so none are moved to cluster them."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def append_partitions(df: DataFrame, path: str, column: str) -> None:
    """Append rows to a partitioned Parquet folder, clustered by partition."""
    clustered(df, column).write.mode("append").partitionBy(column).parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Unpartitioned Parquet write with any save mode. Overwriting a folder that ``df``
    itself reads destroys it; write elsewhere and switch instead (``replace_table``)."""
    df.write.mode(mode).parquet(path)


def write_table_files(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a frame as a new Parquet folder (fails if the folder exists)."""
    writer = clustered(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def create_table_if_absent(spark: SparkSession, table: str, schema: T.StructType,
                           location: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """``CREATE TABLE IF NOT EXISTS`` from a schema: rerunning a job never recreates or empties it."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns(schema)}) USING parquet{parts}{loc}")


def register_table(spark: SparkSession, table: str, schema: T.StructType, location: str, partition_by: str | None = None) -> str:
    """``table`` over the files at ``location``, with the partitions that they have when the catalog first sees it."""
    if not spark.catalog.tableExists(table):
        create_table_if_absent(spark, table, schema, location, [partition_by] if partition_by else [])
        if partition_by:
            append_partitions(spark.createDataFrame([], schema), location, partition_by)  # no rows: the folder must exist
            spark.sql(f"MSCK REPAIR TABLE {table}")
    return table


def write_batch(spark: SparkSession, table: str, rows: DataFrame, batch_id: int) -> None:
    """Append a stream's batch to a catalog table partitioned by ``batch_id``; a repeated batch replaces its earlier attempt."""
    columns = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != "batch_id")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {int(batch_id)}) SELECT {columns} FROM {{rows}}", rows=rows)


def switch_table_location(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def replace_table(spark: SparkSession, table: str, df: DataFrame, versions_root: str) -> str:
    """Replace the whole contents of an unpartitioned catalog table.

    The new contents are written completely to a fresh version folder, then the table is
    pointed at it in one catalog operation. Returns the new location.
    """
    location = f"{versions_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    columns = [f.name for f in spark.table(table).schema.fields]
    df.select(*columns).write.mode("errorifexists").parquet(location)
    switch_table_location(spark, table, location)
    return location


def append_to_table(spark: SparkSession, table: str, df: DataFrame, cluster_by: str | None = None) -> None:
    """Append rows to a catalog table (columns matched by name), clustered by ``cluster_by``."""
    columns = [f.name for f in spark.table(table).schema.fields]
    clustered(df.select(*columns), cluster_by).write.insertInto(table)


def table_location(spark: SparkSession, table: str) -> str:
    """The storage location of a catalog table."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"{table} has no location")
