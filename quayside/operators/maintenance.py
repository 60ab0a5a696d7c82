"""Table upkeep: file compaction, point-in-time reads and snapshot expiry.

Snapshot tables here are partitioned by their load day: each ``prcs_d`` value is one
complete snapshot. Reading "as of" an instant is then a partition filter, and expiring a
snapshot is dropping its partition.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 128 * 1024 * 1024


def total_file_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the Parquet files under ``path``, from the scan's file metadata."""
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct()
    total = files.agg(F.sum("file_size")).collect()[0][0]
    return int(total or 0)


def compacted_file_count(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def compact(df: DataFrame, files: int, current_partitions: int) -> DataFrame:
    """Re-split rows into ``files`` tasks (one output file each), rows unchanged.

    Shrinking uses ``coalesce`` (no shuffle: each task reads a run of neighbouring input
    splits); growing needs a ``repartition``.
    """
    return df.coalesce(files) if files <= current_partitions else df.repartition(files)


def snapshot_as_of(snapshots: DataFrame, as_of: dt.datetime, column: str = "prcs_d") -> DataFrame:
    """Rows of the newest snapshot taken on or before ``as_of``'s day; empty when none is."""
    day = (snapshots.where(F.col(column) <= F.lit(as_of.date()))
                    .agg(F.max(column)).collect()[0][0])
    return snapshots.where(F.col(column) == F.lit(day)) if day is not None else snapshots.limit(0)


def expired_snapshots(days: list[dt.date], now: dt.datetime, age: dt.timedelta, keep: int) -> list[dt.date]:
    """Snapshots (taken at midnight of their day) older than ``now - age`` and not among the
    ``keep`` newest."""
    newest = set(sorted(days, reverse=True)[:keep])
    cutoff = now - age
    return [d for d in days if dt.datetime.combine(d, dt.time()) < cutoff and d not in newest]


def snapshot_days(snapshots: DataFrame, column: str = "prcs_d") -> list[dt.date]:
    return [r[0] for r in snapshots.select(column).distinct().collect()]


def drop_snapshots(spark: SparkSession, table: str, column: str, days: list[dt.date]) -> None:
    """Drop snapshot partitions from a managed catalog table in one statement; Spark removes
    their files."""
    if days:
        specs = ", ".join(f"PARTITION ({column} = DATE'{d.isoformat()}')" for d in days)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
