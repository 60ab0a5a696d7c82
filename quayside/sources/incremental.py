"""Incremental bronze scans driven by a stored high-water mark.

A bronze table is partitioned by a day column (``prcs_d``). A job remembers the last day it
processed in a one-line text checkpoint; the next run takes the oldest unprocessed days
after that mark, at most ``max_n`` of them, and moves the mark only after its write
succeeded, so a crash replays the same days and the writes must be idempotent.

Day selection is a filter on the partition column, so Spark prunes partition folders (or
Parquet row groups) instead of listing and reading everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

FIRST_MARK = "1900-01-01"


def read_mark(spark: SparkSession, path: str) -> str:
    """The stored mark: the first ten characters of the checkpoint's first line.

    Only an absent checkpoint (or a line shorter than ten characters) means a first run;
    any other read failure propagates instead of silently restarting from scratch.
    """
    try:
        mark = spark.read.text(path).agg(F.max(F.left("value", F.lit(10)))).first()[0]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return FIRST_MARK
        raise
    return FIRST_MARK if mark is None or len(mark) < 10 else mark


def write_mark(spark: SparkSession, path: str, mark: str) -> None:
    """Add ``mark`` to the checkpoint, whose greatest line counts.

    Earlier marks stay, so a job that stops while it writes resumes from the last whole one.
    """
    spark.range(1).select(F.lit(mark).alias("value")).coalesce(1).write.mode("append").text(path)


def next_partitions(bronze: DataFrame, mark: str, max_n: int | None, column: str = "prcs_d") -> list[dt.date]:
    """The oldest ``max_n`` (all when None) partition values whose text sorts after ``mark``.

    Only distinct day values reach the driver: at most one per day of data.
    """
    try:
        # A date mark compares as a date, which the scan can prune on.
        after = F.col(column) > F.lit(dt.date.fromisoformat(mark[:10]))
    except ValueError:
        # Any other text compares with the partition value's text, as stored.
        after = F.date_format(F.col(column), "yyyy-MM-dd") > F.lit(mark[:10])
    days = bronze.where(after).select(column).distinct().orderBy(column)
    if max_n is not None:
        days = days.limit(max_n)
    return [r[0] for r in days.collect()]


def scan_partitions(bronze: DataFrame, days: list[dt.date], column: str = "prcs_d") -> DataFrame:
    """The rows of the chosen partitions only (pruned at the scan)."""
    return bronze.where(F.col(column).isin(days))


def new_mark(days: list[dt.date], mark: str) -> str:
    """The mark to store after the chosen days are written: the last one, else unchanged."""
    return max(days).isoformat() if days else mark


def partition_row_counts(bronze: DataFrame, days: list[dt.date], column: str = "prcs_d") -> DataFrame:
    """Rows per chosen partition, with the mark that will follow them."""
    mark = max(days).isoformat() if days else None
    return (scan_partitions(bronze, days, column)
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("new_mark", F.lit(mark).cast("string")))


def read_touched_partitions(stored: DataFrame, batch: DataFrame, column: str = "prcs_d") -> DataFrame:
    """Stored rows of only the partitions the batch touches.

    The batch's distinct partition values (one per day) are collected and applied as a
    literal filter so the scan prunes untouched partitions; an empty batch gives an empty
    frame with the stored schema.
    """
    values = [r[0] for r in batch.select(column).where(F.col(column).isNotNull()).distinct().collect()]
    return stored.where(F.col(column).isin(values))
