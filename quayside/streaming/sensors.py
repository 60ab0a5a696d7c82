"""The sensor change feed as a stream: the current table, whatever order changes arrive in.

Spark's state store holds what each sensor's later changes need, and every micro-batch writes
the sensors it touched:

* with full-row updates that is the last insert-or-delete, which stays as a marker, and the last
  change; both are maxima over sequence numbers, so late and repeated changes fall into place;
* with relative updates it is the set of its changes, so a change that arrives late is still added,
  and one that comes again is not; those since the last insert-or-delete make its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import changes as C
from quayside.plans import sensors as S
from quayside.streaming.topics import UpdatedRows, newest_rows, read_files, start_batches

KEY = "sensor_id"


def relative_changes(feed: DataFrame) -> DataFrame:
    """Per sensor what its relative changes since the last insert-or-delete add up to, and whether it is ``live``."""
    amount = F.when(F.col("op") == "INSERT", F.col("temperature")).otherwise(F.col("delta"))
    change = F.struct("seq", "op", amount.alias("amount"), "device_type", "last_updated")
    changes = feed.groupBy(KEY).agg(F.array_sort(F.collect_set(change)).alias("all"))
    marks = F.filter("all", lambda c: c.op != "UPDATE")
    start = F.coalesce(F.try_element_at(marks, F.lit(-1)).seq, F.col("all")[0].seq)
    since = changes.select(KEY, "all", start.alias("start")).select(KEY, F.filter(
        "all", lambda c, i: (c.seq >= F.col("start")) & ((i == 0) | (F.get("all", i - 1).seq != c.seq))).alias("since"))
    live = F.col("since")[0].op == "INSERT"
    total = F.aggregate("since", F.lit(0).cast("decimal(38,2)"),
                        lambda sum_, c: (sum_ + F.coalesce(c.amount, F.lit(0))).cast("decimal(38,2)"))
    return since.select(KEY, F.col("since")[0].device_type.alias("device_type"),
                        F.when(live & F.col("since")[0].amount.isNotNull(), total).try_cast("decimal(5,2)").alias("temperature"),
                        (F.size("since") - 1).cast("bigint").alias("updates"),
                        F.element_at("since", -1).last_updated.alias("last_updated"), live.alias("live"))


def run_sensor_state(spark: SparkSession, changes: str, root: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> list:
    """Start (or resume) both folds over a folder of change-feed files."""
    root = root.rstrip("/")
    feed = read_files(spark, changes, max_files_per_trigger=max_files_per_trigger)
    folds = {"full_row": C.fold_full_row_changes(feed, KEY, "seq", "op", S.VALUES),
             "delta": relative_changes(feed)}
    queries = [start_batches(fold, UpdatedRows(f"{root}/{name}"), f"{root}/checkpoints/{name}", output_mode="update",
                             available_now=available_now) for name, fold in folds.items()]
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def current_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Live sensors after full-row updates."""
    return C.live_rows(newest_rows(spark, f"{root.rstrip('/')}/full_row", KEY), KEY, S.VALUES)


def delta_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Live sensors after relative updates."""
    return newest_rows(spark, f"{root.rstrip('/')}/delta", KEY).where(F.col("live")).drop("live")
