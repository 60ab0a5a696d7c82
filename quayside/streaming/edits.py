"""The edit-trends stream job: one parsed event stream feeding a domain branch and an
article branch, each with its own checkpoint and warehouse table.

* The parse query reads raw messages, parses each once and appends the typed events to the
  warehouse table ``events`` (exactly-once file sink). Unparseable messages are logged to their own
  table instead of failing the query.
* Each branch query reads the events table as a stream and handles every micro-batch in
  ``foreachBatch``: it applies the per-message lateness rule with the watermark carried
  from earlier batches, stores the batch's partial counts and its watermark under the
  batch id, and appends the updated totals of the touched windows to its
  warehouse table (``domain`` or ``article``).
  Every write of batch ``n`` replaces what a previous attempt of batch ``n`` wrote, so a
  restart anywhere gives the same final table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quayside.functions.time import processing_time
from quayside.operators.dedup import keep_greatest
from quayside.plans import edits as E
from quayside.sources import sinks
from quayside.streaming.topics import read_files, start_batches, start_sink, start_table_sink
from quayside.sources.tables import ddl_schema

EVENT_SCHEMA = ddl_schema(
    "message_id string, event_time timestamp, publish_time timestamp, type string, log_type string, "
    "server_name string, title string, title_url string, bot boolean, rev_id bigint")


@dataclass(frozen=True)
class Branch:
    """A windowed count over the event stream."""
    name: str
    entity: str
    size_s: int
    hop_s: int
    lateness_s: int
    edits_only: bool


DOMAINS = Branch("domain", "server_name", 60, 60, 10, False)
ARTICLES = Branch("article", "title_url", 300, 60, 0, True)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


PARTIAL_SCHEMA = ddl_schema("entity string, window_start timestamp, window_end timestamp, "
                             "edit_count bigint, window_date date, batch_id bigint")
WATERMARK_SCHEMA = ddl_schema("watermark_time timestamp")
RESULT_SCHEMA = ddl_schema("entity string, window_start timestamp, window_end timestamp, "
                                     "edit_count bigint, processing_time timestamp, batch_id bigint")


def warehouse_table(spark: SparkSession, root: str, name: str) -> str:
    """The catalog table ``name`` of the job at ``root``; a catalog that does not know it takes up the stored files."""
    root = root.rstrip("/")
    database = f"trends_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}"
    sinks.ensure_database(spark, database, f"{root}/catalog")
    schema, part = (EVENT_SCHEMA, None) if name == "events" else (RESULT_SCHEMA, "batch_id")
    return sinks.register_table(spark, f"`{database}`.`{name}`", schema, f"{root}/tables/{name}", part)


class BranchWriter:
    """``foreachBatch`` handler of one branch, keeping its state under ``root`` and its results in ``table``."""

    def __init__(self, branch: Branch, table: str, root: str):
        self.branch = branch
        self.table = table
        self.root = root.rstrip("/")

    def _carried(self, spark: SparkSession, batch_id: int) -> dt.datetime | None:
        """The greatest event time of all batches before this one, which the last of them stored."""
        marks = _read_or_none(spark, f"{self.root}/watermarks/batch_id={batch_id - 1}", WATERMARK_SCHEMA)
        return None if marks is None else marks.agg(F.max("watermark_time")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = self.branch
        carried = F.lit(self._carried(spark, batch_id)).cast("timestamp")
        events = E.with_watermark(batch, carried)  # messages of every type move it
        if b.edits_only:
            events = events.where(F.col("type") == "edit")
        events = events.withColumn(b.entity, F.coalesce(b.entity, F.lit(E.UNKNOWN)))
        counted = E.windowed(events, b.size_s, b.hop_s, b.lateness_s)
        partial = (counted.groupBy(F.col(b.entity).alias("entity"), "window_start", "window_end")
                          .agg(F.count(F.lit(1)).alias("edit_count"))
                          .withColumn("window_date", F.to_date("window_start"))
                          .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        staged = f"{self.root}/staging/batch_id={batch_id}"
        partial.write.mode("overwrite").parquet(staged)
        partial = spark.read.parquet(staged)
        dates = [r[0] for r in partial.select("window_date").distinct().collect()]
        # Partials are stored by window day and batch: a replayed batch replaces exactly its
        # own files, and the totals below read only the days of windows this batch touched.
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("window_date", "batch_id").parquet(f"{self.root}/partials"))
        mark = batch.agg(F.greatest(F.max("event_time"), carried).alias("watermark_time"))
        mark.write.mode("overwrite").parquet(f"{self.root}/watermarks/batch_id={batch_id}")
        partials = (spark.read.schema(PARTIAL_SCHEMA).parquet(f"{self.root}/partials")
                         .where(F.col("window_date").isin(dates)))
        touched = partial.select("entity", "window_start")
        totals = (partials.where(F.col("batch_id") <= batch_id)
                          .join(touched, ["entity", "window_start"], "left_semi")
                          .groupBy("entity", "window_start", "window_end")
                          .agg(F.sum("edit_count").cast("bigint").alias("edit_count"))
                          .withColumn("processing_time", processing_time()))
        sinks.write_batch(spark, self.table, totals, batch_id)


def final_totals(spark: SparkSession, table: str) -> DataFrame:
    """The last emitted total of every (entity, window) of a branch table."""
    return keep_greatest(spark.table(table), ["entity", "window_start"], [F.col("batch_id")]).drop("batch_id")


def run_edit_trends(spark: SparkSession, messages: str, root: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> list:
    """Start (or resume) the parse query and both branch queries; with ``available_now``
    each processes the input present and stops. Returns the started queries."""
    root = root.rstrip("/")
    raw = read_files(spark, messages, max_files_per_trigger=max_files_per_trigger)
    parse = start_table_sink(E.parse_events(raw), warehouse_table(spark, root, "events"), f"{root}/checkpoints/parse",
                             available_now=available_now)
    rejects = start_sink(E.unparseable_candidates(raw), f"{root}/rejected", f"{root}/checkpoints/rejected",
                         available_now=available_now)
    if available_now:
        parse.awaitTermination()
        rejects.awaitTermination()
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{root}/tables/events")
    queries = [parse, rejects]
    for branch in (DOMAINS, ARTICLES):
        q = start_batches(events, BranchWriter(branch, warehouse_table(spark, root, branch.name), f"{root}/{branch.name}"),
                          f"{root}/checkpoints/{branch.name}", available_now=available_now)
        queries.append(q)
    if available_now:
        for q in queries[2:]:
            q.awaitTermination()
    return queries


def trend_tables(spark: SparkSession, root: str) -> DataFrame:
    """Both branch tables as one: branch, entity, window and final count."""
    out = None
    for branch in (DOMAINS, ARTICLES):
        t = final_totals(spark, warehouse_table(spark, root, branch.name)).select(
            F.lit(branch.name).alias("branch"), "entity", "window_start", "window_end", "edit_count")
        out = t if out is None else out.unionByName(t)
    return out

