"""Landing raw extracts into day-partitioned bronze folders (``<root>/prcs_d=<day>/``).

Each landing is a single pass over its input with one partitioned write: the day of each
row is a column expression, and Spark routes rows to their folders. (Filtering the input
once per day would scan it once per day.) Writes use dynamic partition overwrite, so
landing the same extract again replaces its day folders instead of adding rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import parse_timestamp
from quayside.sources import sinks

DAY = "prcs_d"


def land_by_event_day(rows: DataFrame, root: str, day: Column, column: str = DAY) -> None:
    """Write every row whose ``day`` is known under ``<root>/<column>=<day>``; rows without a
    day are not landed. An existing ``column`` is replaced by the computed day."""
    landed = rows.drop(column).withColumn(column, day).where(F.col(column).isNotNull())
    sinks.overwrite_partitions(landed, root, column)


def purchase_day(text_column: str = "order_purchase_timestamp") -> Column:
    """Day of a purchase time text in the extract layout; unparseable text gives null."""
    return F.to_date(parse_timestamp(text_column))


def parent_days(parents: DataFrame, key: str, day: Column) -> DataFrame:
    """Distinct (parent key, day) pairs with a known day."""
    return (parents.select(F.col(key), day.alias(DAY))
                   .where(F.col(key).isNotNull() & F.col(DAY).isNotNull())
                   .distinct())


def land_children_by_parent_day(children: DataFrame, parents: DataFrame, key: str, day: Column,
                                root: str) -> None:
    """Land child rows under their parent's day: an inner join on the parent key (orphans
    drop, a parent with two days lands its children twice). The children keep their own
    columns; only the day comes from the parent."""
    landed = children.drop(DAY).join(parent_days(parents, key, day), key)
    sinks.overwrite_partitions(landed.select(*[c for c in children.columns if c != DAY], DAY), root, DAY)


def land_snapshot(extract: DataFrame, root: str, load_ts: dt.datetime, stamp_column: str = "_created_dttm") -> dt.date:
    """Land an extract as the snapshot of ``load_ts``'s day, every row stamped with ``load_ts``
    (in the session's time zone when it names none).
    Returns the snapshot day; landing again replaces that day's folder."""
    day = load_ts.date()
    stamped = (extract.drop(DAY)
                      .withColumn(stamp_column, F.lit(load_ts.isoformat(" ")).cast("timestamp"))
                      .withColumn(DAY, F.lit(day)))
    sinks.overwrite_partitions(stamped, root, DAY)
    return day


def ingest_snapshots(tables: dict[str, DataFrame], root: str, now: dt.datetime | None = None,
                     stamp_column: str = "_ingested_at") -> dt.date:
    """Land whole extracts as today's snapshot, each row stamped with the ingestion time."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    for name, df in tables.items():
        land_snapshot(df, f"{root.rstrip('/')}/{name}", now, stamp_column)
    return now.date()


def ingest_dimensions(tables: dict[str, DataFrame], root: str, load_ts: dt.datetime) -> dt.date:
    """Land dimension extracts under the load day, stamped with the load time."""
    for name, df in tables.items():
        land_snapshot(df, f"{root.rstrip('/')}/{name}", load_ts, "_created_dttm")
    return load_ts.date()


def ingest_facts_by_date(tables: dict[str, tuple[DataFrame, str]], root: str) -> None:
    """Land each fact table by the day of its own timestamp-text column, one pass each."""
    for name, (df, ts_column) in tables.items():
        land_by_event_day(df, f"{root.rstrip('/')}/{name}", F.to_date(parse_timestamp(ts_column)))
