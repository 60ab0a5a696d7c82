"""Erasing customers from stored tables, also after a stop halfway. All people and orders are made up for the test."""

import datetime as dt
from pathlib import Path

import pytest

from quayside.plans import erasure
from quayside.plans.lakehouse import Lakehouse

FIRST, SECOND, THIRD = (dt.date(2024, 1, d) for d in (1, 2, 3))
ROWS = {
    "shop_customers": ("customer_id string, customer_unique_id string, prcs_d date",
                       [("c1", "ann", FIRST), ("c1", "other", SECOND), ("c2", "bob", FIRST), ("c3", "ann", THIRD)]),
    "shop_orders": ("order_id string, customer_id string, prcs_d date",
                    [("o1", "c1", FIRST), ("o1", "c2", SECOND), ("o2", "c2", FIRST), ("o2", "c2", FIRST), ("o3", "c3", THIRD)]),
    "order_lines": ("order_id string, item int, prcs_d date",
                    [("o1", 1, FIRST), ("o1", 1, FIRST), ("o2", 1, FIRST), ("lost", 1, SECOND), (None, 1, SECOND), ("o3", 1, SECOND)]),
    "order_payments": ("order_id string, prcs_d date", [("o2", FIRST)]),
    "order_reviews": ("order_id string, prcs_d date", []),
}
REPORT = {
    ("shop_customers", FIRST): (2, 1, 1), ("shop_customers", SECOND): (1, 1, 0), ("shop_customers", THIRD): (1, 1, 0),
    ("shop_orders", FIRST): (3, 1, 2), ("shop_orders", SECOND): (1, 1, 0), ("shop_orders", THIRD): (1, 1, 0),
    ("order_lines", FIRST): (3, 2, 1), ("order_lines", SECOND): (3, 1, 2),
    ("order_payments", FIRST): (1, 0, 1),
}


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lakehouse.at(spark, str(tmp_path / "lake"))
    for table, (schema, rows) in ROWS.items():
        spark.createDataFrame(rows, schema).write.partitionBy("prcs_d").format("parquet").saveAsTable(lake.table(table))
    return lake


def report(lake, name):
    requests = lake.spark.createDataFrame([("ann",), ("ann",), ("nobody",), (None,)], "customer_unique_id string")
    return {(r.table_name, r.prcs_d): tuple(r)[2:] for r in erasure.erase_customers(lake, requests, name).collect()}


def check_erased(lake):
    left = {t: sorted(map(str, (r[0] for r in lake.read_table(t).collect()))) for t in ROWS}
    assert left == {"shop_customers": ["c2"], "shop_orders": ["o2", "o2"], "order_lines": ["None", "lost", "o2"], "order_payments": ["o2"],
                    "order_reviews": []}
    for file in Path(lake.root).rglob("*.parquet"):  # no older version keeps an erased key
        assert not {"c1", "c3", "o1", "o3"} & {v for r in lake.spark.read.parquet(str(file)).collect() for v in r}


def test_rows_go_from_every_table(lake):
    assert report(lake, "a") == REPORT
    check_erased(lake)
    assert report(lake, "a") == REPORT
    assert all(erased == 0 and before == left for before, erased, left in report(lake, "b").values())
    check_erased(lake)


@pytest.mark.parametrize("step", ["drop_snapshots", "sinks.overwrite_partitions"])
@pytest.mark.parametrize("calls", [1, 3])
def test_a_stopped_erasure_is_finished(lake, monkeypatch, step, calls):
    owner, name = (erasure.sinks, step.split(".")[1]) if "." in step else (erasure, step)
    work, done = getattr(owner, name), []

    def stops(*args):
        done.append(args)
        if len(done) == calls:
            raise RuntimeError("stopped")
        work(*args)

    monkeypatch.setattr(owner, name, stops)
    with pytest.raises(RuntimeError, match="stopped"):
        report(lake, "a")
    monkeypatch.setattr(owner, name, work)
    assert report(lake, "a") == REPORT
    check_erased(lake)
