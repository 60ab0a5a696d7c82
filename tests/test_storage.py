"""Run folders live under the session's shared checkpoint folder."""

from quayside.sources.incremental import FIRST_MARK, read_mark, write_mark
from quayside.sources.storage import checkpoint_root, run_folder


def test_run_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)


def test_marks_survive_a_write_that_stops(spark, tmp_path):
    path = str(tmp_path / "mark")
    assert read_mark(spark, path) == FIRST_MARK
    for day in ("2024-01-05", "2024-01-09"):
        write_mark(spark, path, day)
        assert read_mark(spark, path) == day
    (tmp_path / "mark" / "part-broken.txt").write_text("")  # a file begun and not filled
    assert read_mark(spark, path) == "2024-01-09"
