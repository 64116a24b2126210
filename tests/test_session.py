"""Run folders and checkpoints live under the session's shared checkpoint folder."""

import contextlib
import io

from pyspark.sql import functions as F

from shoplytics.session import checkpoint_root, reliable_checkpoint, run_folder


def test_run_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark).rstrip("/")
    first, second = run_folder(spark, "report"), run_folder(spark, "report")
    assert first != second
    assert first.startswith(root + "/report-") and second.startswith(root + "/report-")


def test_reliable_checkpoint_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(0, 1000, numPartitions=4).select((F.col("id") % 7).alias("k")).groupBy("k").count()
    saved = reliable_checkpoint(df)
    assert sorted(saved.collect()) == sorted(df.collect())
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        saved.explain()
    assert "HashAggregate" not in plan.getvalue() and "Exchange" not in plan.getvalue()
