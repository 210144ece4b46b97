"""Day completion logic over a ledger of (dataset, dt, n_rows, written_at) rows.

A dataset's day is complete once it has a completion row; a downstream day
is due when the upstream one completed later than the downstream one did (or
the downstream one never did). The ledger is small (a few rows per day), and
every step here is a grouped aggregate or a join on the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_completion(ledger: DataFrame, dataset: str, name: str) -> DataFrame:
    """Per day, the latest ``written_at`` of ``dataset``'s completion rows.

    Where the ledger also records starts, a day whose latest record is one is
    being rewritten, so it isn't complete.
    """
    rows = ledger.where(F.col("dataset") == F.lit(dataset))
    done = F.col("status") == "done" if "status" in ledger.columns else F.lit(True)
    last = rows.groupBy("dt").agg(F.max(F.struct("written_at", done.alias("done"))).alias("last"))
    return last.where("last.done").select("dt", F.col("last.written_at").alias(name))


def due_days(ledger: DataFrame, upstream: str, downstream: str, up_name: str, down_name: str) -> DataFrame:
    """Days complete in ``upstream`` whose ``downstream`` day is missing or older."""
    up = latest_completion(ledger, upstream, up_name)
    down = latest_completion(ledger, downstream, down_name)
    joined = up.join(down, "dt", "left")
    return joined.where(F.col(down_name).isNull() | (F.col(down_name) < F.col(up_name))).select("dt", up_name, down_name)


def ready_days(ledger: DataFrame) -> DataFrame:
    """Days whose merged output is complete but whose enriched output is missing or older."""
    return due_days(ledger, "merged", "enriched", "merged_at", "enriched_at")


def stale_days(ledger: DataFrame) -> DataFrame:
    """Days landed after their last merge, or landed and never merged."""
    return due_days(ledger, "raw", "merged", "raw_at", "merged_at")


def rows_of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows whose day is in ``days`` (a semi-join on the day key)."""
    return rows.join(days.select("dt"), "dt", "left_semi")


def ready_rows(merged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Merged rows of the days the follow-on job should take next."""
    return rows_of_days(merged, ready_days(ledger))
