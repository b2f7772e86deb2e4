"""Which refresh a daily report was built on, and which delivered files it missed.

Files and runs are laid on one time line. What stood before and after a moment
is summed within its day and carried over from other days, so a task orders one
day, and the only ordering across days has one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.model import LANDED_AT, SOURCE_FILE

REPORT_TASKS = ("insight_report", "valuation_update")


def at_run_starts(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Each of ``runs`` with what came strictly before its start and which file came next.

    ``files_before``, ``first`` and ``newest`` tell of the files landed before,
    ``refresh`` (start and id) of the last refresh, ``next`` of files landed since.
    """
    landed = files.select(F.col(LANDED_AT).alias("at"), F.lit(1).alias("files"), F.col(LANDED_AT).alias("landed"))
    start = F.col("started_at")
    asked = runs.select(start.alias("at"), F.lit(True).alias("asked"), "run_id", "task", "started_at")
    refreshes = runs.filter("task = 'refresh'").select(start.alias("at"), F.struct("started_at", "run_id").alias("refresh"))
    events = landed.unionByName(asked, allowMissingColumns=True).unionByName(refreshes, allowMissingColumns=True)
    events = events.withColumn("day", F.to_date("at"))
    past = {"files_before": F.sum("files"), "first": F.min("landed"), "newest": F.max("landed"), "last_refresh": F.max("refresh")}
    first, now, last = Window.unboundedPreceding, Window.currentRow, Window.unboundedFollowing
    # At equal times the run comes first: only what is earlier counts as before it.
    day = Window.partitionBy("day").orderBy("at", F.col("asked").desc_nulls_last())
    within = events.select(
        "day", "asked", "run_id", "task", "started_at",
        *(v.over(day.rowsBetween(first, now)).alias(k) for k, v in past.items()),
        F.min("landed").over(day.rowsBetween(now, last)).alias("next"),
    ).filter("asked")
    days = events.groupBy("day").agg(F.sum("files").alias("files"), F.min("landed").alias("earliest"), F.max("landed").alias("latest"), F.max("refresh").alias("refresh"))
    order = Window.orderBy("day")
    earlier, later = order.rowsBetween(first, -1), order.rowsBetween(1, last)
    carried = days.select(
        "day",
        F.sum("files").over(earlier).alias("c_files"),
        F.min("earliest").over(earlier).alias("c_first"),
        F.max("latest").over(earlier).alias("c_newest"),
        F.max("refresh").over(earlier).alias("c_refresh"),
        F.min("earliest").over(later).alias("c_next"),
    )
    return within.join(carried, "day").select(
        "run_id", "task", "started_at",
        (F.coalesce("files_before", F.lit(0)) + F.coalesce("c_files", F.lit(0))).alias("files_before"),
        F.coalesce("c_first", "first").alias("first"),
        F.coalesce("newest", "c_newest").alias("newest"),
        F.coalesce("last_refresh", "c_refresh").alias("refresh"),
        F.coalesce("next", "c_next").alias("next"),
    )


def report_freshness(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per successful report run: the last refresh before it, the files that one took in, and those it missed.

    A refresh takes in every file that landed before it started; a report
    without an earlier refresh missed all files landed before it.
    """
    files = docs.groupBy(SOURCE_FILE).agg(F.min(LANDED_AT).alias(LANDED_AT))
    done = runs.filter((F.col("status") == "succeeded") & F.col("task").isin("refresh", *REPORT_TASKS))
    known = at_run_starts(files, done)
    taken = known.filter("task = 'refresh'").select(F.col("run_id").alias("refresh_run_id"), F.col("files_before").alias("taken"), F.col("newest").alias("newest_landed_at"), "next")
    reports = known.filter(F.col("task") != "refresh").drop("newest", "next")
    built = reports.join(taken, F.col("refresh.run_id") == F.col("refresh_run_id"), "left")
    held = F.coalesce("taken", F.lit(0)).cast("long")
    missed = F.col("files_before") - held
    oldest = F.when(F.col("refresh_run_id").isNull(), F.col("first")).otherwise(F.col("next"))
    return built.select(
        "run_id", "task", "started_at", "refresh_run_id", held.alias("files"), "newest_landed_at",
        missed.cast("long").alias("missed_files"), F.when(missed > 0, oldest).alias("oldest_missed_at"),
    )
