"""Idle alert for dashboard hosts.

A host breaches in a 300-second period (aligned to the Unix epoch) when the
mean of its non-null CPU samples there is below the threshold.  An alert
fires for period P when P and the period just before it both breach; a
period with no samples is missing and never breaches, so a gap breaks the
run.  Exact duplicate samples count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_SECONDS = 300
THRESHOLD = 5.0


def period_averages(samples: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    once = samples.dropDuplicates(["instance_id", "ts"]).where(F.col("cpu_percent").isNotNull())
    return once.groupBy("instance_id", F.window("ts", f"{period_seconds} seconds").alias("w")).agg(
        F.avg("cpu_percent").alias("avg_cpu")
    ).select("instance_id", F.col("w.start").alias("period_start"), "avg_cpu")


def consecutive_breaches(
    periods: DataFrame, period_seconds: int = PERIOD_SECONDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Periods whose own and previous averages are both below ``threshold``.

    An equi-join of each breaching period with its predecessor rather than a
    per-host window, so one busy host never lands in a single task.
    """
    low = periods.where(F.col("avg_cpu") < threshold)
    prev = low.select(
        "instance_id",
        (F.col("period_start") + F.expr(f"INTERVAL {int(period_seconds)} SECONDS")).alias("period_start"),
        F.col("avg_cpu").alias("prev_avg_cpu"),
    )
    return low.join(prev, ["instance_id", "period_start"]).select("instance_id", "period_start", "avg_cpu", "prev_avg_cpu")
