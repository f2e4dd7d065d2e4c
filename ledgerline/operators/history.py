"""The versions that a transaction went through, each with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date

VERSION_FIELDS = ["status", "amountCents", "occurredAt", "settledAt"]


def transaction_versions(deliveries: DataFrame) -> DataFrame:
    """One row per version: ``transactionId``, ``version`` from 1, ``valid_from``, ``valid_to`` and the version's fields.

    A version starts where one of the fields differs from the delivery before, in order of arrival;
    exact redeliveries start none.  The current version has no ``valid_to``.

    Deliveries are compared within one id and arrival day; only a summary of each day is put in
    order per id.  So a busy id's deliveries are spread over as many tasks as it has days.
    """
    order = ["received_at", "delivery_id"]
    place = F.struct(*order)
    rows = deliveries.select("transactionId", *order, F.struct(*VERSION_FIELDS).alias("now"), utc_date(F.col("received_at")).alias("arrival"))
    within, across = Window.partitionBy("transactionId", "arrival").orderBy(*order), Window.partitionBy("transactionId").orderBy("arrival")

    days = rows.groupBy("transactionId", "arrival").agg(F.max_by("now", place).alias("last"))
    days = days.select("transactionId", "arrival", F.lag("last").over(across).alias("day_before"))
    rows = rows.withColumn("before", F.lag("now").over(within)).join(days, ["transactionId", "arrival"])
    starts = rows.where(~F.col("now").eqNullSafe(F.coalesce("before", "day_before"))).select("transactionId", "arrival", *order, "now")

    days = starts.groupBy("transactionId", "arrival").agg(F.count("*").alias("n"), F.min("received_at").alias("first"))
    earlier = F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("transactionId", "arrival", earlier.alias("earlier"), F.lead("first").over(across).alias("next_day"))
    starts = starts.select("*", F.row_number().over(within).alias("n"), F.lead("received_at").over(within).alias("next"))
    return starts.join(days, ["transactionId", "arrival"]).select(
        "transactionId",
        (F.col("earlier") + F.col("n")).cast("int").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.coalesce("next", "next_day").alias("valid_to"),
        "now.*",
    )
