"""Dashboard cards: the newest gold rows, as a global top 1,000.

Each card orders by day descending and a measure descending (nulls last),
with the grouping key ascending (nulls last) as the final tie-break so the
cut at 1,000 rows is deterministic.  Spark plans ``orderBy().limit()`` as a
top-k in which each partition keeps its best rows before a single merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CARD_LIMIT = 1000


def ranked_top(df: DataFrame, measure: str, key: str, limit: int = CARD_LIMIT) -> DataFrame:
    order = [F.col("day").desc_nulls_last(), F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = df.orderBy(*order).limit(limit)
    # The window sees at most ``limit`` rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def daily_spend_card(spend: DataFrame) -> DataFrame:
    return ranked_top(spend, "totalCents", "accountId")


def daily_volume_card(volume: DataFrame) -> DataFrame:
    return ranked_top(volume, "txCount", "transactionType")


def daily_net_flow_card(net_flow: DataFrame) -> DataFrame:
    return ranked_top(net_flow, "netCents", "accountId")


def write_csv(card: DataFrame, path: str) -> None:
    """Write a card as one CSV file with a header; text keeps its white space.

    A card is a top-k result, so one file always holds it.
    """
    card.orderBy("rank").coalesce(1).write.mode("errorifexists").options(
        header=True, emptyValue="", dateFormat="yyyy-MM-dd", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
