"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a schedule of slots.  Of n slots, slot i takes the point i * step mod n, and the
source in whose share of the cumulative block counts that point falls.  The step is near n times
the golden ratio, so the points fill the interval evenly and every stretch of the schedule holds
the sources near their target shares; it shares no factor with n, so each point comes up once and
each source gets exactly its number of blocks.  A slot that is its source's k-th takes block k of
the source: its documents in a shuffled order that depends only on the seed, laid end to end,
repeated, and cut into blocks of equal word counts, of which the last ends at the target.

Everything is built from DataFrame functions.  A source of any size is spread over buckets;
only one row for each bucket and one for each source ever meet in a group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, durable

#: Weights of the sources by rank, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be taken at most.
MAX_REPEATS = 3
#: Slots of a schedule at least, as far as there are words.
SLOTS = 1 << 18
#: Words of a block at most, so that the number of slots grows with the corpus.
BLOCK = 256
#: Documents of one bucket, about.
BUCKET = 1000
GOLDEN = (math.sqrt(5) - 1) / 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """Add ``rank`` and ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn.  The targets share the sum
    of all sizes by weight; a target stops at ``most`` times its source's size and the excess goes
    to the others by weight until none is above.  That is one level L with target =
    min(most * size, L * weight): sources reach their limit in the order of limit / weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy("ratio", "rank")
    zero = F.lit(0.0)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_limit), zero)) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), zero)
    )
    return (
        sizes.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).cast("double"))
        .withColumn("limit", (most * F.col("source_size")).cast("double"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        # The level is that of the first source which stays below its limit; before it, limits hold.
        .withColumn("level", F.first(F.when(F.col("ratio") >= F.col("level"), F.col("level")), True).over(everything))
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .select("source", "source_size", "rank", F.coalesce("target", "limit").alias("target"))
    )


def slot_step(slots: int) -> int:
    """A step without a common factor with ``slots``, near their golden section, that spreads points evenly.

    Steps i and j come close together where step / slots is close to a simple fraction, which
    shows as a large quotient in its continued fraction.
    """

    def largest_quotient(step: int) -> int:
        a, b, largest = slots, step, 0
        while b:
            largest, a, b = max(largest, a // b), b, a % b
        return largest

    middle = round(slots * GOLDEN)
    steps = [k for k in range(max(1, middle - 50), middle + 51) if math.gcd(k, slots) == 1]
    return min(steps, key=largest_quotient)


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``rank`` of its source and ``block``: how many earlier slots that source has.

    ``targets`` has the ``rank`` and number of ``blocks`` of each source; ``slots`` is their sum.
    """
    upto = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.select("rank", F.sum("blocks").over(upto).alias("to"), "blocks").where("blocks > 0")
    stretches = F.explode(F.sequence(F.col("to") - F.col("blocks"), F.col("to") - 1, F.lit(BUCKET).cast("long")))
    shares = shares.select("rank", "to", stretches.alias("from")).repartition(slots // (50 * BUCKET) + 1, "rank", "from")
    points = shares.select("rank", F.explode(F.sequence("from", F.least("to", F.col("from") + BUCKET) - 1)).alias("point"))
    # The slot of a point is point * back mod slots, multiplied in two parts to stay within 64 bits.
    back = pow(slot_step(slots), -1, slots)
    high, low = F.shiftright("point", 20) * F.lit((back << 20) % slots), F.col("point").bitwiseAND(F.lit((1 << 20) - 1)) * F.lit(back)
    placed = points.select("rank", ((high + low) % slots).cast("long").alias("slot"))
    # Count earlier slots of a source within stretches of the schedule, then the stretches before.
    placed = placed.withColumn("stretch", F.floor(F.col("slot") / BUCKET))
    counts = placed.groupBy("rank", "stretch").count()
    earlier = Window.partitionBy("rank").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("rank", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("rank", "stretch").orderBy("slot")
    return placed.join(counts, ["rank", "stretch"]).select("slot", "rank", (F.col("before") + F.row_number().over(within) - 1).alias("block"))


def mix_sources(documents: DataFrame, weights=WEIGHTS, most: int = MAX_REPEATS, slots: int = SLOTS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Mix ``documents(doc_id, text, source)``; returns (sized documents, pieces of the mix).

    Sized documents: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``start``
    (words of its source before it), ``key``.
    Pieces: ``slot``, ``key`` of a document, ``pass`` (0 for its first use), ``first`` (its first
    word taken, from 0) and ``words``.  Each source gives its target, rounded to whole words and at
    least one if the target is positive, and no document gives more than ``most`` times its words.
    The schedule has ``slots`` slots or more unless words are fewer.  Null sources form a source of their own; null, empty and blank texts have size 0 and
    give no pieces; repeated rows count as documents of their own; no documents give no pieces.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("h"))
    sized = durable(sized)
    rows, total = sized.agg(F.count("*"), F.sum("size")).first()
    total, buckets = max(total or 0, 1), max(1, math.ceil(rows / BUCKET))
    block = min(BLOCK, math.ceil(total / slots))

    sized = sized.withColumn("bucket", F.pmod(F.shiftrightunsigned("h", 20), F.lit(buckets)))
    bucket_sizes = durable(sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    targets = durable(source_targets(bucket_sizes.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, most))
    targets = targets.withColumn("wanted", F.when(F.col("target") > 0, F.greatest(F.round("target"), F.lit(1.0))).otherwise(0).cast("long"))
    targets = targets.withColumn("blocks", F.ceil(F.col("wanted") / block))
    slots = targets.agg(F.sum("blocks")).first()[0] or 1
    earlier = Window.partitionBy("rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucket_sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), "rank", "source_size", "target", "wanted",
        F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("bucket_start"),
    )
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))
    within = Window.partitionBy("rank", "bucket").orderBy("h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = durable(
        sized.join(starts, same)
        .withColumn("start", F.col("bucket_start") + F.sum("size").over(within) - F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "wanted", "rank", "start", F.monotonically_increasing_id().alias("key"))
    )

    # A document covers the same stretch of its source's words in every pass; each stretch meets its blocks.
    used = placed.where("size > 0").withColumn("pass", F.explode(F.array(*map(F.lit, range(most)))))
    used = used.withColumn("at", F.col("pass") * F.col("source_size") + F.col("start"))
    used = used.where(F.col("at") < F.col("wanted")).withColumn("end", F.least(F.col("at") + F.col("size"), "wanted"))
    used = used.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("end") - 1) / block))))
    begin, end = F.greatest("at", F.col("block") * block), F.least("end", (F.col("block") + 1) * block)
    pieces = used.join(schedule(targets, slots), ["rank", "block"]).select(
        "slot", "key", "pass", (begin - F.col("at")).alias("first"), (end - begin).alias("words")
    )
    return placed.drop("rank", "wanted"), pieces


def source_mix(spark, folder: str) -> DataFrame:
    """How many words the mix of all documents takes from each document, with its source's target."""
    sized, pieces = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    taken = pieces.groupBy("key").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, in the columns of ``documents``: one row for each use.

    A document that the mix uses r times appears r times.  Where a source's target ends inside a
    document, that use appears if at least half of its words are taken or the source would have none.
    """
    sized, pieces = mix_sources(documents)
    uses = pieces.groupBy("key", "pass").agg(F.sum("words").alias("words"))
    uses = uses.join(sized.select("key", "doc_id", "size", "start"), "key").where("2 * words >= size or start = 0 and pass = 0").select("doc_id", "pass")
    uses = uses.groupBy("doc_id").agg(F.count("*").alias("uses"))
    return documents.join(uses, "doc_id").withColumn("uses", F.explode(F.array_repeat("uses", F.col("uses").cast("int")))).select(*documents.columns)
