"""Near copies by the Jaccard similarity of their word shingles, found through adaptive prefixes.

Every set is put in one order, rare shingles first.  Two sets that are similar enough share at
least l shingles among the first n - need + l of each, for any l, where ``need`` is the overlap
that a set of n asks of its partner.  Each document takes the l for which its longer prefix
costs least against the candidates that its shingles' counts let expect; a pair is compared
only if it shares as many prefix shingles as the smaller l of the two.

Equal sets form one class first.  Each class is then compared with the one it shares most
with, which joins large groups of copies by few comparisons; after that, only pairs whose
groups are still apart are compared, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import SMALL_CHUNK_BYTES, components, durable, lower_ascii, mix64, prefix_hashes, span_hashes, text_chunks, word_spans

WORDS, PERCENT = 5, 75
#: Counters over which all shingles are counted; they only order shingles, so results don't depend on them.
COUNTERS, SLICES = 1 << 16, 16
DEPTHS = (1, 2, 4, 8)
#: A token whose counter exceeds the usual this many times is dealt over ``SPREAD`` groups.
FREQUENT, SPREAD = 8, 16
#: Longs of a set's sketch: each bit tells whether an odd number of its shingles fall there.
SKETCH = 8
#: Rows of a token that meet in one place.
TOGETHER = 2000
#: Up to this number of pairs, the list of sets to compare (some 100 bytes a pair) goes to the texts;
#: beyond it, texts are shuffled to the list.
LISTED_PAIRS = 500_000
#: Partners of a class that meet in one place.
MEETING = 256
_PLACE = mix64(np.arange(1, WORDS + 2, dtype=np.uint64)) | np.uint64(1)


def shingles(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit hash of every distinct shingle, sorted by row and hash."""
    data = lower_ascii(data)
    start, end, row = word_spans(offsets, data)
    words = np.concatenate([mix64(span_hashes(prefix_hashes(data), start, end)), np.zeros(WORDS, np.uint64)])
    n, rows = len(start), len(offsets) - 1
    first = np.searchsorted(row, np.arange(rows + 1))
    left = first[row + 1] - np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(WORDS):
        total += np.where(left > k, words[k : n + k] * _PLACE[k], np.uint64(0))
    size = np.diff(first)[row]
    keep = (left >= WORDS) | ((size < WORDS) & (left == size))
    total, row = mix64(total + np.minimum(size, WORDS).astype(np.uint64) * _PLACE[WORDS])[keep], row[keep]
    order = np.lexsort((total, row))
    total, row = total[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (total[1:] != total[:-1]) | (row[1:] != row[:-1])
    return row[new], total[new]


def _classes(row: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's first shingle, number of shingles and a hash of its set."""
    first = np.searchsorted(row, np.arange(rows + 1))
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(hashes ^ _PLACE[0]), dtype=np.uint64)])
    size = np.diff(first)
    return first, size, mix64(upto[first[1:]] - upto[first[:-1]] + size.astype(np.uint64)).view(np.int64)


def _sketches(row: np.ndarray, hashes: np.ndarray, rows: int) -> pa.Array:
    bits = 64 * SKETCH
    odd = np.bincount(row * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=rows * bits) & 1
    return pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(odd.astype(bool)).view(np.int64)), SKETCH).cast(pa.list_(pa.int64()))


def _may_link() -> Column:
    """False only where ``a`` and ``b`` differ too much in size, or in more bits of their sketches than similar sets in shingles."""
    differ = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH)), F.lit(0))
    sizes = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * PERCENT
    return sizes & (differ * (100 + PERCENT) <= (F.col("a.n") + F.col("b.n")) * (100 - PERCENT))


def _profile(documents: DataFrame) -> DataFrame:
    """A row for each document (slice is null), and each task's counts of shingles in slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = ["doc_id", "n", "class", "sketch", "slice", "counts"], np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at, offsets, data in text_chunks(batch.column(1), SMALL_CHUNK_BYTES):
                row, hashes = shingles(offsets, data)
                _, size, cls = _classes(row, hashes, len(offsets) - 1)
                counts += np.bincount(hashes >> np.uint64(48), minlength=COUNTERS)
                ids, k = batch.column(0).slice(at, len(size)), len(size)
                own = [ids, pa.array(size), pa.array(cls), _sketches(row, hashes, k)]
                yield pa.RecordBatch.from_arrays([*own, pa.nulls(k, pa.int32()), pa.nulls(k, pa.binary())], names)
        if counts.any():
            parts, none = [x.astype("<i8").tobytes() for x in np.split(counts, SLICES)], pa.nulls(SLICES, pa.int64())
            own = [none, none, none, pa.nulls(SLICES, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*own, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, class long, sketch array<long>, slice int, counts binary")


def _add_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(COUNTERS // SLICES, np.int64)
    for x in table.column("counts"):
        total += np.frombuffer(x.as_buffer(), "<i8")
    return pa.table({"slice": table.column("slice")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _prefixes(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """``token``, ``class``, ``n`` and ``depth`` (its l) for each shingle in a document's prefix.

    ``short`` marks the leading ones, of which the smaller set of a similar pair must share l.
    ``spread`` deals the rows of frequent tokens over several groups; it is null for others.
    Each task gives a class once, so rows of copies may repeat as often as there are tasks.
    """
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        usual, given = np.median(counts), np.zeros(0, np.int64)
        for batch in batches:
            for _, offsets, data in text_chunks(batch.column(0), SMALL_CHUNK_BYTES):
                row, hashes = shingles(offsets, data)
                first, size, cls = _classes(row, hashes, len(offsets) - 1)
                often = counts[hashes >> np.uint64(48)]
                order = np.lexsort((hashes, often, row))
                hashes, often = hashes[order], often[order]
                need = -(-PERCENT * size // 100)
                upto = np.concatenate([[0.0], np.cumsum(np.maximum(often - 2 * usual, 0))])
                cost = np.full((len(DEPTHS), len(size)), np.inf)
                for k, depth in enumerate(DEPTHS):
                    stop = np.minimum(first[:-1] + size - need + depth, first[1:])
                    cost[k] = np.where((depth == 1) | (depth <= need), (stop - first[:-1]) + (upto[stop] - upto[first[:-1]]) / depth**2, np.inf)
                depth = np.array(DEPTHS)[cost.argmin(0)]
                place = np.arange(len(hashes)) - first[row]
                inside = place < (size - need + depth)[row]
                # Similar sets share 2p / (100 + p) of the smaller one, and p percent of the larger.
                short = place < (size - -(-2 * PERCENT * size // (100 + PERCENT)) + depth)[row]
                new = np.zeros(len(cls), bool)
                new[np.unique(cls, return_index=True)[1]] = True
                new &= ~np.isin(cls, given)
                given = np.concatenate([given, cls[new]])
                inside &= new[row]
                at = row[inside]
                columns = [pa.array(x, pa.int64()) for x in (hashes[inside].view(np.int64), cls[at])]
                columns += [pa.array(x, pa.int32()) for x in (size[at], depth[at])]
                columns.append(pa.array((cls[at] & (SPREAD - 1)).astype(np.int32), mask=often[inside] <= FREQUENT * (usual + 100)))
                columns.append(pa.array(short[inside]))
                yield pa.RecordBatch.from_arrays(columns, ["token", "class", "n", "depth", "spread", "short"])

    return texts.select("text").mapInArrow(run, "token long, class long, n int, depth int, spread int, short boolean")


def _met(prefixes: DataFrame) -> DataFrame:
    """The rows of tokens that several classes may share; most tokens stand in one text and go here."""
    group = Window.partitionBy("token", "spread")
    shared = prefixes.select("*", *(f("class").over(group).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))), F.bool_or("short").over(group).alias("any_short"))
    shared = shared.where("(low < high and any_short) or spread is not null").dropDuplicates(["token", "spread", "class"])
    return shared.drop("low", "high", "any_short", "spread")


def _packed(hashes: np.ndarray) -> bytes:
    """The leading five bytes of sorted hashes: enough to tell the shingles of two texts apart."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 5)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :5] = packed
    return out.view(">u8").ravel().astype(np.uint64)


def _outline(hashes: np.ndarray) -> bytes:
    """Bits that tell where an odd number of hashes falls, two to four for each hash; a tenth or a fifth of ``_packed``."""
    bits = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _least_difference(a: pa.Scalar, b: pa.Scalar) -> int:
    """A number of hashes that at least stand in only one of the sets with these outlines."""
    a, b = sorted((np.frombuffer(x.as_buffer(), np.uint8) for x in (a, b)), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _resembling(pairs: DataFrame, documents: DataFrame, named: DataFrame) -> DataFrame:
    """The pairs ``a, b`` without those whose outlines differ in more places than similar sets may.

    ``named`` gives the ``doc_id`` of each ``class``.
    """

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in text_chunks(batch.column(1), SMALL_CHUNK_BYTES):
                row, hashes = shingles(offsets, data)
                first, size, cls = _classes(row, hashes, len(offsets) - 1)
                outline = pa.array([_outline(hashes[a:b]) for a, b in zip(first, first[1:])], pa.binary())
                own = pa.array(cls == batch.column(0).slice(at, len(cls)).to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(cls), pa.array(size), outline], ["class", "n", "outline"]).filter(own)

    def resemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = (batch.column(2).to_numpy() + batch.column(3).to_numpy()) * (100 - PERCENT)
            differ = np.array([_least_difference(a, b) for a, b in zip(batch.column(4), batch.column(5))], np.int64)
            yield batch.select([0, 1]).filter(pa.array(differ * (100 + PERCENT) <= most))

    found = documents.join(named, "doc_id").select("class", "text").mapInArrow(outlines, "class long, n long, outline binary")
    found = durable(found.dropDuplicates(["class"]))
    both = pairs.join(found.toDF("a", "n_a", "outline_a"), "a").join(found.toDF("b", "n_b", "outline_b"), "b")
    return durable(both.select("a", "b", "n_a", "n_b", "outline_a", "outline_b").mapInArrow(resemble, "a long, b long"))


def _linked(pairs: DataFrame, documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` of classes whose sets are similar enough.

    Outlines of the sets are compared first, so that only sets which may be similar travel.
    Of each pair, the class with more pairs stays and the other's set travels to it.  So a set is
    sent to few places, and that of a busy class once for every ``MEETING`` of its partners.
    """
    pairs = durable(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    named = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(firsts, "class")
    pairs = _resembling(pairs, documents, F.broadcast(named) if pairs.count() <= LISTED_PAIRS else named)
    busy = pairs.select(F.explode(F.array("a", "b")).alias("class")).groupBy("class").agg(F.count("*").alias("pairs"))
    ranked = pairs.join(busy.toDF("a", "pairs_a"), "a").join(busy.toDF("b", "pairs_b"), "b")
    stays = F.col("pairs_a") > F.col("pairs_b")
    places = F.ceil(F.greatest("pairs_a", "pairs_b") / MEETING)
    guests = ranked.select(F.when(stays, F.col("a")).otherwise(F.col("b")).alias("host"), F.when(stays, F.col("b")).otherwise(F.col("a")).alias("class"), places.alias("places"))
    guests = guests.withColumn("place", F.pmod(F.xxhash64("class"), "places").cast("int")).drop("places")
    hosts = guests.select("host", F.col("host").alias("class"), "place").distinct()
    visits = guests.unionByName(hosts).groupBy("class").agg(F.collect_list(F.struct("host", "place")).alias("visits"))
    visits = visits.join(firsts, "class").select("doc_id", "class", "visits")
    if pairs.count() <= LISTED_PAIRS:
        visits = F.broadcast(visits)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in text_chunks(batch.column(2), SMALL_CHUNK_BYTES):
                row, hashes = shingles(offsets, data)
                first, _, cls = _classes(row, hashes, len(offsets) - 1)
                part = batch.slice(at, len(cls))
                packed = pa.array([_packed(hashes[a:b]) for a, b in zip(first, first[1:])], pa.binary())
                # Rows that repeat a doc_id with another text belong to another class.
                own = pa.array(cls == part.column(0).to_numpy())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), packed], ["class", "visits", "set"]).filter(own)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if a == b:
                    host, own = a, _unpacked(packed)
                elif a == host:
                    both = np.sort(np.concatenate([own, _unpacked(packed)]), kind="stable")
                    same = int((both[1:] == both[:-1]).sum())
                    if 100 * same >= PERCENT * (len(both) - same):
                        found.append((a, b))
                else:
                    raise ValueError(f"the set of class {a} is missing")
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    kind = "array<struct<host: long, place: int>>"
    sent = documents.join(visits, "doc_id").select("class", "visits", "text").mapInArrow(sets, f"class long, visits {kind}, set binary")
    sent = sent.select(F.explode("visits").alias("visit"), "class", "set").select("visit.host", "visit.place", "class", "set")
    sent = sent.repartition("host", "place").sortWithinPartitions("host", "place", F.col("class") != F.col("host"))
    return durable(sent.select("host", "class", "set").mapInArrow(compare, "a long, b long"))


def jaccard_components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents(doc_id, text)``.

    Texts of fewer than five words are one shingle; null, empty and blank texts have none and
    stay alone.  Repeated rows link with each other.  A null ``doc_id`` belongs to no link's
    smallest id, and stays null if nothing else is reachable.
    """
    documents = documents.select("doc_id", "text")
    profile = durable(_profile(documents))
    rows = profile.where("slice is null").select("doc_id", "n", "class")
    merged = profile.select("slice", "counts").where("slice is not null").groupBy("slice").applyInArrow(_add_counts, "slice int, counts binary")
    slices = {r.slice: np.frombuffer(r.counts, "<i8") for r in merged.collect()}  # a fixed number of counters
    counts = np.concatenate([slices[k] for k in range(SLICES)]) if slices else np.zeros(COUNTERS, np.int64)

    sets = profile.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    sets = durable(sets)
    firsts, sketches = sets.select("class", "doc_id"), sets.where("doc_id is not null").select("class", "n", "sketch")
    prefixes = durable(_met(_prefixes(documents, counts)))
    tokens = prefixes.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")

    # The partner with which a class shares most, among the first and last class of its tokens.
    hubs = prefixes.join(tokens, "token").select("class", "depth", F.explode(F.array("low", "high")).alias("hub")).where("class <> hub")
    # Pairs with little in common are left to the comparison of all pairs below.
    hubs = hubs.groupBy("class", "hub").agg(F.count("*").alias("count"), F.first("depth").alias("depth")).where("count >= depth")
    hubs = hubs.groupBy("class").agg(F.max(F.struct("count", "hub")).alias("best")).select("class", "best.hub")
    hubs = hubs.join(sketches.alias("a"), "class").join(sketches.withColumnRenamed("class", "hub").alias("b"), "hub").where(_may_link())
    hubs = hubs.select(F.col("class").alias("a"), F.col("hub").alias("b"))
    links = _linked(hubs, documents, firsts)
    groups = components(links, "a", "b").select(F.col("id").alias("class"), "component")

    apart = prefixes.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    # Every pair of different groups has a set outside the token's largest group.
    sizes = apart.groupBy("token", "component").count().groupBy("token")
    sizes = sizes.agg(F.max_by("component", "count").alias("main"), F.sum("count").alias("rows"), F.count("*").alias("groups")).where("groups > 1")
    places = F.ceil(F.col("rows") / TOGETHER).cast("int")
    apart = durable(apart.join(sizes.select("token", "main", places.alias("places")), "token"))
    apart = apart.join(sketches.drop("n"), "class")
    left = apart.where("component <> main").withColumn("place", F.pmod(F.xxhash64("class"), "places").cast("int")).alias("a")
    right = apart.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("places") - 1))).alias("b")
    fits = f"a.n <= b.n and a.short and b.n * {PERCENT} <= a.n * 100 or b.n < a.n and b.short and a.n * {PERCENT} <= b.n * 100"
    pairs = left.join(right, ["token", "place"]).where(F.col("a.component") != F.col("b.component")).where(fits).where(_may_link())
    # A pair outside the largest group is met from both sides.
    pairs = pairs.groupBy(F.col("a.class").alias("a"), F.col("b.class").alias("b"))
    pairs = pairs.agg(F.count("*").alias("common"), F.min(F.least("a.depth", "b.depth")).alias("l")).where("common >= l")
    links = links.unionByName(_linked(pairs, documents, firsts))

    groups = components(links, "a", "b").select(F.col("id").alias("class"), "component")
    named = firsts.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("class", "component_id")
    alone = rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return rows.where("n > 0").join(named, "class").select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(alone)


def near_copy_components(spark, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"))
