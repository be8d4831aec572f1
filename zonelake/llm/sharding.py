"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Documents with equal texts form a group that stays in one shard. Groups enter
shards from the largest to the smallest, each into the shard with the least
remaining room that still holds it. The smallest capacity at which this needs no
more than the wished number of shards makes their sizes nearly equal.

Groups of equal size are interchangeable, so the packing runs on a histogram of
group sizes, whose length is bounded, and each group then finds its shard by its
rank within its size.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.ranking import running_total
from zonelake.session import stored
from zonelake.sources.tables import read_table

SHARDS = 24
#: Significant bits of a group's size in the histogram: exact below 4096 bytes,
#: within 1/2048 above, so it has less than 2048 entries for each doubling.
SIZE_BITS = 12


def best_fit(sizes: list[tuple[float, int]], capacity: float, shards: int) -> list[list[tuple[int, int]]] | None:
    """Pack ``(size, count)`` entries, largest first; None if ``shards`` bins do not hold them.

    Returns for each entry (count, shard) runs. Remaining room is kept in order,
    so the tightest bin is one binary search away. After an item went into the
    tightest bin, that bin is the tightest for the next equal item, hence equal
    items fill a bin together.
    """
    room = [(capacity, i) for i in range(shards)]
    out = []
    for size, count in sizes:
        runs = []
        while count:
            at = bisect_left(room, (size, -1))
            if at == len(room):
                return None
            left, shard = room.pop(at)
            n = min(count, int(left // size))
            insort(room, (left - n * size, shard))
            runs.append((n, shard))
            count -= n
        out.append(runs)
    return out


def pack_shards(sizes: list[tuple[float, int]], shards: int) -> list[list[tuple[int, int]]]:
    """Shards of ``(size, count)`` entries, largest first, at the least capacity that suffices.

    A group larger than an equal share of what is left gets a shard of its own.
    """
    total = sum(size * count for size, count in sizes)
    alone: list[list[tuple[int, int]]] = [[] for _ in sizes]
    rest = list(sizes)
    free = shards
    for i, (size, count) in enumerate(sizes):
        while rest[i][1] and free > 1 and size > total / free:
            free -= 1
            total -= size
            rest[i] = (size, rest[i][1] - 1)
            alone[i].append((1, free))
        if rest[i][1]:
            break
    low, high = total / free, 2 * total / free + max((s for s, n in rest if n), default=0) + 1
    best = best_fit(rest, high, free)
    while high - low > max(1.0, low * 1e-5):
        middle = (low + high) / 2
        if packed := best_fit(rest, middle, free):
            best, high = packed, middle
        else:
            low = middle
    return [a + b for a, b in zip(alone, best)]


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``docs``, which has ``doc_id``, ``size`` (over 0) and ``group``.

    Rows of a group share a shard; shard sizes are near equal as far as groups
    allow. Slots count from 0 without gaps in each shard. ``group`` must not be
    null. Repeated rows each get a slot; an empty table stays empty. ``docs`` is
    read several times: pass stored rows.
    """
    spark = docs.sparkSession
    low = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2("bytes")) - (SIZE_BITS - 1), F.lit(0)))
    groups = stored(docs.groupBy("group").agg(F.sum("size").alias("bytes"))
                    .withColumn("class", (F.floor(F.col("bytes") / low) * low).cast("long")))
    classes = (groups.groupBy("class").agg(F.avg("bytes").alias("size"), F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("size")).collect())
    packed = pack_shards([(c["size"], c["n"]) for c in classes], shards) if classes else []
    runs = []
    for c, placed in zip(classes, packed):
        until = 0
        for n, shard in placed:
            until += n
            runs.append((c["class"], until - n, until, shard))
    runs = spark.createDataFrame(runs, "class long, since long, until long, shard int")
    ranked = running_total(groups.withColumn("one", F.lit(1)), "class", "one", ["group"], "rank")
    placed = (ranked.join(runs.groupBy("class").agg(F.collect_list(F.struct("since", "until", "shard")).alias("runs")),
                          "class")
              .select("group", F.filter("runs", lambda r: (r["since"] <= F.col("rank")) & (F.col("rank") < r["until"]))
                      [0]["shard"].alias("shard")))
    rows = stored(docs.join(placed, "group").withColumn("one", F.lit(1)))
    return running_total(rows, "shard", "one", ["doc_id"], "slot").drop("one")


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot; sizes are UTF-8 bytes plus 8, near equal over shards."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).alias("group")))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
