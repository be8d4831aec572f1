"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles gets 128 minima. Bands of four minima name
candidate pairs. Only the minima's low four bits are kept besides, packed into
eight numbers; their equal nibbles, corrected for chance agreement, estimate a
pair's similarity and discard most false candidates. The rest is confirmed on
the full sets.

Documents with equal sets count as one from the start. A band's bucket links its
members to hubs instead of pairing all of them, so the work grows with the
bucket and not with its square. In buckets that still hold several groups, the
shingles that a document shares with other groups bound its similarity to them.
Every pair that this bound allows is then compared on full sets, block by block, so
each linked pair that shares a band is either found or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.components import components
from zonelake.llm.words import find_words, mix, slices, window_hashes, word_hashes
from zonelake.operators.enrich import broadcast_if_small
from zonelake.session import stored
from zonelake.sources.tables import read_table

SHINGLE_WORDS = 5
#: Percent of the union that two linked documents share at least.
SIMILARITY = 75
BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
#: Two different minima agree in their low four bits this often.
CHANCE = 1 / 16
#: Candidates with an estimate this far below the threshold are dropped (over five standard errors).
MARGIN = 0.22
#: Members of a bucket that one task compares with as many others.
BLOCK = 256
#: Shingles that a block's documents are compared by at a time.
COLUMNS = 4096
#: Most document ids that are sent to every executor.
MAX_SENT_IDS = 1_000_000

_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_NIBBLES = 0x1111111111111111


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of several texts, and where each text's begin.

    A text with fewer words than a shingle has one: its whole sequence of words.
    """
    words = find_words(texts, lower=True)
    hashes, first, n = word_hashes(words), words.first, words.counts
    text_of = np.repeat(np.arange(len(n)), n)
    windows = window_hashes(hashes, SHINGLE_WORDS)
    whole = np.flatnonzero(np.arange(len(windows)) + SHINGLE_WORDS <= first[text_of[:len(windows)] + 1])
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    brief = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        has = n[short] > k
        brief[has] = mix(brief[has] * np.uint64(31) + hashes[first[short[has]] + k] + np.uint64(1))
    bits = np.uint64(16)
    owner = np.concatenate([text_of[whole], short]).astype(np.uint64)
    # The text's number in the high 16 bits lets one sort group and order all sets.
    keys = np.sort((owner << (np.uint64(64) - bits)) | (np.concatenate([windows[whole], brief]) >> bits))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    starts = np.searchsorted(keys >> (np.uint64(64) - bits), np.arange(len(n) + 1, dtype=np.uint64))
    return mix((keys << bits) >> bits), starts


def _rows(values: np.ndarray, width: int) -> pa.Array:
    offsets = np.arange(0, len(values) * width + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def _sketch(texts: pa.Array) -> list[pa.Array]:
    values, starts = shingle_sets(texts)
    sizes = np.diff(starts)
    full = np.flatnonzero(sizes)
    minima = np.zeros((len(sizes), MINIMA), np.uint64)
    if len(full):
        at = starts[full]
        for i in range(MINIMA):
            minima[full, i] = np.minimum.reduceat((values ^ _SEEDS[i]) * (_SEEDS[MINIMA + i] | np.uint64(1)), at)
    bands = np.zeros((len(sizes), BANDS), np.uint64)
    for r in range(BAND_ROWS):
        bands = mix(bands * np.uint64(31) + minima[:, r::BAND_ROWS] + np.uint64(1))
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
    packed = np.zeros((len(sizes), MINIMA // 16), np.uint64)
    for k in range(16):
        packed |= (mix(minima[:, k::16]) & np.uint64(15)) << np.uint64(4 * k)
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.uint64)]).astype(np.uint64)
    other = np.concatenate([[0], np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)]).astype(np.uint64)
    return [pa.array(sizes, pa.int64()),
            pa.array((sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)),
            pa.array((other[starts[1:]] - other[starts[:-1]]).view(np.int64)), _rows(packed, MINIMA // 16), _rows(bands, BANDS)]


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): set size, a fingerprint of the set, packed bits and band keys."""
    names = ["doc_id", "n_shingles", "set_a", "set_b", "bits", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(part)), *_sketch(part)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, set_a long, set_b long, bits array<long>, bands array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its distinct shingle hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column("text")):
                values, starts = shingle_sets(part)
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(part)), lists],
                                                 ["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, shingles array<long>")


def estimated_similarity(x: Column, y: Column) -> Column:
    """Similarity from packed low bits: the share of equal nibbles, less what chance alone makes equal."""
    def differing(a, b):
        d = a.bitwiseXOR(b)
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        d = d.bitwiseOR(F.shiftrightunsigned(d, 2))
        return F.bit_count(d.bitwiseAND(F.lit(_NIBBLES)))

    unequal = F.aggregate(F.zip_with(x, y, differing), F.lit(0), lambda total, n: total + n)
    return (1 - unequal / MINIMA - CHANCE) / (1 - CHANCE)


def _confirmed(pairs: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    needed = docs.join(broadcast_if_small(ids, MAX_SENT_IDS), "doc_id", "left_semi")
    sets = stored(full_sets(needed).dropDuplicates(["doc_id"]))
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return (both.select("a", "b", shared.alias("n"), (F.size("x") + F.size("y")).alias("both"))
            .where(100 * F.col("n") >= similarity * (F.col("both") - F.col("n"))).select("a", "b"))


def _shared_outside(members: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, size, shared) per document of ``members`` (doc_id, component).

    ``shared`` lists the shingles that members of other components have too, so any
    link to another component rests on these alone.
    """
    needed = docs.join(broadcast_if_small(members.select("doc_id"), MAX_SENT_IDS), "doc_id", "left_semi")
    sets = stored(full_sets(needed).dropDuplicates(["doc_id"]).join(members, "doc_id"))
    each = sets.select("doc_id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = (each.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").select("shingle"))
    return (each.join(broadcast_if_small(stored(spread), MAX_SENT_IDS), "shingle")
            .groupBy("doc_id", "size").agg(F.collect_list("shingle").alias("shared")))


def linked_in_block(block: pa.Table, similarity: int) -> pa.Table:
    """Linked pairs (a, b) between the two sides of a block that belong to different components.

    ``block`` has doc_id, component, size, shared and is_row, which tells the side. A
    matrix product counts the shingles of all pairs at once, some columns at a time.
    """
    sizes, groups = block["size"].to_numpy(), block["component"].to_numpy()
    is_row = block["is_row"].to_numpy()
    rows, others = np.flatnonzero(is_row), np.flatnonzero(~is_row)
    place = np.where(is_row, np.cumsum(is_row), np.cumsum(~is_row)) - 1
    owner = np.repeat(np.arange(len(sizes)), pc.list_value_length(block["shared"]).to_numpy())
    values, column = np.unique(pc.list_flatten(block["shared"]).to_numpy(), return_inverse=True)
    # Only shingles of both sides count.
    both = (np.bincount(column[is_row[owner]], minlength=len(values)) > 0) & (
        np.bincount(column[~is_row[owner]], minlength=len(values)) > 0)
    kept = both[column]
    owner, column = owner[kept], (np.cumsum(both) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(rows), len(others)), np.float32)
    for start in range(0, int(both.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = [np.zeros((len(side), COLUMNS), np.float32) for side in (others, rows)]
        for side in (0, 1):
            own = is_row[owner[part]] == side
            holds[side][place[owner[part][own]], column[part][own] - start] = 1
        shared += holds[1] @ holds[0].T
    union = sizes[rows][:, None] + sizes[others][None, :] - shared
    a, b = np.nonzero((100 * shared >= similarity * union) & (groups[rows][:, None] != groups[others][None, :]))
    return pa.table({"a": block["doc_id"].take(pa.array(rows[a])), "b": block["doc_id"].take(pa.array(others[b]))})


def _between_groups(buckets: DataFrame, grouped: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) among all documents that share a bucket but no group.

    A bucket's hubs were compared with all of it and are left out, and so are
    pairs inside its largest group. Documents drop out whose shingles are too
    rarely found in other groups to allow any link, which leaves few of the many
    versions of one text. The rest is dealt in blocks, so that a large bucket
    spreads over tasks, and compared there on full sets. Only links leave a block,
    so no table grows with the square of a bucket.
    """
    members = (buckets.where("doc_id != low AND doc_id != high").select("band", "doc_id")
               .join(grouped.toDF("doc_id", "component"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (members.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least < most").select("band"))
    members = stored(members.join(mixed, "band"))
    reach = stored(_shared_outside(stored(members.select("doc_id", "component").distinct()), docs)
                   .where(100 * F.size("shared") >= similarity * F.col("size")))
    members = stored(members.join(reach.select("doc_id"), "doc_id"))
    split = (members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
             .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
             .where("most < n")
             .select("band", "main", F.ceil(F.col("n") / BLOCK).alias("others"), F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("rows")))
    open_ = stored(members.join(split, "band"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.select("band", F.pmod(F.xxhash64("doc_id"), F.col(own)).alias(f"{own}_block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"{other}_block"),
                           "doc_id", "component", F.lit(own == "rows").alias("is_row"))

    # Each document outside the bucket's largest group meets all of the bucket.
    blocks = dealt(open_.where("component != main"), "rows", "others").unionByName(dealt(open_, "others", "rows"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    links = (blocks.join(reach, "doc_id").groupBy("band", "rows_block", "others_block")
             .applyInArrow(lambda block: linked_in_block(block, similarity), f"a {kind}, b {kind}"))
    return stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked if they share at least ``similarity`` percent of the
    union of their word shingles; a component's id is its smallest ``doc_id``,
    and that document is kept. Texts that are null or have no word have an empty
    set, are linked with nothing and kept. Rows with an equal ``doc_id`` count as
    one document. Rows without an id are kept and have no component. A pair at
    the threshold itself shares no band in one of 200,000 cases.
    """
    least = similarity / 100 - MARGIN
    sketched = stored(sketches(docs))
    key = ["set_a", "set_b", "n_shingles"]
    filled = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    sets = stored(filled.groupBy(*key).agg(F.min("doc_id").alias("set_id")))
    own = filled.join(sets.withColumnRenamed("set_id", "doc_id"), [*key, "doc_id"]).dropDuplicates(["doc_id"])
    bits = own.select("doc_id", "bits")
    banded = own.select("doc_id", F.explode("bands").alias("band"))
    counted = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    buckets = stored(banded.join(counted.where("low < high"), "band"))

    def likely(pairs: DataFrame) -> DataFrame:
        pairs = (pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        return stored(pairs.join(bits.toDF("a", "x"), "a").join(bits.toDF("b", "y"), "b")
                      .withColumn("estimate", estimated_similarity(F.col("x"), F.col("y")))
                      .where(F.col("estimate") >= least).select("a", "b", "estimate"))

    def unsettled(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs that earlier links do not connect yet."""
        return (pairs.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
                .where(~F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False))).select("a", "b"))

    candidates = likely(buckets.select(F.col("doc_id").alias("a"), F.explode(F.array("low", "high")).alias("b")))
    # The likeliest pair of each document first: most others are then connected and need no check.
    first = stored(candidates.groupBy("b").agg(F.max_by("a", F.struct("estimate", "a")).alias("a")).select("a", "b"))
    links = stored(_confirmed(first, docs, similarity))
    grouped = components(links)

    def join_groups(found: DataFrame) -> None:
        """Add links to the groups."""
        nonlocal links, grouped
        if not found.isEmpty():
            links = links.union(found)
            grouped = components(links)

    others = stored(unsettled(candidates.join(first, ["a", "b"], "left_anti"), grouped))
    join_groups(stored(_confirmed(others, docs, similarity)))
    join_groups(_between_groups(buckets, grouped, docs, similarity))
    result = (sketched.join(sets, key, "left").join(grouped.toDF("set_id", "component"), "set_id", "left")
              .withColumn("component_id", F.coalesce("component", "set_id", "doc_id")))
    return result.select("doc_id", "n_shingles", "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one that stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
