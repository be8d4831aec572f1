"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Each source is one long stream of words, its documents in a fixed pseudo-random
order, cut into blocks. A source's target says how many blocks the mix takes. A
tree splits these exact quotas among the output shards: at each node a
multivariate hypergeometric draw decides how many blocks of each source go left.
Shards then take disjoint runs of each source's permuted blocks, so every shard
holds the mix's proportions up to chance and no shard needs to know another.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.ranking import running_total
from zonelake.llm.words import WORD, word_count
from zonelake.operators.enrich import broadcast_if_small
from zonelake.session import stored
from zonelake.sources.tables import read_table

BLOCK_WORDS = 512
SHARDS = 64
#: Weights of the sources in text order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a multiple of all words.
BUDGET = 1.5
#: Most often that a source's words may be taken.
MOST_REPEATS = 2.0
#: Most sources whose plans are sent to every executor; more are joined by a shuffle.
MAX_SENT_SOURCES = 20_000


def target_sizes(sizes: list[int], weights: list[float], budget: float, most: float = MOST_REPEATS) -> list[float]:
    """Share ``budget`` by weight; what exceeds ``most`` times a size goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_ = list(range(len(sizes)))
    while open_:
        scale = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if scale * weights[i] > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = scale * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            budget -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def draw_without_return(wanted: int, others: int, n: int, rng: np.random.Generator) -> int:
    """How many of ``n`` things drawn from ``wanted + others`` are wanted ones: one hypergeometric draw.

    The probabilities follow from those of their neighbours, within twelve standard
    deviations of the mean, so counts may be of any size.
    """
    total = wanted + others
    mean = n * wanted / max(total, 1)
    reach = 12 + 12 * math.sqrt(mean * (others / max(total, 1)) * (total - n) / max(total - 1, 1))
    least = max(0, n - others, int(mean - reach))
    most = min(wanted, n, int(mean + reach) + 1)
    k = np.arange(least, most, dtype=np.float64)
    steps = np.log(wanted - k) + np.log(n - k) - np.log(k + 1) - np.log(others - n + k + 1)
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    until = np.cumsum(np.exp(chances - chances.max()))
    return min(most, least + int(np.searchsorted(until, rng.random() * until[-1], side="right")))


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard; rows are shards, columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    others = int(quotas.sum())
    n = others * left // shards
    drawn = np.zeros_like(quotas)
    for i, quota in enumerate(quotas.tolist()):
        others -= quota
        drawn[i] = draw_without_return(quota, others, n, rng)
        n -= int(drawn[i])
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _block_plan(size: int, target: float, block: int, rng: np.random.Generator) -> dict:
    """How many blocks of a source's stream to take so that their words add up to the target.

    Block b of n stands at place (step * b + shift) mod n of the permuted order.
    Whole passes over the stream come first; the last pass ends within a block,
    which is cut to ``last_words``.
    """
    n = max(1, math.ceil(size / block))
    # Places are computed in 64 bits, so step * b must stay below 2 ** 63.
    step = next(int(a) for a in rng.integers(1, max(min(n, 2 ** 62 // n), 2), 10_000) if math.gcd(int(a), n) == 1)
    shift = int(rng.integers(0, n))
    tail = size - (n - 1) * block
    tail_place = (step * (n - 1) + shift) % n
    words = round(target)
    passes, rest = divmod(words, size) if size else (0, 0)

    def first(q: int) -> int:
        return q * block - (block - tail) * (tail_place < q)

    q = max(0, rest // block)
    while first(q) < rest:
        q += 1
    return {"n": n, "step": step, "shift": shift, "taken": passes * n + q,
            "last_words": rest - first(q - 1) if q else 0}


def mix_plan(docs: DataFrame, budget: float = BUDGET, weights: tuple[float, ...] = WEIGHTS,
             block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Which words of each document the mix takes, and where they go.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words). The sources in code
    point order, null last, get ``weights`` in turn; together they get
    ``budget`` times all words, none more than twice its own. Returns doc_id,
    size, source_size, target and ``pieces``: an array of (shard, place, pass,
    start, length), where start and length count words of the document and
    ``place`` orders the pieces of a shard at random. Repeated rows are separate
    documents; documents without words have no pieces. The plan depends on the
    rows and ``seed`` only. One row per source reaches the driver.
    """
    spark = docs.sparkSession
    rows = stored(docs.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                              F.coalesce(F.concat(F.lit("s"), "source"), F.lit("-")).alias("key")))
    found = sorted(((r["key"] == "-", r["key"], r["size"]) for r in
                    rows.groupBy("key").agg(F.sum("size").alias("size")).collect()))
    sizes = [size for _, _, size in found]
    rng = np.random.default_rng(seed)
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], budget * sum(sizes))
    plans = [_block_plan(size, target, block_words, rng) for size, target in zip(sizes, targets)]
    quotas = np.array([p["taken"] for p in plans], np.int64)
    until = split_quotas(quotas, shards, rng).cumsum(axis=0) if len(plans) else np.zeros((shards, 0), np.int64)
    sources = spark.createDataFrame(
        [(key, size, target, p["n"], p["step"], p["shift"], p["taken"], p["last_words"], until[:, i].tolist())
         for i, ((_, key, size), target, p) in enumerate(zip(found, targets, plans))],
        "key string, source_size long, target double, n long, step long, shift long, taken long, "
        "last_words long, until array<long>")

    placed = running_total(rows, "key", "size", ["doc_id", "size"], "at").join(broadcast_if_small(sources, MAX_SENT_SOURCES), "key")
    blocks = F.when(F.col("size") > 0, F.sequence(F.expr("at div " + str(block_words)),
                                                  F.expr(f"(at + size - 1) div {block_words}")))
    passes = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("n")).cast("int"))

    def piece(b, p):
        place = p * F.col("n") + F.pmod(F.col("step") * b + F.col("shift"), F.col("n"))
        start = F.greatest(b * block_words, F.col("at"))
        whole = F.least((b + 1) * block_words, F.col("at") + F.col("size"))
        stop = F.when(place == F.col("taken") - 1,
                      F.least(whole, b * block_words + F.when(F.col("last_words") > 0, F.col("last_words"))
                              .otherwise(block_words))).otherwise(whole)
        length = F.when(place < F.col("taken"), F.greatest(stop - start, F.lit(0))).otherwise(0)
        return F.struct(F.size(F.filter("until", lambda u: u <= place)).alias("shard"),
                        F.xxhash64(F.lit(seed), "key", place, start).alias("place"), p.alias("pass"),
                        (start - F.col("at")).alias("start"), length.alias("length"))

    pieces = F.flatten(F.transform(passes, lambda p: F.transform(blocks, lambda b: piece(b, p))))
    return placed.select("doc_id", "size", "source_size", "target",
                         F.coalesce(F.filter(pieces, lambda x: x["length"] > 0), F.array()).alias("pieces"))


def shard_blocks(plan: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The plan's pieces, one partition per shard, in each shard's shuffled order."""
    return (plan.select("doc_id", F.inline("pieces")).repartition(shards, "shard")
            .sortWithinPartitions("shard", "place"))


def mix_texts(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix holds them: one row per document and pass, with the words taken.

    A document taken twice stands in two rows. Text keeps its white space;
    ``n_chars``, if present, follows the text. Documents of which nothing is
    taken go. ``doc_id`` must tell documents apart.
    """
    words = F.col("text")
    plan = mix_plan(docs.select("doc_id", "source", word_count(words).alias("size")), **options)
    taken = (plan.select("doc_id", "size", F.explode("pieces").alias("p"))
             .groupBy("doc_id", "size", F.col("p.pass").alias("pass"))
             .agg(F.sort_array(F.collect_list(F.struct("p.start", "p.length"))).alias("_cuts"),
                  F.sum("p.length").alias("_taken"))
             .select("doc_id", "_cuts", (F.col("_taken") == F.col("size")).alias("_whole")))
    pattern = r"[\x20\x09-\x0D]*" + WORD
    cut = F.array_join(F.flatten(F.transform("_cuts", lambda c: F.slice(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), (c["start"] + 1).cast("int"),
        c["length"].cast("int")))), "")
    out = docs.join(taken, "doc_id").withColumn("text", F.when(F.col("_whole"), words).otherwise(cut))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix takes of every document, and the pieces that its shards hold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    plan = mix_plan(docs)
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["length"])
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "pieces")
