"""Drawing documents so that they resemble a target corpus, by importance resampling.

Words, or runs of successive words, are hashed into buckets. A bucket that is more
common in the target than in the documents has a positive gain, and a document weighs
the mean gain of its features. Gumbel noise on top of the weights makes taking the
highest scores a random draw by weight, without replacement.

Texts stay UTF-8 bytes throughout. One 256-byte table lower-cases letters and blanks
separators, ``bytes.split`` gives the words, and a word's checksum seeds that of the
longer run which the next word extends. Each batch of texts is counted by itself, and
Spark adds up the counts of its buckets.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.llm.words import slices
from zonelake.operators.enrich import broadcast_if_small
from zonelake.session import stored
from zonelake.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
#: Word checksums that a task remembers before it starts over.
REMEMBERED = 1 << 20

#: Digits, letters and all bytes beyond ASCII make up words; the rest separates them.
TRANSLATION = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Checksums(dict):
    """The CRC-32 of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = zlib.crc32(word)
        return value


def features(text: bytes | None, longest: int, checksums: Checksums) -> tuple[int, list[int]]:
    """A text's number of words, and the CRC-32 of each run of 1 to ``longest`` words joined by a space."""
    words = text.translate(TRANSLATION).split() if text else []
    seeds = list(map(checksums.__getitem__, words))
    found = seeds
    for k in range(1, longest):
        seeds = [zlib.crc32(word, zlib.crc32(b" ", seed)) for seed, word in zip(seeds, words[k:])]
        found = found + seeds
    return len(words), found


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts of ``docs`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, checksums = np.zeros(buckets, np.int64), Checksums()
        for batch in batches:
            for _, part in slices(batch.column(0)):
                found = Counter()
                for text in part.cast(pa.large_binary()).to_pylist():
                    found.update(features(text, longest, checksums)[1])
                if found:
                    np.add.at(total, np.fromiter(found, np.int64) % buckets, np.fromiter(found.values(), np.int64))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and source, floored."""
    s_all, t_all, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel number that depends on the id alone, floored."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """Per document: its words, features, weight (the floored mean gain; 0 without features) and score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums = Checksums()
        for batch in batches:
            for row, part in slices(batch.column(1)):
                found = [features(text, longest, checksums) for text in part.cast(pa.large_binary()).to_pylist()]
                ids = batch.column(0).slice(row, len(part))
                sizes = [len(numbers) for _, numbers in found]
                weights = [int(gains[np.array(numbers, np.int64) % len(gains)].sum()) // len(numbers) if numbers else 0
                           for _, numbers in found]
                scores = [w + noise(i, seed) for w, i in zip(weights, ids.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, pa.int64()) for c in ([n for n, _ in found], sizes, weights, scores))],
                    ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """All documents with ``rank`` 1, 2, 3 ... for those drawn to resemble the texts of ``target``.

    Drawn are ``percent`` of the documents with at least ``least_words`` words, rounded
    down, by highest score; ties go to the smaller ``doc_id``. The others have a null
    rank. Null and empty texts have no words. Only ``doc_id`` and ``text`` are read,
    and repeated rows count and rank each for itself.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = stored(score_documents(docs, gains, longest, seed))
    able = scored.where(F.col("n_words") >= least_words)
    # Scores are whole numbers in a narrow range, so ranks start from a count per score.
    per_score = able.groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(per_score.select(F.col("score").alias("_score"), F.coalesce(F.sum("_n").over(higher), F.lit(0))
                                     .alias("_before"), "_n"))
    drawn = (starts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0] * percent) // 100
    reached = broadcast_if_small(starts.where(F.col("_before") < drawn).drop("_n"))
    ranked = scored.join(reached, (F.col("score") == F.col("_score")) & (F.col("n_words") >= least_words), "left")
    in_score = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    columns = ["doc_id", "n_features", "weight", "score"]
    candidates = ranked.where(F.col("_before").isNotNull()).withColumn("_rank", F.col("_before") + in_score)
    return (candidates.select(*columns, F.when(F.col("_rank") <= drawn, F.col("_rank")).cast("long").alias("rank"))
            .unionByName(ranked.where(F.col("_before").isNull()).select(*columns, F.lit(None).cast("long").alias("rank"))))


def run_resample_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
