"""URL filter: exact rule lookup through a cascade of Bloom filters.

The rules' keys are encoded in a first Bloom filter. Keys of the corpus that are
not listed but pass it are its false positives; a second filter encodes those,
a third the listed keys that pass the second, and so on until a level has no
false positives left. Every key of the corpus then gets an exact answer from
bits alone: the first level that rejects it tells on which side it stands. Urls
need no join with the list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.words import mix
from zonelake.session import stored
from zonelake.sources.tables import read_table

#: Most bytes of filters that may be sent to every executor.
MAX_FILTER_BYTES = 256 << 20

#: Host and path prefix of each rule, and its verdict.
HOST_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule text that could fit the url, longest first: each suffix of the
    host at a dot, followed by each path prefix of a length that some rule has."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.char_length(path) >= n, F.substring(path, 1, n))
                                  for n in path_lengths]), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    ordered = F.sort_array(F.transform(keys, lambda k: F.struct((-F.char_length(k)).alias("n"), k.alias("key"))))
    return F.transform(ordered, lambda x: x["key"])


def key_hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def _places(a: np.ndarray, b: np.ndarray, n_bits: int, n_hashes: int, level: int) -> list[np.ndarray]:
    """Bits of each key. Levels hash differently, so keys that collide in one part in a later one."""
    a, b = mix(a.view(np.uint64) + np.uint64(level)), b.view(np.uint64) | np.uint64(1)
    return [(a + np.uint64(i) * b) % np.uint64(n_bits) for i in range(n_hashes)]


def _hits(bits: np.ndarray, n_bits: int, n_hashes: int, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    ok = np.ones(len(a), bool)
    for at in _places(a, b, n_bits, n_hashes, level):
        ok &= (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return ok


@dataclass
class Cascade:
    """Bloom filters of alternating sides; ``levels`` holds (bits, size in bits, hashes, level)."""

    levels: list[tuple[np.ndarray, int, int, int]]

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each key is listed, for keys of the universe the cascade was built over."""
        listed = np.zeros(len(a), bool)
        open_ = np.arange(len(a))
        for number, level in enumerate(self.levels):
            passed = _hits(*level, a[open_], b[open_])
            listed[open_[~passed]] = number % 2 == 1
            open_ = open_[passed]
        listed[open_] = len(self.levels) % 2 == 1
        return listed


def _encode(keys: DataFrame, rate: float, level: int) -> tuple[np.ndarray, int, int, int]:
    """One Bloom filter over ``keys`` (columns a, b), its bits set on executors and merged by byte."""
    n = keys.count()
    n_hashes = max(1, round(-math.log2(rate)))
    n_bits = max(64, math.ceil(n * n_hashes / math.log(2)))
    if n_bits // 8 > MAX_FILTER_BYTES:
        raise ValueError(f"the filter needs {n_bits // 8} bytes; raise MAX_FILTER_BYTES or split the list")

    def set_bits(batches):
        for pdf in batches:
            at = np.unique(np.concatenate(_places(pdf["a"].to_numpy(), pdf["b"].to_numpy(), n_bits, n_hashes, level)))
            yield pd.DataFrame({"byte": (at >> np.uint64(3)).astype(np.int64),
                                "bits": np.left_shift(1, (at & np.uint64(7)).astype(np.int32)).astype(np.int32)})

    merged = (keys.select("a", "b").mapInPandas(set_bits, "byte long, bits int")
              .groupBy("byte").agg(F.bit_or("bits").alias("bits")).toPandas())
    bits = np.zeros(n_bits // 8 + 1, np.uint8)
    bits[merged["byte"].to_numpy(np.int64)] = merged["bits"].to_numpy(np.uint8)
    return bits, n_bits, n_hashes, level


def _passing(keys: DataFrame, level: tuple[np.ndarray, int, int, int]) -> DataFrame:
    """Keys that a filter lets through."""
    held = keys.sparkSession.sparkContext.broadcast(level)

    @F.pandas_udf("boolean")
    def passes(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_hits(*held.value, a.to_numpy(), b.to_numpy()))

    return keys.where(passes("a", "b"))


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade for the texts of ``listed.key`` over every text of ``universe.key``.

    The first level's error rate falls with the universe, so that its false
    positives number about as many as the listed keys whatever the corpus'
    size. The universe is read once; later levels only see what passed. Null
    keys are ignored; an empty list gives a cascade that contains nothing.
    """
    def hashed(df: DataFrame) -> DataFrame:
        a, b = key_hashes(F.col("key"))
        return df.where(F.col("key").isNotNull()).select(a.alias("a"), b.alias("b"))

    inside = hashed(listed).distinct().persist()
    n = inside.count()
    if n == 0:
        return Cascade([])
    total = universe.count()
    levels = [_encode(inside, min(0.5, n / max(total, 1) / math.sqrt(2)), 0)]
    outside = stored(_passing(hashed(universe), levels[0]).distinct().join(inside, ["a", "b"], "left_anti"))
    sides = [outside, inside]
    while not sides[0].isEmpty():
        levels.append(_encode(sides[0], 0.5, len(levels)))
        sides = [stored(_passing(sides[1], levels[-1])), sides[0]]
    return Cascade(levels)


def filter_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` (with a column ``url``) plus host, path, rule and verdict.

    ``rules`` has ``rule`` (host and path prefix, as ``example.com/en/``) and
    ``verdict`` (allow or block). A rule fits its host and all subdomains if the
    path starts with its path; of all that fit the longest decides, and
    ``default`` where none does. Null urls and urls without ``://`` have an
    empty host and path, which no rule fits. An equal url gets an equal answer;
    existing columns of the four names are replaced.
    """
    rules = rules.where(F.col("rule").isNotNull()).select("rule", "verdict")
    lengths = [r[0] for r in rules.select(F.char_length(F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1)))
               .distinct().collect()]
    judged = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    if not lengths:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keyed = judged.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select(F.explode("_keys").alias("key"))
    sides = {v: build_cascade(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")), universe)
             for v in ("allow", "block")}
    held = urls.sparkSession.sparkContext.broadcast(sides)

    @F.pandas_udf("array<int>")
    def first_listed(a: pd.Series, b: pd.Series) -> pd.Series:
        """Place of the first listed key (from 1, or 0), and 1 if it blocks."""
        n = a.map(len).to_numpy()
        flat_a, flat_b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (a, b))
        block = held.value["block"].contains(flat_a, flat_b)
        found = block | held.value["allow"].contains(flat_a, flat_b)
        out, at = [], 0
        for k in n:
            hit = np.flatnonzero(found[at:at + k])
            out.append([int(hit[0]) + 1, int(block[at + hit[0]])] if len(hit) else [0, 0])
            at += k
        return pd.Series(out)

    both = [F.transform("_keys", lambda k: key_hashes(k)[0]), F.transform("_keys", lambda k: key_hashes(k)[1])]
    hit = keyed.withColumn("_hit", first_listed(*both))
    return (hit.withColumn("rule", F.when(F.col("_hit")[0] > 0, F.get("_keys", F.col("_hit")[0] - 1)))
            .withColumn("verdict", F.when(F.col("_hit")[0] == 0, default)
                        .when(F.col("_hit")[1] == 1, "block").otherwise("allow"))
            .drop("_keys", "_hit"))


def run_filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's url by the host rules."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(HOST_RULES, "rule string, verdict string")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
