"""Packing token sequences by hierarchical residual best fit.

Each partition packs its pieces by best-fit decreasing and emits the sequences
that are nearly full. Underfull ones enter the next round as single items: a tree
of ever fewer groups merges them by best fit again, until one group is left or a
round no longer saves sequences.
"""

from __future__ import annotations

import base64
import json
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.session import stored
from zonelake.sources.tables import read_table

CAPACITY = 2048
#: Share of the capacity from which a sequence is emitted at once.
NEARLY_FULL = 0.995
#: Most items that one task packs together, and how many groups merge into one.
GROUP_ITEMS, FAN_IN = 50_000, 8
END_OF_TEXT = 0

#: Ranks of the byte-level vocabulary, the file that lists its marks, and its pattern for splitting text.
RANKS, MARKS = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Numbers that a packed piece takes in a sequence's list of members.
FIELDS = 7


@lru_cache(maxsize=1)
def load_encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, MARKS), encoding="utf-8") as file:
        marks = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=marks)


def token_pieces(docs: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of each document of ``docs`` (doc_id, text).

    A document is its tokens and an end mark. A mark of the vocabulary inside the
    text is one token. Only documents over ``capacity`` are cut, into full pieces after
    a first one that takes what is left over. Null text counts as empty and still has
    its end mark.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(folder)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array(encoding.encode(text.as_py() or "", allowed_special="all") + [END_OF_TEXT], "<u4")
                start, stop = 0, len(ids) % capacity or capacity
                while start < len(ids):
                    rows.append((doc_id, len(rows), start, stop - start, zlib.crc32(ids[start:stop].tobytes()), start == 0))
                    start, stop = stop, stop + capacity
            if not rows:
                continue
            doc_id, place, start, length, crc, first = zip(*rows)
            begins = np.maximum.accumulate(np.where(first, place, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(np.array(place) - begins, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Items of each bin. Largest first, each item enters the fullest bin that holds it.

    Open bins are stacked by remaining room; a bit per room size marks the
    stacks that hold some, so the tightest fit is the lowest bit from the item's size on.
    """
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    marks = 0
    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = marks >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = stacks[room].pop()
            if not stacks[room]:
                marks ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        stacks[room - size].append(chosen)
        marks |= 1 << (room - size)
    return bins


def _merge(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    members = [m.reshape(-1, FIELDS) for m in items["members"]]
    sizes = items["total"].to_numpy()
    out = []
    for chosen in best_fit(sizes, capacity):
        at, parts = 0, []
        for i in chosen:
            part = members[i].copy()
            part[:, -1] += at
            parts.append(part)
            at += int(sizes[i])
        out.append((np.concatenate(parts).ravel(), at))
    return pd.DataFrame(out, columns=["members", "total"])


def _pack_groups(items: DataFrame, capacity: int) -> DataFrame:
    """Pack each partition's items, at most ``GROUP_ITEMS`` at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for pdf in batches:
            held.append(pdf)
            if sum(map(len, held)) >= GROUP_ITEMS:
                yield _merge(pd.concat(held, ignore_index=True), capacity)
                held = []
        if sum(map(len, held)):
            yield _merge(pd.concat(held, ignore_index=True), capacity)

    return items.mapInPandas(run, "members array<long>, total long")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence each is in and its offset there.

    Every piece is placed once, repeated rows too; offsets leave no gaps. Full
    pieces are sequences of their own. ``pieces`` is read several times: pass stored rows.
    """
    items = pieces.select(F.array(
        F.col("doc_id").isNull().cast("long"), F.coalesce("doc_id", F.lit(0)), F.col("piece").cast("long"), "start",
        "length", "ids_crc32", F.lit(0).cast("long")).alias("members"), F.col("length").alias("total"))
    full = F.col("total") >= math.floor(capacity * NEARLY_FULL)
    done = [items.where(full)]
    rest = items.where(~full)
    count = rest.count()
    groups = max(rest.rdd.getNumPartitions(), math.ceil(count / GROUP_ITEMS))
    while count:
        packed = stored(_pack_groups(rest.repartition(groups), capacity))
        left = packed.where(~full).count()
        if groups == 1 or left > 0.99 * count:
            done.append(packed)
            break
        done.append(packed.where(full))
        rest, count = packed.where(~full), left
        groups = max(1, math.ceil(groups / FAN_IN), math.ceil(count / GROUP_ITEMS))
    sequences = done[0]
    for part in done[1:]:
        sequences = sequences.union(part)
    member = F.transform(F.sequence(F.lit(0), F.size("members") - 1, F.lit(FIELDS)), lambda i: F.struct(
        F.when(F.get("members", i) == 0, F.get("members", i + 1)).alias("doc_id"),
        F.get("members", i + 2).cast("int").alias("piece"), F.get("members", i + 3).alias("start"),
        F.get("members", i + 4).alias("length"), F.get("members", i + 5).alias("ids_crc32"),
        F.get("members", i + 6).alias("offset")))
    return (sequences.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.inline(member))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def pack_documents(docs: DataFrame, folder: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack all pieces into sequences of ``capacity`` tokens.

    ``folder`` holds the vocabulary; it defaults to TOKENIZER_DIR.
    """
    return pack_pieces(stored(token_pieces(docs, folder or os.environ["TOKENIZER_DIR"], capacity)), capacity)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
