"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.session import stored

#: Links that a task joins into groups at a time.
LOCAL_LINKS = 1_000_000


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links (a, b) with the smallest node of its group, those smallest ones left out."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        low, high = np.minimum(label[x], label[y]), np.maximum(label[x], label[y])
        if (low == high).all():
            break
        np.minimum.at(label, high, low)
        while (label != label[label]).any():
            label = label[label]
    others = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[others], nodes[label[others]]


def _joined_locally(links: DataFrame) -> DataFrame:
    """``links`` with those that one task holds replaced by stars, which connect the same nodes."""
    def stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        kind = table.schema.field("a").type
        a, b = star_links(*(table[c].to_numpy() for c in ("a", "b")))
        return pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= LOCAL_LINKS:
                yield stars(held)
                held, rows = [], 0
        if held:
            yield stars(held)

    return links.mapInArrow(run, links.schema)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Tasks first join the links they hold. Each round then ties every node's larger
    neighbours, and after them its smaller ones, to the smallest node it knows, until
    every node hangs on one that hangs on none. Rounds grow with the logarithm of the
    nodes, and a round's rows never exceed the links. No link reaches the driver.
    """
    edges = stored(_joined_locally(links.where("a != b").select("a", "b")))
    while True:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("up").alias("n")).where("up > 0 AND n > 1").isEmpty():
            break
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(least, "u")
                 .select(F.col("v").alias("a"), F.least("u", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(_joined_locally(small.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                                       .union(small.select("a", "m")).distinct()))
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
