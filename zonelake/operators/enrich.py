"""Dimension operators: the latest snapshot and the left enrichment join.

The municipality dimension is small (about a thousand codes per snapshot) but
the case fact is the large side, and one municipality can hold a large share of
all cases. Broadcasting the dimension avoids shuffling the fact at all, which
also sidesteps the hot key. The broadcast is only used after counting the
dimension's rows; above the bound the join falls back to a sort-merge join,
where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions.rules import code_text
from zonelake.schema import SNAPSHOT_PARTITION

# Rows of a dimension that may be broadcast to every executor (a few tens of MB).
BROADCAST_MAX_ROWS = 2_000_000
# Bytes that its texts may have together.
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


def latest_stamp(snaps: DataFrame, stamp_col: str = SNAPSHOT_PARTITION) -> str | None:
    """Greatest snapshot stamp, compared as text (yyyyMMdd_HHmmss sorts in time order)."""
    return snaps.agg(F.max(F.col(stamp_col).cast("string"))).first()[0]


def latest_snapshot(snaps: DataFrame, stamp_col: str = SNAPSHOT_PARTITION) -> DataFrame:
    """Only the rows of the newest snapshot.

    The stamp becomes a literal filter, so on a ``date_ingesta=`` folder layout
    Spark prunes every other snapshot folder before reading.
    """
    stamp = latest_stamp(snaps, stamp_col)
    if stamp is None:
        return snaps.where(F.lit(False))
    return snaps.where(F.col(stamp_col) == F.lit(stamp))


def latest_snapshot_sized(snaps: DataFrame, stamp_col: str = SNAPSHOT_PARTITION) -> tuple[DataFrame, int]:
    """The newest snapshot and its row count, found with one small aggregate
    over the per-stamp counts (the count serves the broadcast check)."""
    per_stamp = snaps.groupBy(F.col(stamp_col).cast("string").alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    row = per_stamp.agg(F.max("_s").alias("s"), F.max_by("_n", "_s").alias("n")).first()
    if row["s"] is None:
        return snaps.where(F.lit(False)), 0
    return snaps.where(F.col(stamp_col) == F.lit(row["s"])), int(row["n"])


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast only when its rows and the bytes of its texts are within bounds."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in dim.dtypes if kind == "string"]
    rows, size = dim.agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0)))).first()
    return F.broadcast(dim) if rows <= max_rows and (size or 0) <= max_bytes else dim


def municipality_attributes(snaps: DataFrame) -> DataFrame:
    """Join key (code as decimal text), name and population of the dimension."""
    return snaps.select(
        code_text("cod_municipio").alias("_codigo_dim"),
        F.col("nombre_municipio").alias("nombre_municipio_complementario"),
        F.col("poblacion_total"),
    )


def join_attributes(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    known_rows: int | None = None) -> DataFrame:
    """The dimension's join key and attributes, marked for broadcast when small.

    ``known_rows`` skips the count when the caller already knows the size.
    Prepare it once and reuse it with ``enrich_with`` when the same dimension
    enriches many batches.
    """
    attrs = municipality_attributes(dim)
    if known_rows is None:
        return broadcast_if_small(attrs, max_rows)
    return F.broadcast(attrs) if known_rows <= max_rows else attrs


def enrich_with(cases: DataFrame, attrs: DataFrame, case_key: str = "codigo_dane_municipio") -> DataFrame:
    """Left outer equi-join of cases with prepared dimension attributes."""
    return (cases.join(attrs, cases[case_key] == attrs["_codigo_dim"], "left")
            .drop("_codigo_dim"))


def left_enrich(cases: DataFrame, dim: DataFrame, case_key: str = "codigo_dane_municipio",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left outer equi-join on the code text.

    Unmatched or NULL codes keep one row with NULL attributes; a code held by
    several dimension rows yields one row per dimension row.
    """
    return enrich_with(cases, join_attributes(dim, max_rows), case_key)
