"""Chat formatting by rotating the perspective over all participants.

Each participant in turn plays the assistant: their turns are rendered as the
assistant's and are what a model learns, the other participants appear as named
users. A mask lists the learnt character ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.session import stored
from zonelake.sources.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"
#: Most rows of a conversation that are stored together.
PIECE_ROWS = 1024


def escape(text: Column) -> Column:
    """Text in which no control mark can be read: a bar is added after each ``<|``. Null becomes empty."""
    return F.coalesce(F.replace(text, F.lit("<|"), F.lit("<||")), F.lit(""))


def _in_pieces(rows: DataFrame, piece_rows: int) -> DataFrame:
    """Add ``piece``: the rows of each conversation in order, ``piece_rows`` to a piece.

    Only conversations with more rows are sorted. They are dealt by ranges, and the rows
    in earlier ranges give each range its first number, so no task gathers a conversation.
    """
    large = stored(rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > piece_rows)
                   .select(F.col("conv_id").alias("_conv_id")))
    if large.isEmpty():
        return rows.withColumn("piece", F.lit(0).cast("long"))
    is_large = rows["conv_id"].eqNullSafe(large["_conv_id"])
    order = ["turn", "role", "text"]
    # Equal rows can stand in any order; the random number lets them spread over ranges.
    dealt = stored(rows.join(large, is_large, "left_semi").withColumn("tie", F.rand(7))
                   .repartitionByRange("conv_id", *order, "tie").withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("conv_id", "range").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("conv_id").alias("_conv_id"), F.col("range").alias("_range"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("conv_id", "range").orderBy(*order, "tie")
    numbered = (dealt.withColumn("number", F.row_number().over(inside) - 1)
                .join(starts, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("range") == F.col("_range")))
                .withColumn("piece", F.floor((F.col("start") + F.col("number")) / piece_rows)))
    return (rows.join(large, is_large, "left_anti").withColumn("piece", F.lit(0).cast("long"))
            .unionByName(numbered.select(*rows.columns, "piece")))


def rotate_perspectives(turns: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Render every conversation once for each participant.

    ``turns`` has conv_id, turn, role and text; every role but ``system`` is a
    participant, a null role is named ``unknown``. Returns conv_id, speaker, piece,
    rendered and ``mask``, an array of (start, stop) character ranges of
    the speaker's words and their closing mark. Turns stand in order of their
    number (null first), then role and text; repeated rows are all rendered.
    A conversation of more than ``piece_rows`` rows is stored in several pieces: joined by
    number they are its whole text, and each mask counts from the start of its own piece.
    A conversation with system turns only has no participant and no row.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), escape(F.col("text")).alias("text"))
    speakers = (rows.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker"))
                .distinct())
    parts = (_in_pieces(rows, piece_rows).groupBy("conv_id", "piece")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    both = parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["_conv"]))

    def head(t: Column) -> Column:
        name = (F.when(t["role"] == F.col("speaker"), "assistant").when(t["role"] == SYSTEM, SYSTEM)
                .otherwise(F.concat(F.lit("user name="), escape(t["role"]))))
        return F.concat(F.lit(OPEN), name, F.lit("\n"))

    pieces = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"), (t["role"] == F.col("speaker")).alias("own")))
    lengths = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("mask")),
        lambda total, p: F.struct(
            (total["at"] + F.char_length(p["head"]) + F.char_length(p["body"])).alias("at"),
            F.when(p["own"], F.concat(total["mask"], F.array(F.struct(
                (total["at"] + F.char_length(p["head"])).alias("start"),
                (total["at"] + F.char_length(p["head"]) + F.char_length(p["body"]) - 1).alias("stop")))))
            .otherwise(total["mask"]).alias("mask")),
        lambda total: total["mask"])
    return both.withColumn("pieces", pieces).select(
        "conv_id", "speaker", "piece",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"), lengths.alias("mask"))


def run_rotate_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training text from each participant's side."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text"))
