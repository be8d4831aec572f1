"""Quality rules: a threshold table compiled into Spark column expressions.

All measures come from built-in functions over the whole text, in one pass over
the rows and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.words import WORD
from zonelake.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = sorted(set(
    "the of and to in is that for it with as on be at by this was are from or an not have "
    "der die das und den von zu mit ist ein eine des dem nicht sich auf für im "
    "le la les de des et du un une en que qui dans pour par sur au est "
    "el los las y del se con no una por su para es al lo como".split()))


@dataclass(frozen=True)
class Rule:
    """Keep a text whose ``measure`` lies within [least, most]; texts under ``from_words`` words pass."""

    measure: str
    least: float
    most: float
    from_words: int = 0


RULES = [
    Rule("mean_word_length", 2.0, 12.0),
    Rule("symbols_per_word", 0.0, 0.1),
    Rule("stop_word_share", 0.01, 1.0, from_words=100),
    Rule("duplicate_line_share", 0.0, 0.5),
    Rule("stutter_share", 0.0, 0.2),
]


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules refer to. Null text counts as empty; ratios of nothing are 0."""
    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))

    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    words = docs.withColumns({"_words": F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), "_lines": lines})
    hashed = words.withColumns({
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_stops": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
    })
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), (F.col("n_words") - WINDOW + 1).cast("int")),
        lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))).otherwise(F.array().cast("array<long>"))
    pairs = F.zip_with(F.slice("_hashes", 2, F.greatest(F.size("_hashes") - 1, F.lit(0))), "_hashes",
                       lambda a, b: F.coalesce(a == b, F.lit(False)))
    stuttered = F.size(F.filter(pairs, lambda same: same))
    hashed = hashed.withColumns({"_windows": windows, "_stutter": stuttered})
    # Only texts with a repeated window need the positions: sorted by hash, equal windows are neighbours.
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.when(repeated, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    found = hashed.withColumn("_sorted", by_hash)
    twice = F.filter("_sorted", lambda x, k: F.coalesce(F.get("_sorted", k + 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get("_sorted", k - 1)["h"] == x["h"], F.lit(False)))
    found = found.withColumn("_at", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(
        "_at", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda total, i: F.struct((total["n"] + F.least(i - total["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda total: total["n"])
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).withColumns({
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stop_word_share": ratio("_stops", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "stutter_share": ratio("_stutter", "n_words"),
    }).drop("_words", "_lines", "_hashes", "_stops", "_windows", "_stutter", "_sorted", "_at")


def compile_rules(rules: list[Rule]) -> Column:
    """One expression that is true for texts within every rule's bounds."""
    verdict = F.lit(True)
    for rule in rules:
        within = F.col(rule.measure).between(rule.least, rule.most)
        verdict = verdict & ((F.col("n_words") < rule.from_words) | within)
    return verdict


def judge_quality(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    A text fails the base check if it has less than 20 words or if over 30
    percent of them lie in repeated runs of eight words; the rules decide on the
    rest. Null and empty texts fail. Existing columns with a measure's name are
    replaced.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measures(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(rules)))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text measures and whether the rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")
