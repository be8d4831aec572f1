"""Toxicity by a weighted finite-state grammar over clauses.

Small machines for insults, threats, targets, negation and reported speech read
a clause word by word. Their composition is one transition table, whose final
state says what the clause is: an insult at somebody, a negated one, a quoted
threat. Each kind of clause has a weight learnt from labelled documents, and a
document's score adds up the weights of its clauses. Insults are stems and words
whose occurrences lie in toxic documents far more often than chance allows, so
languages without a word list are covered by the labels.
"""

from __future__ import annotations

import math
import re
import zlib
from ast import literal_eval
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.words import word_count
from zonelake.sources.tables import read_table

#: Labelled ids that the grammar learns from at most, in order of a hash.
LEARN_ROWS = 20_000
#: Lengths of stems; a word's end is marked by a line feed.
STEMS = (4, 5, 6, 7)
END = "\n"
#: Least log-likelihood ratio against chance, and least share of uses in toxic documents, of a learnt term.
LEAST_EVIDENCE, LEAST_SHARE = 24.0, 0.7
#: From this share of uses in toxic documents a term is an insult; below it, it only may be one.
SURE_SHARE = 0.995
MAX_TERMS = 20_000
#: Words before a term fall into this many classes; a term counts once for each.
CONTEXTS = 1024

WORDS = {
    "insult": "idiot idiots moron morons imbecile scumbag loser losers stupid dummkopf arschloch "
              "abruti connard imbécile imbécil estúpido gilipollas",
    "threat": "kill murder strangle stab umbringen abstechen erwürgen tuer égorger poignarder matar matarte apuñalar",
    "target": "you your yourself u he she they him her them du dich dir ihr euch sie er tu te toi vous il elle ils "
              "tú ti usted ustedes él ella ellos",
    "negation": "not no never neither nor isn't aren't don't kein keine keinen nicht nie pas jamais ni nunca jamás",
    "report": "said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
CLASSES = (*WORDS, "doubtful")
_TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
BREAKS = ".!?;:\n"
_BREAK = re.compile(f"[{BREAKS}]")

#: Machines as {(state, word class): next state}; a class without an entry keeps the state.
MACHINES = [
    {(0, "doubtful"): 1, (0, "insult"): 2, (1, "insult"): 2},
    {(0, "threat"): 1},
    {(0, "target"): 1},
    {(0, "negation"): 1, (1, "insult"): 2, (1, "threat"): 2},
    {(0, "report"): 1},
]
#: Log odds that a first clause of each final state adds before any label is seen, by machine.
PRIOR = [{1: 2.0, 2: 6.0}, {1: 6.0}, {1: 0.5}, {2: -2.0}, {1: -1.0}]


def compose(machines: list[dict]) -> dict[tuple, dict[str, tuple]]:
    """The machines run side by side: {joint state: {word class: next joint state}}."""
    table: dict[tuple, dict[str, tuple]] = {}
    todo = [(0,) * len(machines)]
    while todo:
        state = todo.pop()
        if state not in table:
            table[state] = {c: tuple(m.get((s, c), s) for m, s in zip(machines, state)) for c in CLASSES}
            todo += table[state].values()
    return table


GRAMMAR = compose(MACHINES)


def prior_weight(kind: tuple) -> float:
    return sum(weights.get(state, 0.0) for weights, state in zip(PRIOR, kind))


@dataclass
class Grammar:
    """Learnt terms with their word class, and the log odds that each kind of clause adds to ``base``."""

    terms: dict[str, str]
    base: float = -4.0
    weights: dict[tuple, float] = field(default_factory=lambda: {kind: prior_weight(kind) for kind in GRAMMAR})

    @cached_property
    def classes(self) -> dict[str, str]:
        return {word: name for name, words in WORDS.items() for word in words.split()}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds insults and threats in a text; a stem wins over the word that equals it."""
        listed = {w + END: name for name in ("insult", "threat") for w in WORDS[name].split()}
        found = ahocorasick.Automaton()
        for term, name in sorted({**self.terms, **listed}.items(), key=lambda x: not x[0].endswith(END)):
            text = term.removesuffix(END)
            found.add_word(text, (len(text), term.endswith(END), name))
        found.make_automaton()
        return found

    def clauses(self, text: str) -> Counter:
        """How many clauses of each kind hold an insult or a threat."""
        text = text.lower()
        hits: dict[int, dict[int, str]] = {}
        for last, (length, whole, name) in self.automaton.iter(text):
            start, stop = last + 1 - length, last + 1
            if (start and text[start - 1].isalnum()) or (whole and text[stop:stop + 1].isalnum()):
                continue
            # Marks are looked for within reach first: a clause is far shorter than a text.
            near = max(0, start - 400)
            begin = max(text.rfind(mark, near, start) for mark in BREAKS) + 1
            if not begin and near:
                begin = max(text.rfind(mark, 0, near) for mark in BREAKS) + 1
            starts = hits.setdefault(begin, {})
            if starts.get(start) != "insult":
                starts[start] = name
        kinds: Counter = Counter()
        for begin, starts in hits.items():
            end = _BREAK.search(text, begin)
            state = (0,) * len(MACHINES)
            for word in _TOKEN.finditer(text, begin, end.start() if end else len(text)):
                name = starts.get(word.start()) or self.classes.get(word[0])
                if name:
                    state = GRAMMAR[state][name]
            kinds[state] += 1
        return kinds

    def score(self, text: str | None) -> float:
        odds = self.base + sum(self.weights[kind] * amount(n) for kind, n in self.clauses(text or "").items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def amount(n: int) -> float:
    """What n clauses of a kind count for: each further one adds less."""
    return math.log2(1 + n)


def fit_weights(examples: dict[tuple[int, tuple], int]) -> tuple[float, dict[tuple, float]]:
    """Logistic regression on clause amounts by Newton steps, drawn towards the prior weights.

    ``examples`` counts documents by (label, ((kind, clauses), ...)).
    """
    kinds = sorted({kind for _, found in examples for kind, _ in found})
    x = np.zeros((len(examples), len(kinds) + 1))
    x[:, -1] = 1
    for row, (_, found) in zip(x, examples):
        for kind, n in found:
            row[kinds.index(kind)] = amount(n)
    y, n = np.array([label for label, _ in examples], float), np.array(list(examples.values()), float)
    prior = np.array([*map(prior_weight, kinds), -4.0])
    pull = np.full(len(prior), 0.1)
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (p - y)) + pull * (w - prior)
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag(pull)
        w = w - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return min(float(w[-1]), -0.5), dict(zip(kinds, w[:-1].tolist()))


def _terms(texts: pd.Series, wanted: set[str] | None) -> pd.DataFrame:
    """Each term of the texts, whole words and stems, with the classes of the words before it."""
    out: dict[str, set[int]] = {}
    for text in texts:
        words = _TOKEN.findall((text or "").lower())
        for before, word in zip(["", *words], words):
            context = zlib.crc32(before.encode()) % CONTEXTS
            for term in (word + END, *(word[:n] for n in STEMS if len(word) >= n)):
                if wanted is None or term in wanted:
                    out.setdefault(term, set()).add(context)
    return pd.DataFrame({"term": list(out), "contexts": [np.fromiter(c, np.int16, len(c)) for c in out.values()]})


def _count_terms(sample: DataFrame, wanted: set[str] | None, least: int) -> dict[str, int]:
    """Distinct contexts of each term. Copies of a document share theirs and count once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), 500):
                part = pdf.iloc[at:at + 500]
                yield _terms(part["text"], wanted)

    # Contexts travel packed, one row a term; after that both groupings find their rows in place.
    counts = (sample.select("text").mapInPandas(run, "term string, contexts array<smallint>").repartition("term")
              .select("term", F.explode("contexts").alias("context")).distinct()
              .groupBy("term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    return {r["term"]: r["n"] for r in counts.toLocalIterator()}


def learn_grammar(docs: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> Grammar:
    """Learn terms and clause weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``rows`` labelled ids are used, those with the smallest hashes. Null
    labels are left out, and an id with both labels counts as toxic. Without
    labelled rows the word lists and prior weights stand alone.
    """
    chosen = (labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # Ids and labels are bounded by ``rows``, so they go to the texts and no text is shuffled.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.sum(word_count("text")).alias("n")).collect()}
    grammar = Grammar({})
    if totals.get(1):
        share = totals[1] / sum(totals.values())
        seen = _count_terms(sample.where("toxic = 1"), None, 4)
        clean = _count_terms(sample.where("toxic = 0"), set(seen), 1)
        evidence, names = {}, {}
        for term, n in seen.items():
            other = clean.get(term, 0)
            if n / (n + other) >= max(LEAST_SHARE, share):
                both = n + other
                names[term] = "insult" if n / both >= SURE_SHARE else "doubtful"
                evidence[term] = 2 * (n * math.log(n / both / share)
                                      + (other * math.log(other / both / (1 - share)) if other else 0.0))
        strong = sorted((t for t, g in evidence.items() if g >= LEAST_EVIDENCE), key=lambda t: (-evidence[t], t))
        grammar = Grammar({term: names[term] for term in strong[:MAX_TERMS]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"toxic": pdf["toxic"], "found": [
                repr(tuple(sorted(grammar.clauses(text or "").items()))) for text in pdf["text"]]})

    counted = sample.mapInPandas(run, "toxic int, found string").groupBy("toxic", "found").count().collect()
    sample.unpersist()
    if counted:
        base, weights = fit_weights({(r["toxic"], literal_eval(r["found"])): r["count"] for r in counted})
        grammar = Grammar(grammar.terms, base, {**grammar.weights, **weights})
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, of its whole ``text``; null counts as empty."""
    held = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((held.value.score(t) for t in texts), float, len(texts)))

    return docs.withColumn("score", score("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: every fifth by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def learn_from_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Grammar:
    """The grammar learnt from the labels of ``docs`` that are not held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return learn_grammar(docs, labels)


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score by a grammar learnt from the labels not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_from_labels(spark, docs, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
