"""Toxicity by a weighted finite-state grammar over clauses.

Two transducers are composed. The lexical one turns words into symbols: insults
with weights, threats, targets, negations and words of reported speech. Insults
are learned from labelled texts, as whole words and as stems, so inflected
forms count. The clause transducer reads the symbols of a clause and writes the
pattern that it matched, such as an insult aimed at someone or one that is only
reported. A text is scored by its strongest match of every pattern.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of the fixed classes, in English, German, French and Spanish.
THREATS = "kill hurt destroy beat stab shoot töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your yourself u du dich dir ihr euch tu toi vous te tú usted ustedes".split()
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says wrote called quoted sagte sagt schrieb dit dijo dice".split()

_TOKENS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]+")
PATTERNS = ["insult", "insult target", "insult negated", "insult reported", "threat", "threat target", "threat negated",
            "threat reported"]
STEMS = range(4, 9)       # letters of the stems that are tried
NEAR = 3                  # words over which a negation or a target reaches

# The clause transducer: (state, symbol) -> state. Written patterns are read off the state.
_CLAUSE = {("plain", "negation"): "negated", ("plain", "target"): "target", ("target", "negation"): "negated",
           ("negated", "target"): "negated"} | {(s, "report"): "reported" for s in ("plain", "target", "negated", "reported")}


def features(text: str) -> set[str]:
    """The words of a text, and its stems marked with ``*``."""
    words = {w for w in _TOKENS.findall(text.lower()) if w[0].isalpha()}
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


@dataclass
class Lexicon(dict):
    """The lexical transducer: word -> (symbol, weight), or None for the many
    words that say nothing here. Results are kept, up to a bound."""

    insults: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.fixed = {w: (s, 1.0) for s, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
                                                   ("report", REPORTS)) for w in words}

    def __missing__(self, word: str):
        if len(self) > 500_000:
            self.clear()
        if not word[0].isalpha():
            found = ("end", 0.0)
        else:
            weight = max([self.insults.get(word, 0.0), *(self.insults.get(word[:n] + "*", 0.0) for n in STEMS if len(word) > n)])
            found = ("insult", weight) if weight else self.fixed.get(word)
        self[word] = found
        return found


def match_patterns(text: str, lexicon: Lexicon) -> list[float]:
    """The largest weight with which each of ``PATTERNS`` matches a clause."""
    best = dict.fromkeys(PATTERNS, 0.0)
    symbols = [(i, *s) for i, s in enumerate(map(lexicon.__getitem__, _TOKENS.findall(text.lower()))) if s]
    state, since = "plain", -NEAR
    for k, (i, symbol, weight) in enumerate(symbols):
        if symbol == "end":
            state = "plain"
        elif symbol in ("insult", "threat"):
            held = state if state == "reported" or i - since <= NEAR else "plain"
            if held == "plain" and k + 1 < len(symbols) and symbols[k + 1][1] == "target" and symbols[k + 1][0] - i <= NEAR:
                held = "target"
            pattern = symbol if held == "plain" else f"{symbol} {held}"
            best[pattern] = max(best[pattern], weight)
        else:
            if state != "reported" and i - since > NEAR:
                state = "plain"
            state, since = _CLAUSE.get((state, symbol), state), i
    return list(best.values())


@dataclass
class ToxicityModel:
    insults: dict[str, float]
    weights: np.ndarray        # intercept, then one weight for each pattern

    def score(self, text: Column) -> Column:
        """The chance, from 0 to 1, that a text is toxic. Null counts as empty."""
        insults, weights = self.insults, self.weights

        @F.pandas_udf("double")
        def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon = Lexicon(insults)
            for batch in texts:
                x = np.array([match_patterns(t if isinstance(t, str) else "", lexicon) for t in batch]).reshape(-1, len(PATTERNS))
                yield pd.Series(1 / (1 + np.exp(-(weights[0] + x @ weights[1:]))))

        return run(text.cast("string"))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps, kept small by ``ridge``."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``most_rows`` labelled texts, chosen by a hash of the
    id. Labels without a text, null labels and texts without a label are left
    out. Without toxic examples every text scores low.

    A word or stem is an insult when chance would hardly put it into toxic texts
    so much more often than into others, given how many words were tried. Copies
    of a text count once.
    """
    marked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id"))
              .agg(F.max(F.col(label_col).cast("int")).alias("toxic")).orderBy(F.xxhash64("_id"), "_id").limit(most_rows))
    sample = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).join(
        F.broadcast(marked), F.col("id") == F.col("_id")).groupBy("text").agg(F.max("toxic").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_label = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                by_label[toxic > 0].update(features(text.as_py()))
                by_label[toxic > 0][""] += 1
        words = list(by_label[0].keys() | by_label[1].keys())
        for i in range(0, len(words), 50_000):
            some = words[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array([c[w] for w in some], pa.int64()) for c in by_label)],
                                             names=["word", "clean", "toxic"])

    counts = sample.mapInArrow(count, "word string, clean bigint, toxic bigint").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    often = counts.where("toxic >= 3 and toxic > clean").collect()      # bounded by the sample
    total = counts.where("word = ''").first()
    clean, toxic = (total["clean"], total["toxic"]) if total else (0, 0)
    share = (toxic + 0.5) / (clean + toxic + 1)
    insults, support = {}, {r["word"]: r["toxic"] for r in often}
    longer: dict[str, int] = Counter()       # stem -> most texts of any longer word or stem
    for word, texts in support.items():
        for n in STEMS:
            if len(word.rstrip("*")) > n:
                longer[word[:n] + "*"] = max(longer[word[:n] + "*"], texts)
    for r in often:
        n, part = r["clean"] + r["toxic"], r["toxic"] / (r["clean"] + r["toxic"])
        surprise = n * (part * math.log(part / share) + ((1 - part) * math.log((1 - part) / (1 - share)) if part < 1 else 0))
        if longer[r["word"]] > 0.9 * r["toxic"]:
            continue                          # the stem adds nothing to the longer word
        if r["word"] and part > share and surprise > math.log(max(2, len(often))) + 3:
            insults[r["word"]] = math.log((r["toxic"] + 0.5) / (toxic + 1)) - math.log((r["clean"] + 0.5) / (clean + 1))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(insults)
        for batch in batches:
            found = [match_patterns(t.as_py(), lexicon) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], names=["x", "toxic"])

    rows = sample.mapInArrow(match, "x array<double>, toxic int").toPandas()
    if not len(rows) or not toxic:
        return ToxicityModel({}, np.array([-4.0] + [0.0] * len(PATTERNS)))
    return ToxicityModel(insults, _fit(np.array(rows["x"].tolist()), (rows["toxic"] > 0).to_numpy(float)))
