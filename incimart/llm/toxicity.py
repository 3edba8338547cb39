"""Toxicity scores from learned terms, their misspellings, and the words around them.

Terms are words that labelled toxic texts use and others hardly do. A trie of them is walked together with a
Levenshtein automaton, so a misspelled term is found without listing its misspellings. A window around each
hit tells speech that is quoted or reported from abuse. A logistic regression turns both into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from incimart.llm.texts import chunks
from incimart.session import materialize

# Labelled texts to learn from, at most. They bound the terms too, as each must be in several of them.
TRAINING_TEXTS = 60_000
LEAST_TOXIC_TEXTS = 4
LEAST_PRECISION = 0.9
# Words shorter than this must match a term exactly; longer ones may differ by one edit.
FUZZY_LENGTH = 5
WINDOW_CHARS = 60
CACHED_WORDS = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile(r"[\"“”«»„‟‹›]|(?<!\w)'|'(?!\w)")
_REPORTING = re.compile(r"\b(?:called|says?|said|wrote|quot\w+|the (?:word|term)|dijo|escribió|sagte|schrieb|a dit|écrit)\b")


class TermMatcher(dict):
    """Maps a lower-case word to the term that it spells or misspells, with the number of edits, or to None.

    Words looked up are kept, up to a bound, as most repeat.
    """

    def __init__(self, terms: list[str]):
        super().__init__()
        self.terms = {*terms}
        # Tries of the terms and of the terms read backwards. One edit leaves the first or the second half of
        # a term as it is, so a search starts below the node of a half that the word has.
        self.starts: dict[str, dict] = {}
        self.ends: dict[str, dict] = {}
        for tops, backwards in ((self.starts, False), (self.ends, True)):
            trie: dict = {}
            for term in terms:
                if len(term) >= FUZZY_LENGTH:
                    letters, half, node = term[::-1] if backwards else term, len(term) // 2, trie
                    for i, letter in enumerate(letters, 1):
                        node = node.setdefault(letter, {})
                        if i == (len(term) - half if backwards else half):
                            tops[letters[:i]] = node
                    node[""] = term
        self.lengths = [(tops, sorted({*map(len, tops)})) for tops in (self.starts, self.ends)]

    def __missing__(self, word: str) -> tuple[str, int] | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self._search(word)
        return found

    def _search(self, word: str) -> tuple[str, int] | None:
        if word in self.terms:
            return word, 0
        if len(word) >= FUZZY_LENGTH:
            for letters, (tops, lengths) in zip((word, word[::-1]), self.lengths, strict=True):
                for n in lengths:
                    node = tops.get(letters[:n])
                    if node is not None and (found := self._intersect(node, letters[n:], {0: 0})):
                        return found
        return None

    def _intersect(self, node: dict, word: str, states: dict[int, int]) -> tuple[str, int] | None:
        """Walk the trie with the automaton's states: letters of ``word`` read, and the edits so far (0 or 1)."""
        if "" in node and any(len(word) - at + edits <= 1 for at, edits in states.items()):
            return node[""], 1
        for letter, below in node.items():
            if not letter:
                continue
            after: dict[int, int] = {}
            for at, edits in states.items():
                steps = [(at + 1, edits)] if word[at : at + 1] == letter else []
                if not edits:
                    steps += [(at, 1), (at + 1, 1)]  # a letter left out or changed
                    if word[at + 1 : at + 2] == letter:
                        steps.append((at + 2, 1))  # a letter too many
                for place, cost in steps:
                    if place <= len(word):
                        after[place] = min(cost, after.get(place, cost))
            if after and (found := self._intersect(below, word, after)):
                return found
        return None


def is_quoted(before: str, after: str) -> bool:
    """Whether a hit is quoted or reported: quotation marks on both sides, or a reporting word before it."""
    return bool(_QUOTES.search(before) and _QUOTES.search(after) or _REPORTING.search(before))


@dataclass
class ToxicityModel:
    terms: dict[str, float]  # with the log-odds of a toxic text
    weights: np.ndarray = field(default_factory=lambda: np.array([-2.0, 1.0, 0.8, 0.1]))
    matcher: TermMatcher | None = None

    def features(self, text: str | None) -> list[float]:
        """1, then the summed log-odds of the different terms found as direct abuse, misspelled, and quoted."""
        if self.matcher is None:
            self.matcher = TermMatcher([*self.terms])
        found: tuple[dict, dict, dict] = ({}, {}, {})
        text, at = (text or "").lower(), 0
        for part in chunks(text, 1 << 20):
            if any(map(self.matcher.__getitem__, _WORD.findall(part))):
                for word in _WORD.finditer(part):
                    if hit := self.matcher[word.group()]:
                        start, end = at + word.start(), at + word.end()
                        quoted = is_quoted(text[max(0, start - WINDOW_CHARS) : start], text[end : end + WINDOW_CHARS])
                        found[2 if quoted else hit[1]][hit[0]] = self.terms[hit[0]]
            at += len(part)
        return [1.0, *(sum(f.values()) for f in found)]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights @ np.minimum(self.features(text), 50.0), -30, 30))))

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "weights": self.weights, "matcher": None}


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Words of columns ``text`` and ``toxic`` (0 or 1) that mark toxic texts, with their log-odds."""
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    counts = labelled.select("toxic", words.alias("word")).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    chosen = counts.where(
        (F.length("word") > 1) & (F.col("toxic") >= LEAST_TOXIC_TEXTS) & (F.col("toxic") >= LEAST_PRECISION * F.col("n"))
    )
    best = chosen.orderBy(F.desc("toxic"), "word").collect()
    return {r["word"]: float(np.log((r["toxic"] + 0.5) / (r["n"] - r["toxic"] + 0.5))) for r in best}


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression with a ridge penalty, by Newton's method with halved steps."""

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - y @ (x @ w) + ridge / 2 * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w += step
    return w


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn terms from two thirds of the rows and the weights from the others.

    ``labelled`` must be bounded: the driver gets four numbers for each row of the last third. Null texts and
    labels are left out. Without labelled rows, no term is known and every text has the same low score.
    """
    rows = materialize(
        labelled.select(F.col(text).cast("string").alias("text"), F.col(toxic).cast("int").alias("toxic")).dropna()
    )
    third = F.pmod(F.xxhash64("text"), F.lit(3))
    model = ToxicityModel(learn_terms(rows.where(third != 0)))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    table = rows.where(third == 0).select("toxic", F.arrow_udf(measure, ArrayType(DoubleType()))("text").alias("x")).toPandas()
    if len(table):
        x = np.minimum(np.stack(table["x"].to_list()), 50.0)
        model.weights = fit_weights(x, table["toxic"].to_numpy(float))
    return model


def add_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; empty and null texts get that of a text without hits.

    A column named as ``score`` is replaced. Rows that repeat get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(score, F.arrow_udf(scores, DoubleType())(F.col(text).cast("string")))
