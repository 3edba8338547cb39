"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters becomes a blank. The model is one matrix of log
probabilities, n-gram buckets by languages, whose size does not depend on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incimart.llm.texts import chunks

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
SMOOTHING = 0.1
UNDETERMINED = "und"
# Texts to learn from, at most; naive Bayes over letters needs no more.
TRAINING_TEXTS = 20_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of a text's n-grams, part by part; nothing for a text without letters."""
    before = np.empty(0, np.uint32)  # the end of the last part, for n-grams that span both
    for part in chunks(text or "", 1 << 20):
        codes = np.frombuffer(part.lower().encode("utf-32-le"), np.uint32)
        letters = _letters()[codes]
        part_codes = np.where(letters, codes, 32).astype(np.uint32)
        for n in ORDERS if letters.any() else ():
            codes = np.concatenate([before[max(0, len(before) - n + 1) :], part_codes])
            if len(codes) >= n:
                mixed = np.full(len(codes) - n + 1, n, np.uint32)
                for i in range(n):
                    mixed = (mixed ^ codes[i : len(codes) - n + 1 + i]) * np.uint32(0x9E3779B1)
                yield mixed >> np.uint32(16)
        before = part_codes[-max(ORDERS) + 1 :]


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # BUCKETS x languages

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        total, seen = self.log_prior.copy(), False
        for found in buckets(text):
            seen = True
            total += self.log_probability[found].sum(axis=0, dtype=np.float64)
        if not seen or not self.languages:
            return UNDETERMINED, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count n-grams per language over all given rows; null languages are left out.

    Each task sends at most one row per bucket and language, and the driver gets their sums.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for words, name in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                held = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                held[BUCKETS] += 1  # texts
                for found in buckets(words.as_py()):
                    held[:BUCKETS] += np.bincount(found, minlength=BUCKETS)
        for name, held in counts.items():
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(held[at])], names=["name", "bucket", "n"]
            )

    rows = labelled.where(F.col(language).isNotNull()).select(F.col(text).cast("string"), F.col(language).cast("string"))
    sums = rows.mapInArrow(count, "name string, bucket long, n long").groupBy("name", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    languages = sorted(table["name"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[table["bucket"], np.searchsorted(languages, table["name"])] = table["n"]
    smooth = counts[:BUCKETS] + SMOOTHING
    return LanguageModel(
        languages, np.log(counts[BUCKETS] / max(1, counts[BUCKETS].sum())), np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
    )


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among those learned.

    A text without letters, or a model that learned no language, gives ``und`` and 0. Columns of these two names are
    replaced; rows that repeat each get the same answer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["lang_pred", "score"],
            )

    guess = F.arrow_udf(predict, kind)(F.col(text).cast("string"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in kind.names]
    guessed = docs.select(F.struct(*others).alias("row"), guess.alias("guess")) if others else docs.select(guess.alias("guess"))
    return guessed.select(*(["row.*"] if others else []), "guess.*")
