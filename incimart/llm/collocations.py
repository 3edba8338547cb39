"""Phrases whose words stand together far more often than apart, by Rabin-Karp fingerprints.

Numpy hashes all words of a slice of texts by prefix sums of one polynomial, and all runs of words by those of another.
Fingerprints are counted in a shuffle, shorter runs first: a run can only be frequent if the shorter ones in it are.
What is known to be frequent goes to the tasks as a bitmap of fixed size, whose rare false hits cost time only. At the
end, tasks turn frequent fingerprints into text, compare every occurrence with it, and count exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incimart.session import materialize, stored

LEAST_COUNT = 30
LONGEST = 4
PHRASES = 2000
# Scores are whole numbers: this is the score of a phrase whose two parts never stand apart, twice.
SCORE_SCALE = 2_000_000
# A phrase is left out if a longer one has at least this percentage of its occurrences.
CONTAINED_PERCENT = 80
NO_GROUP = "und"

SLICE_BYTES = 1 << 20
FILTER_BITS = 26
# Bits of a fingerprint that are counted. They only propose phrases, so a few that fall together do no harm.
COUNTED_BITS = 40
# Counts that a task gathers before it passes them on.
GATHERED = 1 << 20

_WORD, _BLANK, _BREAK = 1, 0, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[[*b" \t"]] = _BLANK
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = _BREAK
_PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
# An odd number has an inverse in 64-bit arithmetic, so a hash can be moved to the start of its run.
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread differences of hashes over all bits."""
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    bases = [np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64))]
    for powers in bases:
        powers[0] = 1
        np.cumprod(powers, out=powers)
    return bases[0], bases[1]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the runs of ``values`` from ``starts`` to ``ends``."""
    powers, inverses = _powers(max(SLICE_BYTES * 2, 1 << len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


class Slice:
    """The words of some texts of one group: where they start and end, their piece of text, and their hashes."""

    def __init__(self, data: bytes, group: str):
        self.data = data.lower()  # of bytes, this changes A-Z only
        self.codes = np.frombuffer(self.data, np.uint8)
        kind = np.concatenate([[_BLANK], _KIND[self.codes], [_BLANK]])
        edges = np.flatnonzero((kind[1:] == _WORD) != (kind[:-1] == _WORD))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.pieces = np.searchsorted(np.flatnonzero(kind == _BREAK), self.starts + 1)
        self.hashes = run_hashes(_LETTERS[self.codes], self.starts, self.ends)
        self.seed = np.uint64(hash_text(group))  # the same words are other phrases in another group

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each run of ``n`` words within a piece, and the runs' fingerprints."""
        first = np.arange(len(self.starts) - n + 1)
        first = first[self.pieces[first] == self.pieces[first + n - 1]] if len(first) else first
        return first, mixed(run_hashes(self.hashes, first, first + n) ^ self.seed ^ np.uint64(n))

    def word_ids(self) -> np.ndarray:
        """A number for each word, equal for equal text only: hashes propose, letters decide."""
        ids, left, given = np.zeros(len(self.starts), np.int64), np.arange(len(self.starts)), 0
        sizes = self.ends - self.starts
        while len(left):
            _, first, group = np.unique(self.hashes[left], return_index=True, return_inverse=True)
            model = left[first[group]]
            same = sizes[left] == sizes[model]
            some, like = left[same], model[same]
            within = np.arange(sizes[some].sum()) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some])
            differs = self.codes[np.repeat(self.starts[some], sizes[some]) + within] != self.codes[np.repeat(self.starts[like], sizes[some]) + within]
            same[np.flatnonzero(same)[np.repeat(np.arange(len(some)), sizes[some])[differs]]] = False
            ids[left[same]] = given + group[same]
            given += len(first)
            left = left[~same]
        return ids

    def phrases(self, n: int, first: np.ndarray, fingerprints: np.ndarray, ids: np.ndarray) -> Iterator[tuple[bytes, int]]:
        """Text and number of the runs given, each occurrence compared with the text that it counts for."""
        while len(first):
            _, pointer, group = np.unique(fingerprints, return_index=True, return_inverse=True)
            model = first[pointer]
            same = np.logical_and.reduce([ids[first + k] == ids[model[group] + k] for k in range(n)])
            for at, count in zip(model.tolist(), np.bincount(group[same], minlength=len(model)).tolist(), strict=True):
                yield b" ".join([self.data[self.starts[at + k] : self.ends[at + k]] for k in range(n)]), count
            first, fingerprints = first[~same], fingerprints[~same]


@lru_cache(maxsize=10_000)
def hash_text(text: str) -> int:
    codes = np.frombuffer(text.encode() or b"\0", np.uint8)
    return int(run_hashes(_LETTERS[codes], np.array([0]), np.array([len(codes)]))[0])


def slices(batch: pa.RecordBatch) -> Iterator[tuple[str, Slice]]:
    """Join the texts (second column) of each group (first column) to slices; long texts are cut between pieces."""
    waiting: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for group, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        data, start = text.as_py() or b"", 0
        while len(data) - start > SLICE_BYTES and (cut := _PIECE_END.search(data, start + SLICE_BYTES)):
            yield group, Slice(data[start : cut.end()], group)
            start = cut.end()
        waiting.setdefault(group, []).append(data[start:])
        sizes[group] += len(data) - start
        if sizes[group] > SLICE_BYTES:
            yield group, Slice(b"\n".join(waiting.pop(group)), group)
            del sizes[group]
    for group, texts in waiting.items():
        yield group, Slice(b"\n".join(texts), group)


def _is_marked(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bits = fingerprints >> np.uint64(64 - FILTER_BITS)
    return (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) != 0


def frequent_runs(found: Slice, n: int, bitmap: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``n`` words in which all runs of ``known`` words are marked as frequent."""
    first, fingerprints = found.runs(n)
    if known and len(first):
        shorter, marks = found.runs(known)
        marked = np.zeros(len(found.starts) + 1, np.int64)
        marked[shorter[_is_marked(bitmap, marks)] + 1] = 1
        marked = np.cumsum(marked)
        kept = marked[first + n - known + 1] - marked[first] == n - known + 1
        first, fingerprints = first[kept], fingerprints[kept]
    return first, fingerprints


def count_fingerprints(texts: DataFrame, lengths: tuple[int, ...], bitmap: Broadcast, known: int, least: int) -> DataFrame:
    """``fingerprint`` of the runs of these lengths that occur ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, group = np.unique(np.concatenate([k for k, _ in gathered]), return_inverse=True)
            return keys, np.bincount(group, np.concatenate([n for _, n in gathered]), len(keys)).astype(np.int64)

        def rows(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["fingerprint", "n"])

        for batch in batches:
            for _, found in slices(batch):
                for length in lengths:
                    fingerprints = frequent_runs(found, length, bitmap.value, known)[1] >> np.uint64(64 - COUNTED_BITS)
                    gathered.append(np.unique(fingerprints, return_counts=True))
                if sum(len(k) for k, _ in gathered) > GATHERED:
                    gathered = [merged()]
                    if len(gathered[0][0]) > GATHERED // 2:
                        yield rows(*gathered.pop())
        if gathered:
            yield rows(*merged())

    counted = texts.mapInArrow(count, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).select("fingerprint")


def _marked(bitmap: np.ndarray, fingerprints: DataFrame) -> np.ndarray:
    """The bitmap with these fingerprints marked too. The driver gets its changed 64-bit words, whatever their number."""
    bit = F.shiftright("fingerprint", COUNTED_BITS - FILTER_BITS)
    words = fingerprints.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
    found, bitmap = words.toPandas(), bitmap.copy()
    bitmap[found["at"].to_numpy(np.int64)] |= found["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, text: str = "text", group: str = "lang") -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of all runs of up to ``longest`` words that occur ``least`` times or more.

    One row for each ``lang`` has 0 words: its ``n`` counts all words.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(NO_GROUP)).alias("lang"), F.col(text).cast("string").cast("binary").alias("text"))
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for lengths, known in (((1,), 0), ((2,), 1), (tuple(range(3, longest + 1)), 2)):
        if lengths and lengths[0] <= longest:
            bitmap = _marked(bitmap, count_fingerprints(texts, lengths, context.broadcast(bitmap), known, least))
    shared = context.broadcast(bitmap)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, int, bytes]] = Counter()

        def rows() -> pa.RecordBatch:
            lang, words, phrase = zip(*counts, strict=True)
            columns = [pa.array(lang), pa.array(words, pa.int32()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "n"])

        for batch in batches:
            for lang, found in slices(batch):
                counts[lang, 0, b""] += len(found.starts)
                ids = found.word_ids()
                for n in range(1, longest + 1):
                    first, fingerprints = frequent_runs(found, n, shared.value, min(n - 1, 2))
                    marked = _is_marked(shared.value, fingerprints)
                    for phrase, count in found.phrases(n, first[marked], fingerprints[marked], ids):
                        counts[lang, n, phrase] += count
                if len(counts) > GATHERED:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    counted = texts.mapInArrow(read, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("words") == 0))


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, top: int = PHRASES, longest: int = LONGEST, least: int = LEAST_COUNT, text: str = "text", group: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how closely their parts belong together.

    A phrase of two to ``longest`` words is cut in two where its parts belong together least. With ``a`` occurrences of
    the phrase and ``l`` and ``r`` of its parts, the score is 2,000,000 * a / (l + r), rounded down. A phrase inside a
    longer one that has 80 % of its occurrences is left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.

    Letters A-Z count as a-z. Signs that end a clause, and line ends, part phrases. Texts without a language count as
    ``und``, null texts as empty, and repeated rows each count. Equal scores are ordered by ``a``, then by the phrase.
    """
    found = stored(frequent_phrases(docs, longest, least, text, group))
    split, exact = F.split("phrase", " "), "decimal(38,0)"
    candidates = found.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), split.alias("split"))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": _part(F.col("split"), 1, F.col("k")), "right": _part(F.col("split"), F.col("k") + 1, F.col("words") - F.col("k"))})
    parts = found.where("words > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    share = F.call_function("div", F.lit(SCORE_SCALE).cast(exact) * F.col("a"), F.col("l").cast(exact) + F.col("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(share.cast("long").alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    longer = inner.groupBy("lang", _part(F.col("split"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    is_part = F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * CONTAINED_PERCENT
    alone = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(is_part, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = materialize(alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    sizes = found.where("words = 0").select("lang", "n")
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
