"""Language-model scores by deleted interpolation over words.

Estimates of the next word from the word before it, from its own frequency and from none at all are mixed with
weights that depend on how often the word before was seen; expectation-maximisation learns them on texts kept out of
the counts.

Most pairs of neighbours are rare, so a table of them is larger than the texts. Texts are therefore kept in blocks, as
numbers of their words. Each block asks once for the counts of its different words and pairs, known by a hash, and
gets them back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incimart.session import stored

CONTEXT_BUCKETS = 12
# One text in so many is left out of the counts, to learn the weights on.
DELETED_SHARE = 10
# To learn the weights, pairs count together if their estimates agree to one part of an octave.
OCTAVE_PARTS = 8
BLOCK_TOKENS = 1_000_000
# Words and pairs are counted in so many shares, by the first bits of their hash.
SHARE_BITS = 10
END = b"\n"  # holds white space, so it is no word


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased, then the end token."""
    return [*(text or b"").lower().split(), END]


def packed(values: np.ndarray) -> bytes:
    """Compress integers. Bytes of equal rank lie together, so that small numbers take little."""
    return pa.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The ``size`` integers that ``packed`` compressed."""
    ranks = np.frombuffer(pa.decompress(data, size * 8, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(ranks.T).view(np.int64).ravel()


def text_blocks(rows: DataFrame) -> DataFrame:
    """Texts as numbers, up to some million tokens to a row, from ``row``, ``doc_id``, ``counts``, ``deleted`` and ``text``.

    Columns: ``block``, ``deleted`` (such texts have blocks of their own), ``doc_ids``, ``sizes`` of the texts and ``counts``,
    0 or 1 for each; ``n_words`` and ``n_tokens``, and ``n_counted`` of those; packed, ``words`` (hashes of the different
    tokens) and ``places``, where each token of the texts stands among them.
    """

    def block(texts: pa.RecordBatch, found: list[list[bytes]]) -> tuple:
        coded = pa.array([word for words in found for word in words], pa.binary()).dictionary_encode()
        hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)
        sizes, counts = np.array([len(words) for words in found]), texts.column("counts").to_numpy()
        return (
            texts.column("row")[0].as_py(), texts.column("deleted")[0].as_py(), texts.column("doc_id").to_pylist(), sizes, counts,
            len(hashes), len(coded), int(sizes @ counts), packed(hashes), packed(coded.indices.to_numpy()),
        )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for deleted in (False, True):
                texts = batch.filter(pc.equal(batch.column("deleted"), deleted))
                first, found, n = 0, [], 0
                for i, text in enumerate(texts.column("text"), 1):
                    found.append(tokens(text.as_py()))
                    n += len(found[-1])
                    if n >= BLOCK_TOKENS or i == texts.num_rows:
                        values = block(texts.slice(first, i - first), found)
                        types = [None, None, pa.list_(texts.schema.field("doc_id").type), *[None] * 7]
                        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)
                        first, found, n = i, [], 0

    kind = rows.schema["doc_id"].dataType.simpleString()
    fields = {
        "block": "long", "deleted": "boolean", "doc_ids": f"array<{kind}>", "sizes": "array<long>", "counts": "array<long>",
        "n_words": "long", "n_tokens": "long", "n_counted": "long", "words": "binary", "places": "binary",
    }
    names = list(fields)
    texts = rows.select("row", "doc_id", F.col("counts").cast("long"), "deleted", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(number, ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def _keys(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a block's different words and pairs of neighbours, and for each token the places of its word and pair there.

    Even hashes are those of pairs. Texts end with the end token, so it also stands before each of them.
    """
    n, hashes = block["n_words"], unpacked(block["words"], block["n_words"]).view(np.uint64)
    word_at = unpacked(block["places"], block["n_tokens"])
    pairs, pair_at = np.unique(np.roll(word_at, 1) * n + word_at, return_inverse=True)
    joined = hashes[pairs // n] * np.uint64(0x9E3779B97F4A7C15) + hashes[pairs % n]
    return np.concatenate([hashes | np.uint64(1), joined & ~np.uint64(1)]), word_at, pair_at + n


def _asked(blocks: DataFrame) -> DataFrame:
    """What each block adds to the counts of its keys: ``share``, ``block``, ``deleted``, ``size`` and, packed, ``keys`` and ``n``.

    Keys are in order, and each is given by its distance from the one before.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                keys, *at = _keys(block)
                is_counted = np.repeat(block["counts"], block["sizes"]) == 1
                order = np.argsort(keys)
                keys, n = keys[order], sum(np.bincount(a[is_counted], minlength=len(keys)) for a in at)[order]
                shares, starts, sizes = np.unique(keys >> np.uint64(64 - SHARE_BITS), return_index=True, return_counts=True)
                slices = [slice(start, start + size) for start, size in zip(starts, sizes, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "share": shares.astype(np.int32), "block": np.full(len(shares), block["block"]), "deleted": np.full(len(shares), block["deleted"]),
                    "size": sizes, "keys": [packed(np.diff(keys[s], prepend=np.uint64(0))) for s in slices], "n": [packed(n[s]) for s in slices],
                })

    return blocks.drop("doc_ids").mapInArrow(ask, "share int, block long, deleted boolean, size long, keys binary, n binary")


def _unpacked_rows(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([unpacked(data.as_py(), size.as_py()) for data, size in zip(table[column], table["size"], strict=True)])


def _add_up(asked: pa.Table) -> pa.Table:
    """Replace what blocks add to each key by its total; for deleted texts, also by the total without them (``kept``).

    The first row also tells how many different words were counted.
    """
    sizes, deleted = asked["size"].to_numpy(), asked["deleted"].to_numpy()
    ends = np.cumsum(sizes)
    keys, at = np.unique(np.concatenate([np.cumsum(unpacked(k.as_py(), n)) for k, n in zip(asked["keys"], sizes, strict=True)]), return_inverse=True)
    n = _unpacked_rows(asked, "n")
    total, kept = (np.bincount(at, x, len(keys)).astype(int) for x in (n, np.where(np.repeat(deleted, sizes), 0, n)))
    distinct = np.zeros(len(sizes), int)
    distinct[0] = np.count_nonzero((keys & 1 == 1) & (total > 0))
    rows = np.split(at, ends[:-1])
    return pa.table({
        "share": asked["share"], "block": asked["block"], "deleted": asked["deleted"], "size": asked["size"], "distinct": distinct,
        "n": [packed(total[row]) for row in rows],
        "kept": pa.array([packed(kept[row]) if d else None for row, d in zip(rows, deleted, strict=True)], pa.binary()),
    })


def total_counts(blocks: DataFrame) -> DataFrame:
    """The total counts of each block's words and pairs, in shares."""
    return _asked(blocks).groupBy("share").applyInArrow(
        _add_up, "share int, block long, deleted boolean, size long, distinct long, n binary, kept binary"
    )


def _counts(block: dict, totals: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The total counts of each token's word and pair in a block."""
    keys, word_at, pair_at = _keys(block)
    n = np.empty(len(keys), int)
    n[np.argsort(keys)] = _unpacked_rows(totals.sort_by("share"), column)
    return n[word_at], n[pair_at]


def context_bucket(seen: np.ndarray) -> np.ndarray:
    """Bucket of a context by the number of digits, to base 4, of how often it was seen."""
    return np.minimum(np.ceil(np.log2(1 + seen) / 2), CONTEXT_BUCKETS - 1).astype(int)


def estimates(word: np.ndarray, pair: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of whole texts, from counts: the bucket of its context, and the maximum-likelihood estimates given
    the context and without it. Each token is the context of one other, so the counts of contexts are those of words."""
    context, unigram = np.roll(word, 1), word / max(1, total)
    return context_bucket(context), np.where(context > 0, pair / np.maximum(context, 1), unigram), unigram


def mixture_weights(blocks: DataFrame, totals: DataFrame, total: int, uniform: float, rounds: int = 50) -> np.ndarray:
    """Weights of the bigram, unigram and uniform estimate for each context bucket (rows), learned on the deleted texts."""

    def collect(block: pa.Table, totals: pa.Table) -> pa.Table:
        bucket, p2, p1 = estimates(*_counts(block.to_pylist()[0], totals, "kept"), total)
        parts = [np.floor(np.log2(np.where(p > 0, p, 4)) * OCTAVE_PARTS).astype(int) for p in (p2, p1)]
        cells = pd.DataFrame({"bucket": bucket, "part2": parts[0], "part1": parts[1], "n": 1, "p2": p2, "p1": p1})
        return pa.Table.from_pandas(cells.groupby(["bucket", "part2", "part1"], as_index=False).sum(), preserve_index=False)

    deleted = blocks.where("deleted").drop("doc_ids").groupBy("block").cogroup(totals.where("deleted").select("block", "share", "size", "kept").groupBy("block"))
    cells = deleted.applyInArrow(collect, "bucket long, part2 long, part1 long, n long, p2 double, p1 double")
    means = [(F.sum(p) / F.sum("n")).alias(p) for p in ("p2", "p1")]
    held = cells.groupBy("bucket", "part2", "part1").agg(F.sum("n").alias("n"), *means).select("bucket", "n", "p2", "p1").toPandas()
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    bucket, n = held["bucket"].to_numpy(int), held["n"].to_numpy(float)
    parts = np.stack([held["p2"].to_numpy(float), held["p1"].to_numpy(float), np.full(len(held), uniform)], axis=1)
    for _ in range(rounds):
        share = weights[bucket] * parts
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, i], CONTEXT_BUCKETS) for i in range(3)], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score(docs: DataFrame, is_training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id`` and scores of every text under a model of the rows where ``is_training`` holds.

    ``n_tokens`` counts words and one end, ``n_known`` those seen in training, ``train_tokens`` all tokens of
    training. ``base_score`` is the log10 probability with 0.5 added to every count, ``score`` that of the
    interpolated model. A null text is an empty one. Rows that repeat or lack an id are scored one by one.
    """
    is_deleted = F.pmod(F.xxhash64(F.col(text).cast("string"), F.col(doc_id)), F.lit(DELETED_SHARE)) == 0
    counts = F.coalesce(is_training, F.lit(False))
    blocks = stored(text_blocks(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
        counts.alias("counts"), (counts & is_deleted).alias("deleted"),
    )))
    totals = stored(total_counts(blocks))
    n = F.col("n_counted")
    size = blocks.agg(F.coalesce(F.sum(n), F.lit(0)).alias("total"), F.coalesce(F.sum(F.when(~F.col("deleted"), n)), F.lit(0)).alias("kept")).first()
    distinct = totals.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    total, base_total = size["total"], size["total"] + 0.5 * (distinct + 1)
    uniform = 1 / (distinct + 1)  # all words never seen count as one
    weights = mixture_weights(blocks, totals, size["kept"], uniform)

    def add_up(block: pa.Table, totals: pa.Table) -> pa.Table:
        values = block.drop(["doc_ids"]).to_pylist()[0]
        word, pair = _counts(values, totals, "n")
        bucket, bigram, unigram = estimates(word, pair, total)
        mixed = weights[bucket, 0] * bigram + weights[bucket, 1] * unigram + weights[bucket, 2] * uniform
        at = np.repeat(np.arange(len(values["sizes"])), values["sizes"])
        base, interpolated = (np.bincount(at, np.log10(p)) for p in ((word + 0.5) / base_total, mixed))
        return pa.table({
            "doc_id": block["doc_ids"].combine_chunks().flatten(), "n_tokens": values["sizes"], "n_known": np.bincount(at, word > 0).astype(int),
            "base_score": base, "score": interpolated,
        })

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    scored = blocks.groupBy("block").cogroup(totals.select("block", "share", "size", "n").groupBy("block")).applyInArrow(
        add_up, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
