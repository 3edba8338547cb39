"""Pack documents into training windows with next to no padding.

A document is its token ids and an end token. Full windows are cut from long documents; the remainders wait
in a pool, where a subset-sum search picks, for each window, remaining lengths that fill it closest to its
capacity (minimum bin slack). Each task packs the documents that it reads, so tokens are never shuffled and
the pool is the only thing held in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incimart.llm.arrays import list_array
from incimart.llm.word_bpe import word_encoder

WINDOW = 4096
# Tokens kept waiting, so that every window but a task's last ones has many lengths to choose from.
POOL_TOKENS = 2_000_000

# Document's index in the task's list of ids, first token, token ids, tokens of the whole document.
Piece = tuple[object, int, np.ndarray, int]


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``room`` without exceeding it.

    Bit s of ``reached`` says that some choice sums to s. A length's count enters in powers of two, and the
    steps are walked back from the best sum to find the counts.
    """
    reached, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            left -= times
            times *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


class Packer:
    """Takes pieces of documents and gives windows, each a list of pieces."""

    def __init__(self, window: int):
        self.window = window
        self.pool: dict[int, list[Piece]] = defaultdict(list)
        self.tokens = 0

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Windows that a long document fills alone; the remainder joins the pool."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, ids[start : start + self.window], len(ids))]
        if rest := len(ids) - whole:
            self.pool[rest].append((doc_id, whole, ids[whole:].copy() if whole else ids, len(ids)))
            self.tokens += rest

    def windows(self, keep: int) -> Iterator[list[Piece]]:
        """Fill windows until at most ``keep`` tokens wait. The longest piece always goes first."""
        while self.tokens > keep:
            counts = {length: len(pieces) for length, pieces in self.pool.items()}
            longest = max(counts)
            counts[longest] -= 1
            chosen = fill(counts, self.window - longest)
            chosen[longest] += 1
            pieces = []
            for length, n in chosen.items():
                held = self.pool[length]
                pieces += held[len(held) - n :]
                del held[len(held) - n :]
                if not held:
                    del self.pool[length]
            self.tokens -= sum(length * n for length, n in chosen.items())
            yield pieces


def cut_to_powers(pieces: list[Piece], window: int) -> Iterator[list[Piece]]:
    """Lay pieces end to end and cut them into windows of ``window`` and then smaller powers of two."""
    left, size, now = sum(len(p[2]) for p in pieces), window, []
    room = 0
    for doc_id, start, ids, total in pieces:
        while len(ids):
            if not room:
                while size > left:
                    size //= 2
                room = size
            taken = ids[:room]
            now.append((doc_id, start, taken, total))
            start, ids, room, left = start + len(taken), ids[room:], room - len(taken), left - len(taken)
            if not room:
                yield now
                now = []


def pack(
    docs: DataFrame, vocabulary: str, end_id: int, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per piece of a document with its place in a packed sequence.

    ``vocabulary`` is a tokenizer file; ``window`` is a power of two. Columns: ``doc_id``, ``start`` (the
    document's tokens before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (the
    sequence's tokens before it) and ``token_ids``. Every token lies in exactly one piece.

    Only the last windows of a task may stay unfilled. Their pieces are cut into sequences whose lengths are
    powers of two, which can be batched without padding. A null text is an empty one, and a document without
    tokens is a single end token. Rows that repeat, or lack an id, are packed like all others.
    """
    with open(vocabulary, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[doc_id].dataType
    schema = T.StructType([
        T.StructField(doc_id, kind),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(definition.value), Packer(window)
        sequence = TaskContext.get().partitionId() << 40
        id_type = None

        def table(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            rows, places = [], []
            for pieces in windows:
                at = 0
                for piece in pieces:
                    rows.append(piece)
                    places.append((sequence, at))
                    at += len(piece[2])
                sequence += 1
            numbers = np.array(
                [(p[1], len(p[2]), p[3], *place) for p, place in zip(rows, places, strict=True)], np.int64
            ).reshape(-1, 5)
            return pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in rows], id_type), *map(pa.array, numbers.T.copy()), list_array([p[2] for p in rows])],
                names=schema.names,
            )

        ready: list[list[Piece]] = []
        for batch in batches:
            id_type = batch.column(0).type
            for key, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ready += packer.add(key, np.append(encoder.encode(words.as_py()), np.uint32(end_id)))
                if packer.tokens > POOL_TOKENS:
                    ready += packer.windows(POOL_TOKENS // 2)
                if len(ready) * window > POOL_TOKENS:
                    yield table(ready)
                    ready = []
        unfilled = []
        for pieces in packer.windows(0):
            if sum(len(p[2]) for p in pieces) == window:
                ready.append(pieces)
            else:
                unfilled += pieces
        ready += cut_to_powers(unfilled, window)
        if ready:
            yield table(ready)

    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(run, schema)
