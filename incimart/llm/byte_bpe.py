"""Byte-level BPE: texts to token ids and back to bytes, with the tiktoken library.

The rank file is read once on the driver and broadcast; its size is that of one vocabulary. Texts are
encoded whole. Long ones are cut where no match of the split pattern can cross, so that the library
never has to hold the matches of a huge text at once and the ids stay those of the uncut text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incimart.llm.arrays import list_array, numpy_lists
from incimart.llm.texts import chunks

# Contractions, words, numbers and punctuation runs, each with at most one leading blank, and blank runs.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Where a long text may be cut: before a blank, or between a letter or digit and a sign.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，！？])")
# Texts are coded in slices of about so many characters, ids decoded so many at a time.
SLICE_CHARS = 1 << 21
DECODED_IDS = 1 << 16
ID_BYTES = 4


@lru_cache(maxsize=4)
def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in rank_file.splitlines() if line)
    }
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of one text; none for a null or empty text.

    A match of the split pattern holds white space only at its start and never goes from a letter or digit on to
    a sign, so a cut at such a place changes no match.
    """
    parts = [encoding.encode_to_numpy(part, disallowed_special=()) for part in chunks(text or "", boundary=SAFE_CUT)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def decode_ids(encoding: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join(encoding.decode_bytes(ids[i : i + DECODED_IDS].tolist()) for i in range(0, len(ids), DECODED_IDS))


def read_rank_file(spark: SparkSession, path: str) -> Broadcast:
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def slices(sizes: np.ndarray, most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows (start, length) of about ``most`` in all; a larger row stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i - start
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes) - start


def _sizes(array: pa.Array, measure) -> np.ndarray:
    return measure(array).fill_null(0).to_numpy(zero_copy_only=False)


def encode(
    docs: DataFrame, ranks: Broadcast, pattern: str = SPLIT_PATTERN, text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """Add the token ids of every text as column ``ids``, replacing a column of that name.

    A null text gives no ids. Text that looks like a special token is encoded like any other. Rows that repeat are
    encoded one by one.
    """

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks.value, pattern)
        for texts in batches:
            yield list_array([encode_text(encoding, t.as_py()) for t in texts])

    return docs.withColumn(ids, token_ids(F.col(text).cast("string")))


def decode(
    tokens: DataFrame, ranks: Broadcast, pattern: str = SPLIT_PATTERN, ids: str = "token_ids", data: str = "decoded"
) -> DataFrame:
    """Add the bytes that the ids stand for as binary column ``data``.

    Bytes, not text: a cut through the ids may fall inside a character. Null ids give empty bytes. Rows that repeat
    are decoded one by one.
    """

    @F.arrow_udf("binary")
    def raw_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks.value, pattern)
        for lists in batches:
            yield pa.array([decode_ids(encoding, x) for x in numpy_lists(lists)], pa.binary())

    return tokens.withColumn(data, raw_bytes(F.col(ids)))


def encode_and_decode(docs: DataFrame, ranks: Broadcast, pattern: str = SPLIT_PATTERN, text: str = "text") -> DataFrame:
    """Replace ``text`` by its ids and by what they decode to, in one pass that never holds more than a slice.

    ``token_bytes`` has the ids as little-endian unsigned 32-bit integers, ``decoded`` the bytes that those ids stand
    for. Columns of ``docs`` with these names are replaced. Nulls and repeated rows are taken as by ``encode``.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "token_bytes", "decoded")]
    rows = docs.select(*others, F.col(text).cast("string").alias("decoded"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for batch in batches:
            for start, n in slices(_sizes(batch.column("decoded"), pc.binary_length)):
                part = batch.slice(start, n)
                ids = [encode_text(encoding, t.as_py()).astype("<u4", copy=False) for t in part.column("decoded")]
                coded = [pa.array([i.tobytes() for i in ids], pa.binary()), pa.array([decode_ids(encoding, i) for i in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *coded], names=[*part.schema.names[:-1], "token_bytes", "decoded"])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("token_bytes", T.BinaryType()), T.StructField("decoded", T.BinaryType())])
    return rows.mapInArrow(convert, schema)
