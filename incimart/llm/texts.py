"""Cutting long texts, and drawing a bounded sample of rows."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 65_536
BEFORE_BLANK = re.compile(r"(?<=\S)(?=[ \n])")


def chunks(text: str, size: int = CHUNK_CHARS, boundary: re.Pattern = BEFORE_BLANK) -> Iterator[str]:
    """Cut a text at the first ``boundary`` that follows every ``size`` characters; by default, no word is cut."""
    start = 0
    while len(text) - start > size:
        cut = boundary.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows at the most, chosen by a hash of ``key``, so that the same rows come every time."""
    share = min(1.0, most / max(1, rows.count()))
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(share * 1_000_000))
