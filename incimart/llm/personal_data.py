"""Personal data and secrets, found by fixed patterns and by contexts learned from what those find.

Seeds are strings that a fixed pattern recognises. The words before a seed form a lexical pattern. In the graph
of such patterns and the strings that follow them, Spark passes scores to and fro: a pattern is as reliable as
the strings that it introduces, a string as its most reliable pattern. Strings after a reliable pattern are
reported too, whatever they look like, so that a secret of a new form is found by the way it is introduced.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from incimart.session import materialize, stored

KINDS = ("email", "ip", "card", "phone")
CONTEXT = "context"  # the kind of spans that learned patterns add
CONTEXT_WORDS = 3
LEAST_SEEDS = 5
LEAST_SCORE = 0.8
ROUNDS = 3
SEED_SCORE = 1.0

_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never ends inside a run of digits, so none can start there; this keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
# Seeds of secrets: long hexadecimal strings. They are reported, and serve to learn contexts.
_SECRET = re.compile(r"(?<![0-9A-Za-z])(?=[a-f]*[0-9])(?:[0-9a-f]{32,})(?![0-9A-Za-z])")
# What may be an identifier: a string of letters, digits and joining marks with at least four digits.
_CANDIDATE = re.compile(r"(?<![\w.+-])(?=(?:[^\W\d]|[._+@-])*\d)[\w.+@-]{8,}(?![\w@-])")
_CONTEXT_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, "@" and a domain with a dot, looked for at each "@"."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans found by the fixed patterns, by kind and then by start."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
    for m in _DIGITS.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return spans


def context(text: str, start: int) -> str:
    """The last words and marks before a place, lower-cased; empty if there are too few."""
    found = _CONTEXT_TOKEN.findall(text[max(0, start - 60) : start].lower())
    return " ".join(found[-CONTEXT_WORDS:]) if len(found) >= CONTEXT_WORDS else ""


def candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str, bool]]:
    """Strings that may be identifiers: start, end, context, the string itself, and whether it is a seed."""
    out = [(a, b, context(text, a), text[a:b], True) for _, a, b in known]
    taken = sorted((a, b) for _, a, b in known)
    place = 0
    for m in _CANDIDATE.finditer(text):
        a, b = m.span()
        while place < len(taken) and taken[place][1] <= a:
            place += 1
        if (place == len(taken) or taken[place][0] >= b) and sum(map(str.isdigit, m.group())) >= 4:
            out.append((a, b, context(text, a), m.group(), bool(_SECRET.fullmatch(m.group()))))
    return [x for x in out if x[2] or x[4]]


_SPAN = "struct<kind:string,start:int,stop:int>"
_FOUND = "array<struct<start:int,stop:int,pattern:string,instance:string,seed:boolean>>"


def _find(texts: Column) -> Column:
    kind = DataType.fromDDL(f"struct<base:array<{_SPAN}>,candidates:{_FOUND}>")

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, found_names = ("kind", "start", "stop"), ("start", "stop", "pattern", "instance", "seed")
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        found = pa.list_(pa.struct([
            ("start", pa.int32()), ("stop", pa.int32()), ("pattern", pa.string()), ("instance", pa.string()), ("seed", pa.bool_()),
        ]))
        for batch in batches:
            base, more = [], []
            for text in batch:
                text = text.as_py() or ""
                spans = base_spans(text)
                base.append([dict(zip(names, s, strict=True)) for s in spans])
                more.append([dict(zip(found_names, c, strict=True)) for c in candidates(text, spans)])
            yield pa.StructArray.from_arrays([pa.array(base, span), pa.array(more, found)], names=["base", "candidates"])

    return F.arrow_udf(find, kind)(texts)


def reliable_patterns(found: DataFrame) -> DataFrame:
    """Patterns worth trusting, from rows of ``pattern``, ``instance`` and ``seed``.

    Every pattern with enough different seeds enters the graph. Its score is the mean of its instances' scores;
    that of an instance which is no seed is the best of its patterns' scores, damped by how few support it.
    """
    edges = found.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    enough = edges.where("seed").groupBy("pattern").count().where(F.col("count") >= LEAST_SEEDS).select("pattern")
    edges = materialize(edges.join(enough, "pattern"))
    known = F.when(F.col("seed"), SEED_SCORE)
    scored = edges.withColumn("score", F.coalesce(known, F.lit(0.0)))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("pattern_score"))
        instances = edges.join(patterns, "pattern").groupBy("instance").agg(
            F.max("pattern_score").alias("best"), F.sum("pattern_score").alias("support")
        )
        damped = F.col("best") * F.col("support") / (1 + F.col("support"))
        scored = edges.join(instances, "instance").withColumn("score", F.coalesce(known, damped)).drop("best", "support")
    return scored.groupBy("pattern").agg(F.avg("score").alias("score")).where(F.col("score") >= LEAST_SCORE)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``base`` and ``spans`` for every row.

    ``base`` holds the spans of the fixed patterns, ``spans`` also secrets and what learned contexts add: arrays of
    (kind, start, stop) in code points, ordered by kind as in ``KINDS`` and then by start. ``text_key`` is a
    hash of the id and the text, by which ``masked`` finds the spans again. A null text has none. Rows that
    repeat, or lack an id, keep a row each.
    """
    words = F.col(text).cast("string")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("text_key"), _find(words).alias("found"))
    rows = materialize(rows.select("doc_id", "text_key", "found.*").withColumn("row", F.monotonically_increasing_id()))
    listed = rows.select("row", F.inline("candidates"))
    patterns = reliable_patterns(listed.where("pattern <> ''").select("pattern", "instance", "seed"))
    fixed = rows.select("row", F.inline("base")).select("row", F.col("start").alias("known"))
    added = (
        listed.join(patterns, "pattern", "left").where("seed or score is not null")
        .join(fixed, (listed.row == fixed.row) & (listed.start == fixed.known), "left_anti")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct(F.lit(CONTEXT).alias("kind"), "start", "stop"))).alias("added"))
    )
    return rows.join(added, "row", "left").select(
        "doc_id", "text_key", "base", F.concat("base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>"))).alias("spans")
    )


def masked(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``docs`` with every span found in ``text`` replaced by its kind in angle brackets.

    Of overlapping spans, the first one names what all of them cover. Other columns stay as they are.
    """
    found = find_personal_data(docs, doc_id, text).where(F.size("spans") > 0)
    spans = stored(found.groupBy("text_key").agg(F.first("spans").alias("_spans")))

    def replace(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([mask_text(t.as_py(), s.as_py()) for t, s in zip(texts, lists, strict=True)], pa.string())

    # The document travels as one value, so that its columns may have any names.
    joined = docs.select(F.struct("*").alias("document"), F.xxhash64(doc_id, text).alias("text_key")).join(spans, "text_key", "left")
    shown = F.col("document").getField(text)
    hidden = F.when(F.col("_spans").isNull(), shown).otherwise(F.arrow_udf(replace, "string")(shown, F.col("_spans")))
    return joined.select(*(hidden.alias(c) if c == text else F.col("document").getField(c).alias(c) for c in docs.columns))


def mask_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    out, end = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["stop"])):
        if span["start"] >= end:
            out += [text[end : span["start"]], f"<{span['kind']}>"]
        end = max(end, span["stop"])
    return "".join([*out, text[end:]])
