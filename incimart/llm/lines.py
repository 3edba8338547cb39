"""Removal of lines that repeat, exactly or nearly, within and across documents.

Exact repeats are grouped by hash, whatever their length. To find near repeats, each line gets the smallest hashes
of its words under several orders. Lines that agree in a few of them meet in a bucket, and there the edit distance of
their words alone decides. Of every connected group of lines, one occurrence stays: the first by document id and position.
Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incimart.operators.components import connected
from incimart.session import materialize, stored

# Shorter lines only count as repeats if they are equal: in a few words, one other word makes another statement.
LEAST_WORDS = 10
LEAST_SIMILARITY = 0.8
# A bucket takes one order from each of four sets. Any two buckets share one order at most, as ORDERS is a prime.
ORDERS = 5
# Words up to this length are in most lines and tell little, so they are rarely the smallest.
SHORT_WORD = 4
# Characters that stand for words: from here on, all have four hexadecimal digits in UTF-16. Odd ones are long words.
FIRST_SYMBOL, SYMBOL_PAIRS = 0x1000, 25_600
# Signatures are kept in this form, which takes a third less room than Spark's strings.
SYMBOL_BYTES = "UTF-16BE"


def _signature(words: Column) -> Column:
    """One character for each word, chosen by its hash, so that an edit distance of characters counts words."""

    def code(word: Column) -> Column:
        is_long = F.when(F.length(word) > SHORT_WORD, 1).otherwise(0)
        return F.hex(F.pmod(F.hash(word), F.lit(SYMBOL_PAIRS)) * 2 + is_long + FIRST_SYMBOL)

    return F.unhex(F.array_join(F.transform(words, code), ""))


def hashed_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per line of ``doc_id``, ``text_key`` and ``text`` that holds a word.

    Columns: ``doc_id``, ``text_key``, ``place``, ``line`` (hash of the lower-cased line) and ``signature``, a
    character for each word in ``SYMBOL_BYTES``, null for lines of fewer than ``least_words``.
    """
    lines = docs.select("doc_id", "text_key", F.posexplode(F.split(F.lower("text"), "\n")).alias("place", "words"))
    lines = lines.withColumn("words", F.array_remove(F.split("words", r"[\x20\x09-\x0D]+"), ""))
    hashed = lines.select(
        "doc_id", "text_key", "place", F.when(F.size("words") > 0, F.xxhash64("words")).alias("line"),
        F.when(F.size("words") >= least_words, _signature(F.col("words"))).alias("signature"),
    )
    return hashed


def edit_similarity(a: Column, b: Column, least: float = LEAST_SIMILARITY) -> Column:
    """1 less the edit distance of two strings by the longer one's length, or 0 if that is under ``least``.

    The search for a small distance is much shorter, so it comes first.
    """
    longer = F.greatest(F.length(a), F.length(b))
    most = F.floor(longer * (1 - least) + 1e-6).cast("int")

    def distance(limit: Column) -> Column:
        return F.nullif(F.call_function("levenshtein", a, b, limit), F.lit(-1))

    tried = [distance(F.floor(most / part).cast("int")) for part in (64, 8)]
    return F.coalesce(1 - F.coalesce(*tried, distance(most)) / longer, F.lit(0.0))


def _bucketed(lines: DataFrame) -> DataFrame:
    """The buckets of each different line: ``bucket`` and ``line``.

    Smallest hashes and buckets are cut to the bits that they need, as there are many of them to a line.
    """
    words = lines.select("line", F.explode(F.split(F.decode("signature", SYMBOL_BYTES), "")).alias("word")).where("word <> ''")
    hashed = [F.shiftrightunsigned(F.xxhash64("word", F.lit(s)), 33).cast("int").alias(f"h{s}") for s in range(4)]
    words = words.select("line", F.when(F.ascii("word") % 2 == 1, 4).otherwise(1).alias("shift"), *hashed)

    def smallest(s: int, order: int) -> Column:
        turned = F.col(f"h{s}").bitwiseXOR(F.lit(order * 2**31 // ORDERS))
        return F.min(F.call_function("shiftrightunsigned", turned, F.col("shift"))).alias(f"m{s}_{order}")

    least = words.groupBy("line").agg(*(smallest(s, order) for s in range(4) for order in range(ORDERS)))
    keys = [
        F.xxhash64(F.lit(x * ORDERS + y), f"m0_{x}", f"m1_{y}", f"m2_{(x + y) % ORDERS}", f"m3_{(x + 2 * y) % ORDERS}")
        for x in range(ORDERS) for y in range(ORDERS)
    ]
    return least.select(F.explode(F.array(*keys)).alias("bucket"), "line").withColumn("bucket", F.shiftrightunsigned("bucket", 24))


def _signatures(members: DataFrame, lines: DataFrame) -> DataFrame:
    """``line`` and ``signature``, as a string, of the lines that ``members`` names.

    Both lists are stored, so that Spark knows how small they are and leaves the signatures of all others in place.
    """
    found = stored(lines.select("line", "signature").join(stored(members.distinct()), "line").distinct())
    return found.withColumn("signature", F.decode("signature", SYMBOL_BYTES))


def _are_similar(a: str, b: str, similarity: float) -> Column:
    return edit_similarity(F.col(a), F.col(b), similarity) >= similarity - 1e-6


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of lines whose words are similar enough."""
    pairs = stored(pairs.distinct())
    details = _signatures(pairs.select(F.col("a").alias("line")).union(pairs.select("b")), lines)
    compared = pairs.join(details.toDF("a", "signature_a"), "a").join(details.toDF("b", "signature_b"), "b")
    return compared.where(_are_similar("signature_a", "signature_b", similarity)).select("a", "b")


def similar_groups(lines: DataFrame, similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Connected groups of similar lines: ``node`` and ``root``, from rows of ``line`` and ``signature``, which may repeat.

    Each line is first compared with one other only: of the first lines of its buckets, the smallest. This joins most
    groups, however many copies they have. In buckets that still hold several groups, each line is then compared with
    its neighbour of another group, and in those left after that, all pairs of lines from different groups are. Those
    buckets hold their lines' signatures, so that only similar pairs leave them.
    """
    order = Window.partitionBy("bucket").orderBy("line")
    met = _bucketed(lines.where("signature is not null")).select(
        "*", F.first("line").over(order).alias("first"), F.lead("line").over(order).alias("next")
    )
    met = materialize(met.where("first <> line or next is not null").drop("next"))
    found = _verified(met.where("first <> line").groupBy("line").agg(F.min("first")).toDF("a", "b"), lines, similarity)
    groups = stored(connected(found))

    def divided() -> DataFrame:
        """The lines of buckets with several groups: ``bucket``, ``line`` and ``root``."""
        rooted = met.select("bucket", "line").join(groups, F.col("line") == F.col("node"), "left").select("bucket", "line", F.coalesce("root", "line").alias("root"))
        several = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        return rooted.join(several.select("bucket"), "bucket")

    def joined(similar: DataFrame) -> DataFrame:
        """The groups after these pairs of similar lines are linked too."""
        further = stored(similar)
        return groups if further.isEmpty() else stored(connected(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(further)))

    beside = Window.partitionBy("bucket").orderBy("root", "line")
    neighbours = divided().select("line", "root", F.lag("line").over(beside).alias("b"), F.lag("root").over(beside).alias("other"))
    groups = joined(_verified(neighbours.where("root <> other").select(F.col("line").alias("a"), "b"), lines, similarity))
    rest = stored(divided())
    rest = rest.join(_signatures(rest.select("line"), lines), "line")
    a, b = rest.alias("a"), rest.alias("b")
    apart = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.line") < F.col("b.line")) & (F.col("a.root") != F.col("b.root"))
    similar = a.join(b, apart & _are_similar("a.signature", "b.signature", similarity))
    return joined(similar.select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct())


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``docs`` with repeated lines taken out of ``text``; other columns stay as they are.

    Lines of fewer than ``least_words`` words go only if they repeat exactly, and blank lines stay. Null texts stay
    null, and no document is dropped, even if all its lines go. Rows that repeat both id and text count as one
    document and lose the same lines.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text)).alias("text_key")
    lines = stored(
        hashed_lines(docs.select(F.col(doc_id).alias("doc_id"), key, F.col(text).cast("string").alias("text")), least_words)
    ).where("line is not null")
    occurrence = F.struct("doc_id", "place", "text_key")
    groups = similar_groups(lines)
    distinct = materialize(lines.groupBy("line").agg(F.min(occurrence).alias("first"), F.count("*").alias("n")))
    grouped = distinct.join(groups, distinct.line == groups.node, "left").where("n > 1 or root is not null")
    grouped = stored(grouped.select("line", "first", F.coalesce("root", "line").alias("root")))
    kept = grouped.groupBy("root").agg(F.min("first").alias("kept"))
    kept = stored(grouped.join(kept, "root").select("line", "kept"))
    repeated = lines.join(kept, "line").where(occurrence != F.col("kept"))
    # Stored, its size is known, so that texts stay where they are while it is small.
    dropped = stored(repeated.groupBy("text_key").agg(F.collect_set("place").alias("_dropped")))

    # The document travels as one value, so that its columns may have any names.
    joined = docs.select(F.struct("*").alias("document"), key).join(dropped, "text_key", "left")
    kept_text = F.col("document").getField(text)
    parts = F.split(kept_text, "\n")
    staying = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_dropped")
    rest = F.transform(F.array(parts), lambda p: F.array_join(F.transform(staying, lambda i: F.get(p, i)), "\n"))[0]
    left = F.when(F.col("_dropped").isNull(), kept_text).otherwise(rest)
    return joined.select(*(left.alias(c) if c == text else F.col("document").getField(c).alias(c) for c in docs.columns))
