"""Text quality by weak supervision: rules vote or abstain, and their votes are weighed by learned accuracy.

All work on texts is done by built-in functions. Only the number of texts with each pattern of votes, a table
bounded by the number of rules, reaches the driver, where expectation-maximisation estimates how good and bad
texts are voted on.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incimart.session import materialize

BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SHORTEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEPT_FROM = 0.5
# Thresholds for a bad vote are far from ordinary text: at most this share of good texts gets one from a rule.
FALSE_ALARMS = 0.002
SMOOTHING = 1.0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use the result several times."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the array ``words``."""

    def covered(windows: Column) -> Column:
        # Sorted by window, equal ones are neighbours.
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            def place(x: Column, k: Column) -> Column:
                before, after = F.get(s, k - 1)["w"], F.get(s, k + 1)["w"]
                again = F.coalesce(x["w"] == before, F.lit(False)) | F.coalesce(x["w"] == after, F.lit(False))
                return F.when(again, F.array(x["i"], x["i"] + 1, x["i"] + 2)).otherwise(F.array().cast("array<int>"))

            return F.size(F.array_distinct(F.flatten(F.transform(s, place))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(placed, repeats))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return _let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(_let(windows(w), covered)))


def measures(text: Column) -> dict[str, Column]:
    """Counts that the rules look at. Words are what stands between ASCII white space."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANK_CHARS)) != "")
    per_word = _let(
        words,
        lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeated_words(w).alias("repeats")),
    )
    per_line = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeats")))
    return {
        "words": per_word, "lines": per_line,
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_exclaimed": F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
    }


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> list[Column]:
    """Votes of each rule on a row of counts: 1 for good text, -1 for bad, 0 to abstain."""
    n, chars, lines = F.col("n_words"), F.col("word_chars"), F.col("n_lines")
    return [
        _vote(n >= 100, n < SHORTEST_WORDS),
        _vote((chars >= 3 * n) & (chars <= 10 * n), (chars < 2 * n) | (chars > 15 * n)),
        _vote(F.col("n_symbols") * 100 <= n, F.col("n_symbols") * 10 > n),
        _vote(F.col("n_dup_lines") * 20 <= lines, (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") * 10 > 3 * lines)),
        _vote(F.col("n_repeat_words") * 10 <= n, F.col("n_repeat_words") * 10 > 3 * n),
        _vote(F.col("n_exclaimed") * 50 <= n, F.col("n_exclaimed") * 10 > n),
        _vote(n >= 6 * lines, n < 3 * lines),
    ]


def learn_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good text before any vote, and by rule the log-odds that each vote adds.

    ``patterns`` has each combination of votes with the number of texts. It starts from the belief that a text
    is good unless a rule says otherwise, as each rule knows another kind of bad text; then it alternates
    between how each class is voted on and the posterior of each pattern.
    """
    belief = {votes: 0.1 if -1 in votes else 0.95 for votes, _ in patterns}
    prior, odds = 0.0, []
    for _ in range(rounds):
        good = SMOOTHING + sum(n * belief[v] for v, n in patterns)
        bad = SMOOTHING + sum(n * (1 - belief[v]) for v, n in patterns)
        prior, odds = log(good / bad), []
        for rule in range(len(patterns[0][0]) if patterns else 0):
            held = {vote: [SMOOTHING, SMOOTHING] for vote in (-1, 0, 1)}
            for votes, n in patterns:
                held[votes[rule]][0] += n * belief[votes]
                held[votes[rule]][1] += n * (1 - belief[votes])
            held[-1][0] = min(held[-1][0], FALSE_ALARMS * good)
            odds.append({vote: log(g / good) - log(b / bad) for vote, (g, b) in held.items()} | {0: 0.0})
        for votes, _ in patterns:
            total = prior + sum(o[v] for o, v in zip(odds, votes, strict=True))
            belief[votes] = 1 / (1 + exp(-max(-500.0, min(500.0, total))))
    return prior, odds


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, the counts of every text, ``base_failed``, ``posterior`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves; they are never kept. Others are
    kept if the posterior probability of good text is at least one half. A null text has no words. Rows that
    repeat or lack an id are judged one by one.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), *(c.alias(name) for name, c in measures(F.col(text)).items()))
    counts = found.select(
        "doc_id",
        *(
            F.col(source).cast("long").alias(name)
            for name, source in {
                "n_words": "words.n", "word_chars": "words.chars", "n_symbols": "n_symbols", "n_dup_lines": "lines.repeats",
                "n_repeat_words": "words.repeats", "n_exclaimed": "n_exclaimed", "n_lines": "lines.n",
            }.items()
        ),
    )
    voted = materialize(counts.withColumn("votes", F.array(*rules())))
    prior, odds = learn_votes([(tuple(r["votes"]), r["count"]) for r in voted.groupBy("votes").count().collect()])
    total = F.lit(prior)
    for rule, adds in enumerate(odds):
        vote = F.col("votes")[rule]
        total += F.when(vote == 1, adds[1]).when(vote == -1, adds[-1]).otherwise(0.0)
    failed = (F.col("n_words") < SHORTEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        voted.withColumn("base_failed", failed)
        .withColumn("posterior", 1 / (1 + F.exp(-total)))
        .withColumn("kept", ~failed & (F.col("posterior") >= KEPT_FROM))
        .drop("votes")
    )
