"""Phrases against a count in plain Python, on texts of made-up words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from incimart.llm import collocations


def by_hand(rows, least, top):
    counts, sizes, found = defaultdict(Counter), Counter(), set()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, seen in counts.items():
        often = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * seen[p[i : i + n]]}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        found |= {(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])}
    return found


def texts():
    r = random.Random(3)
    names = ["Ab", "ab", "c", "dé", "É", "x y", "of the", "New\tYork", "a.b", "?", "日本", "\x0b", "\x00", "d e"]
    rows = [(" ".join(r.choices(names, k=r.randint(0, 60))), r.choice(["en", "de", None])) for _ in range(300)]
    return [*rows, rows[0], rows[0], (None, "en"), ("", None), ("same words here again " * 500, "fr")]


def test_phrases_match_a_plain_count(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = {tuple(r) for r in collocations.collocations(docs, top=40, least=5).collect()}
    assert found == by_hand(rows, 5, 40) and len(found) > 60


def test_colliding_hashes_are_told_apart_by_text(monkeypatch):
    plain = collocations.mixed
    monkeypatch.setattr(collocations, "mixed", lambda h: plain(h) & np.uint64(3 << 62))  # four different hashes in all
    words = random.Random(1).choices(["a", "b", "cc", "dd", "é", "e" * 9], k=2000)
    found = collocations.Slice(" ".join(words).encode(), "x")
    counts = Counter()
    for n in (1, 2, 3):
        for phrase, count in found.phrases(n, *found.runs(n), found.word_ids()):
            counts[phrase.decode()] += count
    assert counts == Counter(" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))


def test_long_texts_are_cut_between_pieces(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(collocations, "SLICE_BYTES", 50)
    text = "one two. " * 30 + "a very long piece without any end " * 5 + "\nthree"
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array([text.encode(), b"four"])], names=["lang", "text"])
    found = [" ".join(s.data[a:b].decode() for a, b in zip(s.starts, s.ends, strict=True)) for _, s in collocations.slices(batch)]
    assert len(found) > 5 and " ".join(found).split() == text.replace(".", "").split() + ["four"]


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
