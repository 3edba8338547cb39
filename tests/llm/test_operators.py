"""Each operator against a brute-force version, a round trip or planted cases, and on odd rows.

All texts, ids and secrets below are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from incimart.llm import (
    byte_bpe, jobs, language_id, language_model, lines, neighbours, packing, personal_data, quality, simhash, toxicity,
)
from incimart.llm.word_bpe import WordEncoder
from incimart.operators.components import connected
from incimart.session import materialize

SCHEMA = "doc_id long, text string, lang string, token_ids string, score string, start string, row string"


def vocabulary():
    return jobs.tokenizer_file("word_bpe_49k.json")


def words(n, seed, alphabet="abcdefghijklmnop"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(alphabet, k=r.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts, null ids, and columns named like results."""
    texts = [None, "", " \n\t", "one", "one", "é́ ß \x00 <|endoftext|> 日本語", "x" * 200_000, words(30_000, 1), words(60, 2) + "\n" + words(60, 2)]
    rows = [(i, t, "en" if i % 2 else None, "a", "b", "c", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None, None)], SCHEMA)


OPERATORS = {
    "pack": lambda d: packing.pack(d, vocabulary(), 2),
    "encode": lambda d: byte_bpe.encode(d, byte_bpe.read_rank_file(d.sparkSession, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))),
    "language": lambda d: language_id.identify(d, language_id.train(d)),
    "model": lambda d: language_model.score(d, F.col("doc_id") % 2 == 0),
    "lines": lines.without_repeated_lines,
    "personal": personal_data.find_personal_data,
    "mask": personal_data.masked,
    "quality": quality.judge,
    "simhash": simhash.near_duplicates,
    "toxicity": lambda d: toxicity.add_scores(d, toxicity.train(d.withColumn("toxic", F.lit(0)))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    result = OPERATORS[name](odd)
    rows = result.collect()
    if name == "pack":
        assert {r.doc_id for r in rows} == {*range(9), None}
    else:
        assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd.collect())
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_packed_windows_are_full_and_whole(spark):
    docs = spark.createDataFrame([(i, words(20 + 37 * i, i)) for i in range(60)], "doc_id long, text string")
    pieces = packing.pack(docs, vocabulary(), 2, window=256).collect()
    with open(vocabulary()) as file:
        encoder = WordEncoder(file.read())
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        expected = encoder.library.encode(text, add_special_tokens=False).ids + [2]
        assert [i for p in own for i in p.token_ids] == expected
        assert all(p.doc_tokens == len(expected) for p in own)
    sizes = Counter()
    for p in pieces:
        sizes[p.sequence_id] += p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes.values())


def test_fill_finds_the_best_sum():
    r = random.Random(5)
    for _ in range(100):
        counts = {r.randint(1, 30): r.randint(1, 3) for _ in range(5)}
        room, sums = r.randint(1, 80), {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fill(counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_byte_bpe_round_trip(spark, odd):
    ranks = byte_bpe.read_rank_file(spark, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    whole: tiktoken.Encoding = byte_bpe._encoding(ranks.value, byte_bpe.SPLIT_PATTERN)
    for r in byte_bpe.decode(byte_bpe.encode(odd, ranks), ranks).collect():
        assert bytes(r.decoded).decode() == (r.text or "")
        assert r.token_ids == whole.encode_ordinary(r.text or "")


def test_languages_are_told_apart_on_unseen_texts(spark):
    rows = [(i, words(40, i, "abcdefg" if i % 2 else "defghijk"), "xx" if i % 2 else "yy") for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, "12 34", "xx")], "doc_id long, text string, lang string")
    found = language_id.identify(docs.where("doc_id >= 40"), language_id.train(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == ("und" if r.doc_id == 80 else r.lang) and 0 <= r.score <= 1 for r in found)


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(600, 16))
    x[300:340] = x[7]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        best = sorted((-round(float(s), 12), i) for i, s in enumerate(unit @ unit[q]) if i != q)[:5]
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == q)
        assert [k for k, _ in own] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in own} & {i for _, i in best})
    assert hits >= 0.9 * 60
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).collect() == []


def test_repeated_lines_keep_their_first_occurrence(spark):
    long, short = words(60, 1), "all rights reserved"
    near = long.replace(long.split()[30], "changed")
    docs = spark.createDataFrame(
        [(1, f"{long}\n{short}\n{words(50, 2)}"), (2, f"{short}\n{long.upper()}\n{words(50, 3)}"), (3, words(50, 4)), (4, long)],
        "doc_id long, text string",
    )
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert found == {1: f"{long}\n{short}\n{words(50, 2)}", 2: words(50, 3), 3: words(50, 4), 4: ""}
    similar = spark.createDataFrame([(long, near, long[::-1])], "a string, b string, c string")
    assert similar.select(lines.edit_similarity(F.col("a"), F.col("b")) > 0.8, lines.edit_similarity(F.col("a"), F.col("c")) > 0.8).first()[:] == (True, False)


def word_similarity(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return 1 - row[-1] / max(len(a), len(b))


def altered(text, edits, seed):
    """The text with so many words replaced, inserted or taken out."""
    r, found = random.Random(seed), text.split()
    for k in range(edits):
        at = r.randrange(len(found))
        found[at : at + r.randint(0, 1)] = [words(1, f"{seed} {k}")] if r.random() < 0.7 else []
    return " ".join(found)


def line_groups(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("text_key", F.col("doc_id"))
    hashed = materialize(lines.hashed_lines(docs))
    ids = {r.line: r.doc_id for r in hashed.collect()}
    return {ids[r.node]: ids[r.root] for r in lines.similar_groups(hashed).collect()}


def test_altered_lines_are_found(spark):
    texts = [words(10 + i % 70, i) for i in range(400)]
    changed = [altered(t, random.Random(i).randint(1, len(t.split()) // 5), i) for i, t in enumerate(texts)]
    similar = {i for i, (a, b) in enumerate(zip(texts, changed)) if len(b.split()) >= 10 and word_similarity(a.split(), b.split()) >= 0.8}
    groups = line_groups(spark, texts + changed)
    found = {i for i in range(400) if i in groups and groups[i] == groups.get(400 + i)}
    assert len(similar) > 350 and len(found & similar) >= 0.95 * len(similar) and found <= similar


def test_similar_lines_far_apart_in_a_bucket_are_linked(spark):
    # Chains: each line is like the one it was made from, but not like the first ones.
    texts = []
    for chain in range(4):
        texts.append(words(40, chain))
        for i in range(14):
            texts.append(altered(texts[-1], 3, 100 * chain + i))
    split = [t.split() for t in texts]
    expected = [*range(len(texts))]
    linked = [(i, j) for i in expected for j in range(i) if word_similarity(split[i], split[j]) >= 0.8]
    for _ in texts:
        for i, j in linked:
            expected[i] = expected[j] = min(expected[i], expected[j])
    groups = line_groups(spark, texts)
    found = {(i, j) for i in range(len(texts)) for j in range(i) if groups.get(i, i) == groups.get(j, j)}
    assert found == {(i, j) for i in range(len(texts)) for j in range(i) if expected[i] == expected[j]}


def test_only_similar_pairs_leave_a_bucket_of_many_groups(spark, monkeypatch):
    # All lines share one bucket and are unlike each other, so every pair in it must be looked at.
    def one_bucket(found):
        return found.select(F.lit(1).alias("bucket"), "line").distinct()

    written = []
    monkeypatch.setattr(lines, "_bucketed", one_bucket)
    monkeypatch.setattr(lines, "stored", lambda df: written.append(materialize(df)) or written[-1])
    texts = [words(20, i) for i in range(60)]
    groups = line_groups(spark, [*texts, altered(texts[7], 2, 1)])
    assert set(groups) == {7, 60} and groups[7] == groups[60]
    assert max(df.count() for df in written) <= 2 * 61


def test_long_lines_with_an_added_passage_are_similar(spark):
    text = words(3000, 1)
    docs = spark.createDataFrame([(1, text), (2, f"{words(120, 2)} {text}"), (3, words(3000, 3))], "doc_id long, text string")
    assert [r.text for r in lines.without_repeated_lines(docs).orderBy("doc_id").collect()] == [text, "", words(3000, 3)]


def test_very_long_lines_are_compared_by_all_words(spark):
    text = words(14_990, 1)
    docs = spark.createDataFrame([(1, text), (2, f"{text} {words(20, 2)}"), (3, words(15_010, 3))], "doc_id long, text string")
    assert [r.text for r in lines.without_repeated_lines(docs).orderBy("doc_id").collect()] == [text, "", words(15_010, 3)]


def test_fingerprints_and_components_match_brute_force(spark):
    texts = [words(80, i % 12) + (" more" if i % 5 == 0 else "") for i in range(40)] + ["", "one two"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    prints = []
    for text in texts:
        found = text.split()
        shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = [*range(len(texts))]
    for _ in texts:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    for r in simhash.near_duplicates(docs).collect():
        assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], group[r.doc_id])


def test_close_fingerprints_are_never_missed(spark):
    r = random.Random(2)
    values = {r.getrandbits(64) for _ in range(50)}
    values |= {v ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for v in [*values]}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert {(x.a, x.b) for x in found} == expected


def test_one_document_of_each_group_of_copies_stays(spark):
    a, b, c = (words(60, i) for i in range(3))
    rows = [(1, a), (1, a), (2, a), (5, b), (7, b), (7, c), (None, words(60, 4)), (None, words(60, 4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r[:] for r in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    assert Counter(found) == Counter([(1, a), (5, b), (7, c), (None, words(60, 4))])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected(links).collect()}
    assert roots == {i: 0 for i in range(101)} | {400: 400, 500: 400}


def test_fixed_patterns_match_their_definition():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    r = random.Random(9)
    for _ in range(3000):
        text = "".join(r.choices("a@.+- ()0123456789", k=r.randint(1, 60)))
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                if kind == "ip" and any(int(p) > 255 for p in m.group().split(".")):
                    continue
                if kind == "card" and not (16 <= len(digits) <= 19 and personal_data._luhn(digits)):
                    continue
                if kind == "phone" and not 8 <= len(digits) <= 15:
                    continue
                expected.append((kind, *m.span()))
        assert personal_data.base_spans(text) == expected


def test_learned_context_finds_an_unseen_secret(spark):
    r = random.Random(4)
    rows = [(i, f'{words(9, i)} api key = "{r.getrandbits(160):040x}" {words(5, i + 50)}') for i in range(20)]
    docs = spark.createDataFrame([*rows, (99, f'{words(9, 98)} api key = "QX-7781-ZZ-0042" end')], "doc_id long, text string")
    hidden = {x.doc_id: x.text for x in personal_data.masked(docs).collect()}
    assert "0042" not in hidden[99] and hidden[99].endswith("end")


def test_interpolated_model_beats_the_base_on_unseen_texts(spark):
    phrases = ["the cat sat on the mat", "a dog ran to the park", "we went home by the sea"]
    docs = spark.createDataFrame([(i, " ".join(random.Random(i).choices(phrases, k=20))) for i in range(200)], "doc_id long, text string")
    unseen = language_model.score(docs, F.col("doc_id") < 150).where("doc_id >= 150").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > 0.8 * unseen[1] and unseen[0] < 0


def test_interpolated_model_tells_rare_words_apart(spark):
    # Of 2,000 pairs of made-up words, the second always follows the first.
    texts = [" ".join(f"a{k} b{k}" for k in random.Random(i).choices(range(2000), k=80)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    unseen = language_model.score(docs, F.col("doc_id") < 250).where("doc_id >= 250").agg(F.sum("score"), F.sum("base_score")).first()
    assert 0 > unseen[0] > 0.65 * unseen[1]


def test_scores_do_not_depend_on_how_texts_are_divided(spark):
    docs = spark.createDataFrame([(i, words(200, i % 70, "abc")) for i in range(100)], "doc_id long, text string")
    whole, divided = ({r.doc_id: r for r in language_model.score(d, F.col("doc_id") % 5 > 0).collect()} for d in (docs.coalesce(1), docs.repartition(7)))
    assert whole.keys() == divided.keys()
    for i, r in whole.items():
        assert r[1:3] == divided[i][1:3] and r[3:5] == pytest.approx(divided[i][3:5], rel=1e-9)


def test_counting_pairs_moves_less_than_the_texts(spark):
    docs = spark.createDataFrame([(i, words(50_000, i)) for i in range(4)], "doc_id long, text string").coalesce(1)
    rows = docs.select(F.col("doc_id").alias("row"), "doc_id", "text", F.lit(True).alias("counts"), F.lit(False).alias("deleted"))
    totals = language_model.total_counts(language_model.text_blocks(rows))
    moved = totals.agg(F.sum(F.octet_length("n"))).first()[0]
    asked = language_model._asked(language_model.text_blocks(rows)).agg(F.sum(F.octet_length("keys") + F.octet_length("n"))).first()[0]
    assert asked + moved < 3 * docs.agg(F.sum(F.octet_length("text"))).first()[0]


def test_quality_counts_and_verdicts(spark):
    good = [(i, "\n".join(words(40, 10 * i + j) for j in range(3))) for i in range(60)]
    bad = [(100 + i, " ".join(f"{w}###" for w in words(90, 900 + i).split())) for i in range(5)] + [(200, words(3, 1) + "\n" + words(3, 1))]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame([*good, *bad], "doc_id long, text string")).collect()}
    assert all(found[i].kept for i, _ in good) and not any(found[i].kept for i, _ in bad)
    assert (found[200].n_words, found[200].n_dup_lines, found[200].n_repeat_words, found[200].base_failed) == (6, 1, 6, True)


def test_misspelled_terms_match_brute_force():
    terms = ["worthless", "moron", "bad"]
    matcher = toxicity.TermMatcher(terms)

    def near(a, b):
        row = [*range(len(b) + 1)]
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    r = random.Random(8)
    for _ in range(5000):
        word = [*r.choice(terms)]
        for _ in range(r.randint(0, 2)):
            at = r.randrange(len(word) + 1)
            word[at : at + r.randint(0, 1)] = r.choices("wormbad", k=r.randint(0, 2))
        word = "".join(word) or "x"
        expected = word in terms or len(word) >= 5 and any(len(t) >= 5 and near(word, t) <= 1 for t in terms)
        assert bool(matcher[word]) == expected, word


def test_quoted_terms_are_not_abuse():
    model = toxicity.ToxicityModel({"moron": 5.0})
    assert model.score("you moron") > 0.3 > model.score('he said "moron" is rude') and model.score("") < 0.3
