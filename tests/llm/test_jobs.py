"""The jobs over a folder of tables, each column against plain Python, and the stages of the corpus pipeline.

All texts, names and numbers are made up for the tests.
"""

import base64
import hashlib
import math
import random
import re
import struct
import zlib
from collections import Counter

import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from incimart.llm import byte_bpe, jobs

SPACE = "[\x20\x09-\x0d]+"


def words(r, n, alphabet):
    return " ".join("".join(r.choices(alphabet, k=r.randint(2, 8))) for _ in range(n))


def texts():
    r = random.Random(7)
    rows = []
    for i in range(240):
        lang, alphabet = [("en", "abcdefgh "), ("de", "mnopqrst")][i % 2]
        text = "\n".join(words(r, r.randint(5, 40), alphabet) for _ in range(r.randint(1, 4)))
        toxic = i % 6 == 0
        rows.append([i, f"{text}\nyou are a {r.choice(['grobnix', 'snarfoid'])} really" if toxic else text, lang, int(toxic)])
    rows[3][1], rows[4][1], rows[5][1] = None, "", " \n\t"
    rows[8][1] = "Write to Ann.B@mail.example.org or +54 11 5555-0199, 10.0.0.255, card 4111 1111 1111 1111. " + rows[8][1]
    rows[10][1] = rows[12][1] = "the same words again and again\n" * 5 + rows[14][1]
    return rows


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, rows = str(tmp_path_factory.mktemp("corpus")), texts()
    docs = spark.createDataFrame([(i, t, lang, "s", None if t is None else len(t)) for i, t, lang, _ in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, *_, toxic in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: t or "" for i, t, *_ in rows}, {i: (lang, toxic) for i, _, lang, toxic in rows}


def fold(i, n):
    return zlib.crc32(str(i).encode()) % n


def results(df):
    found = {r.doc_id: r for r in df.collect()}
    assert len(found) == 240
    return found


def test_pieces_hold_every_token_once(spark, corpus):
    folder, docs, _ = corpus
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in docs.items()}
    seen, sequences = Counter(), {}
    for r in jobs.packed_documents(spark, folder).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert len(piece) == r.length > 0 and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)) and r.doc_tokens == len(ids[r.doc_id])
        seen.update((r.doc_id, k) for k in range(r.start, r.start + r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == Counter((i, k) for i, x in ids.items() for k in range(len(x)))
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *parts], parts, strict=False)) and sum(parts[-1]) <= 4096


def test_byte_level_ids_equal_the_library(spark, corpus):
    folder, docs, _ = corpus
    with open(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, r in results(jobs.encoded_documents(spark, folder)).items():
        ids = encoding.encode_ordinary(docs[i])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(docs[i].encode()).hexdigest()


def test_spans_of_fixed_patterns(spark, corpus):
    folder, docs, _ = corpus
    found = results(jobs.personal_data_spans(spark, folder))
    spans = []
    for kind, value in (("email", "Ann.B@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+54 11 5555-0199")):
        at = docs[8].index(value)
        spans.append(f"{kind}:{at}:{at + len(value)}")
    r = found[8]
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) == (1, 1, 1, 1, ",".join(spans)) and r.n_spans == 4
    assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest() and found[3].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_languages_of_held_out_texts(spark, corpus):
    folder, docs, truth = corpus
    for i, r in results(jobs.document_languages(spark, folder)).items():
        assert r.held_out == (fold(i, 4) == 2) and 0 <= r.score <= 1
        assert r.lang_pred == (truth[i][0] if re.search("[a-z]", docs[i]) else "und")


def test_toxic_texts(spark, corpus):
    folder, _, truth = corpus
    found = results(jobs.toxic_documents(spark, folder))
    assert all(r.predicted == (r.score >= 0.3) and r.held_out == (fold(i, 4) == 2) for i, r in found.items())
    assert sum(r.predicted == truth[i][1] for i, r in found.items() if r.held_out) >= 0.95 * sum(r.held_out for r in found.values())


def test_base_scores_match_a_plain_count(spark, corpus):
    folder, docs, _ = corpus
    tokens = {i: [*(w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), t)) if w), None] for i, t in docs.items()}
    counts = Counter(w for i, x in tokens.items() if fold(i, 5) != 1 for w in x)
    total, distinct = sum(counts.values()), len(counts)
    for i, r in results(jobs.scored_documents(spark, folder)).items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 5) == 1, len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_quality_counts_match_a_plain_count(spark, corpus):
    folder, docs, _ = corpus
    for i, r in results(jobs.judged_documents(spark, folder)).items():
        found = [w for w in re.split(SPACE, docs[i]) if w]
        lines = docs[i].split("\n")
        windows = Counter(tuple(found[k : k + 3]) for k in range(len(found) - 2))
        repeated = {k + j for k in range(len(found) - 2) if windows[tuple(found[k : k + 3])] > 1 for j in range(3)}
        duplicates = sum(bool(re.sub(SPACE, "", x)) and x in lines[:k] for k, x in enumerate(lines))
        expected = (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", docs[i])), duplicates, len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, i
        assert r.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found)) and not (r.kept and r.base_failed)


CLASHES = {"text_key": "a", "_key": "b", "_toxicity": "c", "_guess": "d", "document": "e", "key": "f", "score": "g", "line": "h", "_spans": "i", "_dropped": "j"}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns_of_any_name_and_odd_rows(spark, corpus, name):
    folder, *_ = corpus
    r = random.Random(1)
    rows = [None, "", "one", "one", words(r, 80, "abcdef"), words(r, 5000, "ghijkl"), f"key 0.0.0.1 {words(r, 60, 'mnop')}"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)
    docs = spark.createDataFrame([(i if i else None, t, "en", "s", 0, *CLASHES.values()) for i, t in enumerate(rows)], schema)
    stage = dict(corpus_pipeline.STAGES)[name]
    found = stage(spark, docs, folder)
    kept = found.collect()
    if name == "packing":
        assert {x.doc_id for x in kept} == {None, *range(1, len(rows))}
    else:
        assert found.columns == docs.columns and all(x[c] == v for x in kept for c, v in CLASHES.items())
        assert {x.doc_id for x in kept} >= {4, 5, 6} and stage(spark, docs.limit(0), folder).count() == 0


def test_pipeline_drops_what_its_stages_reject(spark, corpus):
    folder, docs, truth = corpus
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    plain = {i for i in docs if not truth[i][1] and i > 14}
    assert len(left & plain) == len(plain) and not any(truth[i][1] for i in left if i > 14)
