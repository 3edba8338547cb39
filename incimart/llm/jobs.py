"""Jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.llm import (
    byte_bpe,
    collocations,
    language_id,
    language_model,
    lines,
    main_text,
    neighbours,
    packing,
    personal_data,
    quality,
    simhash,
    toxicity,
    whitening,
)
from incimart.llm.arrays import ids_as_bytes
from incimart.llm.texts import bounded_sample

END_ID = 2
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 4096, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32(ids_as_bytes(F.col("token_ids"))).alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again, with digests of both results."""
    ranks = byte_bpe.read_rank_file(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.encode_and_decode(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("token_bytes") / byte_bpe.ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", (_fold("doc_id", 4) == 2).alias("held_out"))
    known = docs.where(~F.col("held_out") & F.col("lang").isNotNull())
    model = language_id.train(bounded_sample(known, F.col("doc_id"), language_id.TRAINING_TEXTS))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from the labelled documents of three of four folds.

    The bounded sample of labels is sent to all tasks, so that no text is moved to meet its label.
    """
    marked = labels.where((_fold("doc_id", 4) != 2) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = bounded_sample(marked, F.col("doc_id"), toxicity.TRAINING_TEXTS)
    return toxicity.train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and mark those at 0.3 or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.add_scores(docs, toxicity_model(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model learned from four fifths of them."""
    scores = language_model.score(_table(spark, folder, "documents"), _fold("doc_id", 5) != 1)
    return scores.select(
        "doc_id", (_fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of every document by weighed rules."""
    judged = quality.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"
    )


def _joined(spans: str) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")))
    return F.array_join(parts, ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data and secrets in every document, with counts and a digest of the fixed patterns' spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    digest = F.sha2(_joined("base"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _joined("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Take lines that repeat, exactly or nearly, out of all documents but the first that holds them."""
    return lines.without_repeated_lines(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = main_text.add_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten every embedding along the four largest principal components."""
    return whitening.whiten(_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest phrases of each language in all documents."""
    return collocations.collocations(_table(spark, folder, "documents").select("text", "lang"))
