"""Prepare a corpus for training: drop toxic texts, repeated lines and copies, hide personal data, pack tokens.

``run`` applies the stages to the ``documents`` table of a folder, one after another. Each stage's result is
written as Parquet to the shared folder and read by the next one, so that a lost executor costs no more than
the stage at hand. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.llm import jobs, lines, packing, personal_data, simhash, toxicity
from incimart.session import new_run_folder, stored


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score, learned from the table ``labels``, is 0.3 or more."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # The document travels as one value, so that its columns may have any names.
    scored = toxicity.add_scores(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.where(F.col("score") < jobs.TOXIC_SCORE).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of all documents but the first that holds them."""
    return _with_length(lines.without_repeated_lines(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, a missing id first.

    Ids may repeat or be missing, so a document is known by its id and text.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key")
    keyed = docs.select(F.struct("*").alias("document"), key)
    groups = simhash.near_duplicates(docs.select(key, "text"), doc_id="key").groupBy("doc_id", "component_id").agg(F.count("*").alias("n"))
    groups = stored(groups.select(F.col("doc_id").alias("key"), (F.col("doc_id") == F.col("component_id")).alias("first"), "n"))
    single = keyed.join(groups.where("not first or n > 1").select("key"), "key", "left_anti")
    repeated = keyed.join(groups.where("first and n > 1").select("key"), "key", "left_semi").dropDuplicates(["key"])
    return single.select("document.*").union(repeated.select("document.*"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind in angle brackets."""
    return _with_length(personal_data.masked(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of at most 4096."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces of the last one."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
