"""Ingest extract lines into the consolidated extract as they arrive.

The job is a Structured Streaming query from a folder of arriving extract files to a Parquet table.
The file source records which files each micro-batch took and the file sink records which batches
it committed, both in the checkpoint folder, so a query stopped part-way resumes where it stopped:
no line is lost and none is written twice. Lines are copied as text, byte for byte, with all their columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incimart.sources.extracts import CSV_TEXT_OPTIONS
from incimart.sources.tables import RAW_COLUMNS, RAW_SCHEMA


def _unknown_fields(spark: SparkSession, source_dir: str, file_glob: str | None, fmt: str) -> list[T.StructField]:
    """Fields of the Parquet files present that the raw schema lacks; none if there is no file yet."""
    if fmt != "parquet":
        return []
    reader = spark.read.option("mergeSchema", True)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    try:
        found = reader.parquet(source_dir).schema
    except AnalysisException as error:
        if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            return []
        raise
    return [f for f in found if f.name not in RAW_COLUMNS]


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming query and return it; with ``available_now`` it stops once every file
    present at the start has been ingested."""
    unknown = _unknown_fields(spark, source_dir, file_glob, fmt)
    reader = spark.readStream.schema(T.StructType([*RAW_SCHEMA, *unknown])).format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, **CSV_TEXT_OPTIONS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(source_dir).select(*RAW_COLUMNS, *(F.col(f"`{f.name}`").cast("string").alias(f.name) for f in unknown))
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(table_dir)


def ingest_extracts_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every line available now and return the consolidated table."""
    query = start_ingest(spark, source_dir, table_dir, checkpoint_dir, file_glob, fmt, max_files_per_trigger)
    query.awaitTermination()
    unknown = [T.StructField(f.name, T.StringType()) for f in _unknown_fields(spark, source_dir, file_glob, fmt)]
    return spark.read.schema(T.StructType([*RAW_SCHEMA, *unknown])).parquet(table_dir)


def current_folder(spark: SparkSession, source: str, place: str) -> str:
    """The folder under ``place`` for the table and progress of a stream over the Parquet files at ``source``.

    A file stream takes a file that was replaced under the same name for one that it has seen. So the name, size and
    time of each file are recorded, and once a recorded file has changed, the table starts anew in another folder.
    """
    schema = "file string, size long, changed timestamp, edition int"
    found = spark.read.parquet(source).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_modification_time").alias("changed")
    ).distinct()
    try:
        known = spark.read.schema(schema).parquet(f"{place}/_files")
    except AnalysisException:
        known = spark.createDataFrame([], schema)
    edition = known.agg(F.coalesce(F.max("edition"), F.lit(0))).first()[0]
    known = known.where(F.col("edition") == edition).drop("edition")
    replaced = found.join(known.select("file"), "file", "left_semi").exceptAll(known)
    edition += not replaced.isEmpty()
    new = found if not replaced.isEmpty() else found.join(known, "file", "left_anti")
    new.withColumn("edition", F.lit(edition)).write.mode("append").parquet(f"{place}/_files")
    return f"{place}/{edition}"
