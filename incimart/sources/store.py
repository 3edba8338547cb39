"""Publishing output tables whole or not at all.

Every publish writes a new folder ``<root>/<table>/<run>-<attempt>``; nothing is overwritten or
deleted. Only after the data is committed does a one-row manifest record (itself a committed
Spark write) make that folder the table's current version. A job stopped part-way therefore
leaves either no record or a complete table, and a restart of the same run skips the tables it
already recorded, so no table ever holds rows twice or rows of an unfinished run.

A table can also grow: appended rows go to a folder of their own, and the table is then its last whole
version and all that was appended since. What runs have begun and finished is recorded as well, so that
the same call after a stop takes up the unfinished run. Only one job at a time may write to a store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_ns", T.LongType()),
    T.StructField("appended", T.BooleanType()),
    T.StructField("csv_path", T.StringType()),
])
RUNS_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("finished", T.BooleanType()),
    T.StructField("recorded_ns", T.LongType()),
])
# How CSV copies are written, and read back.
CSV_OPTIONS = {
    "header": True, "nullValue": "NA", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def new_run_id() -> str:
    """A run identifier that sorts by start time."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Versioned Parquet tables (and optional CSV copies, compressed with gzip) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _records(self, folder: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/{folder}/*")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _record(self, folder: str, name: str, values: tuple, schema: T.StructType) -> None:
        self.spark.createDataFrame([values], schema).coalesce(1).write.mode("errorifexists").json(f"{self.root}/{folder}/{name}")

    def entries(self, run_id: str | None = None) -> DataFrame:
        """The records that make up each table: its latest whole version and what was appended to it
        since, optionally within one run."""
        m = self._records("_manifest", MANIFEST_SCHEMA)
        if run_id is not None:
            m = m.where(F.col("run_id") == run_id)
        whole = F.when(~F.coalesce("appended", F.lit(False)), F.col("committed_ns"))
        latest = m.groupBy("table_name").agg(F.coalesce(F.max(whole), F.lit(0)).alias("since"))
        return m.join(latest, "table_name").where("committed_ns >= since").select(*MANIFEST_SCHEMA.fieldNames())

    def parts(self, name: str, run_id: str | None = None) -> list:
        """The records of ``name``, oldest first; one for each publish or append, so the list is short."""
        return self.entries(run_id).where(F.col("table_name") == name).orderBy("committed_ns").collect()

    def entry(self, name: str, run_id: str | None = None):
        """The latest manifest record of ``name`` (or None)."""
        return next(reversed(self.parts(name, run_id)), None)

    def _current(self, name: str, run_id: str | None) -> list:
        parts = self.parts(name, run_id)
        if not parts:
            raise KeyError(f"table {name!r} has no committed version in {self.root}")
        return parts

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        """The table as it stands, or what one run wrote of it."""
        return self.spark.read.parquet(*[p.path for p in self._current(name, run_id)])

    def read_csv(self, name: str, run_id: str | None = None) -> DataFrame:
        """The current CSV copy of a table, as text; copies of earlier versions are not read."""
        paths = [p.csv_path for p in self._current(name, run_id) if p.csv_path]
        return self.spark.read.options(**CSV_OPTIONS).csv(paths)

    def publish(self, name: str, df: DataFrame, run_id: str, csv: bool = False, append: bool = False) -> int:
        """Write ``df`` as a new version of ``name``, or as a further part of it, and record it; returns
        the rows written."""
        attempt = f"{run_id}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{attempt}"
        df.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path)
        rows = written.count()
        copy = f"{self.root}/csv/{name}/{attempt}" if csv else None
        if copy:
            written.write.mode("errorifexists").options(**CSV_OPTIONS).csv(copy, compression="gzip")
        self._record("_manifest", f"{name}-{attempt}", (name, run_id, path, rows, time.time_ns(), append, copy), MANIFEST_SCHEMA)
        return rows

    def publish_once(self, name: str, build, run_id: str, csv: bool = False, append: bool = False) -> int:
        """Publish ``build()`` unless this run already recorded ``name``; return its row count."""
        record = self.entry(name, run_id)
        if record is not None:
            return record.row_count
        return self.publish(name, build(), run_id, csv, append)

    def report(self, run_id: str, names: list[str]) -> DataFrame:
        """(table_name, row_count) of the given tables as recorded by a run."""
        return (
            self.entries(run_id)
            .where(F.col("table_name").isin(names))
            .groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
        )

    def begin(self, job: str) -> str:
        """The run of ``job`` that was begun last and never finished, or a new one.

        ``job`` should name the state of the input too (see ``input_state``), so that a run over
        other input is not taken up.
        """
        runs = self._records("_runs", RUNS_SCHEMA).where(F.col("job") == job)
        open_runs = runs.groupBy("run_id").agg(F.bool_or("finished").alias("finished"), F.min("recorded_ns").alias("begun"))
        unfinished = open_runs.where(~F.col("finished")).orderBy(F.desc("begun")).first()
        if unfinished:
            return unfinished.run_id
        run_id = new_run_id()
        self._record("_runs", f"{run_id}-begun", (job, run_id, False, time.time_ns()), RUNS_SCHEMA)
        return run_id

    def finish(self, job: str, run_id: str) -> None:
        """Record that a run is complete."""
        self._record("_runs", f"{run_id}-finished", (job, run_id, True, time.time_ns()), RUNS_SCHEMA)


def input_state(*tables: DataFrame) -> str:
    """A short text that changes when a file of these tables is added, removed or replaced.

    The tables must come straight from files. Only the files' names, sizes and times are read.
    """
    total = 0
    for table in tables:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        total = total * 31 + int(files.agg(F.coalesce(F.sum(F.xxhash64("*").cast("decimal(38,0)")), F.lit(0))).first()[0])
    return f"{total % (1 << 64):016x}"
