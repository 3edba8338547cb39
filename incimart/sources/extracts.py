"""Reading yearly incident extracts as text and consolidating them in line order.

Each extract is read on its own with every field as text, so a file whose columns come in another
order is still matched by name when the extracts are united. The position of every line is taken
at the scan, before any shuffle: the file, the start of the file split and an id that grows within
the split. Lines without a number of their own are staged once with their positions; then each split's line count gives it an
offset, and ``orden`` = offset + position in the split numbers all lines 1..N in year, file and
line order without sorting the data.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incimart.sources.tables import EXTRACT_FIELDS, FILE_COL, ORDER_COL

_SPLIT = ["__extract", "__file", "__block"]

# CSV reading that keeps text byte for byte. No text is spelled as null (NUL never occurs in the
# data), so an unquoted empty field reads as null and a quoted empty field ("") as empty text.
CSV_TEXT_OPTIONS = {
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def extract_name(path: str) -> str:
    """The extract's file name, such as 'delitos_2019.csv'; a partition folder is named for its value."""
    return posixpath.basename(path.rstrip("/")).rpartition("=")[2]


def read_extract_text(spark: SparkSession, path: str, fmt: str = "csv", line_breaks: bool = False) -> DataFrame:
    """Read one extract with every field as text, kept byte for byte.

    CSV files are headed; an unquoted empty field is a null, a quoted empty field is empty text,
    blanks are kept and the text 'NULL' stays text. With ``line_breaks``, a quoted field may hold line
    breaks; Spark then reads each file in one task. A file that numbers its lines in a column ``orden``
    keeps those numbers.
    """
    if fmt == "csv":
        df = spark.read.csv(path, header=True, inferSchema=False, multiLine=line_breaks, **CSV_TEXT_OPTIONS)
    else:
        df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns if c != FILE_COL],
                     F.col("_metadata.file_name").alias("__file"),
                     F.col("_metadata.file_block_start").alias("__block"),
                     F.monotonically_increasing_id().alias("__row"))


def unite_extracts(spark: SparkSession, extracts: Sequence[str], fmt: str = "csv", line_breaks: bool = False) -> DataFrame:
    """Unite the extracts by column name, keeping repeats, with their line positions.

    Columns beyond the known fields are kept; they are null in extracts that lack them.
    """
    parts = [
        read_extract_text(spark, p, fmt, line_breaks).withColumns({"__extract": F.lit(i), FILE_COL: F.lit(extract_name(p))})
        for i, p in enumerate(extracts)
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def number_lines(united: DataFrame, staging_path: str) -> DataFrame:
    """Give lines ``orden`` 1..N in extract, file and line order, unless they all have a number.

    Lines to be numbered are stored at ``staging_path`` first, so that their positions stay as they are.

    The offsets table has one row per file split, a size set by the input files, not by the rows.
    """
    others = [c for c in united.columns if c not in (*_SPLIT, "__row", ORDER_COL, FILE_COL, *EXTRACT_FIELDS)]
    if ORDER_COL in united.columns and united.where(F.col(ORDER_COL).isNull()).isEmpty():
        return united.select(F.col(ORDER_COL).cast("bigint").alias(ORDER_COL), FILE_COL, *EXTRACT_FIELDS, *others)
    united.write.mode("errorifexists").parquet(staging_path)
    staged = united.sparkSession.read.parquet(staging_path)
    splits = staged.groupBy(*_SPLIT).agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    offsets = splits.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy(*_SPLIT).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).drop("__n")
    return staged.join(offsets, _SPLIT).select(
        (F.col("__offset") + F.col("__row") - F.col("__first") + 1).cast("bigint").alias(ORDER_COL),
        FILE_COL,
        *EXTRACT_FIELDS,
        *others,
    )


def consolidate_extracts(spark: SparkSession, extracts: Sequence[str], staging_path: str,
                         fmt: str = "csv", line_breaks: bool = False) -> DataFrame:
    """Combine yearly extracts, given in year order, into one consolidated extract, all text."""
    return number_lines(unite_extracts(spark, extracts, fmt, line_breaks), staging_path)
