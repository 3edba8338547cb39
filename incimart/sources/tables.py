"""The dataset's tables, their declared schemas and readers.

A dataset folder holds one Parquet table per name: the consolidated raw extract ``incident_raw``
and four small reference tables. Lookups are read with their declared types, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The data fields of a yearly extract, in file order; every one is text in the raw data.
EXTRACT_FIELDS = [
    "anio", "mes", "dia", "fecha", "franja", "tipo", "subtipo", "uso_arma", "uso_moto",
    "barrio", "comuna", "latitud", "longitud", "cantidad",
]

# The consolidated extract adds the line position and the name of the yearly file.
ORDER_COL = "orden"
FILE_COL = "archivo"
RAW_COLUMNS = [ORDER_COL, FILE_COL, *EXTRACT_FIELDS]

RAW_SCHEMA = T.StructType(
    [T.StructField(ORDER_COL, T.LongType()), T.StructField(FILE_COL, T.StringType())]
    + [T.StructField(c, T.StringType()) for c in EXTRACT_FIELDS]
)

POPULATION_SCHEMA = T.StructType(
    [T.StructField("comuna", T.IntegerType()), T.StructField("poblacion", T.IntegerType())]
)
ZONE_SCHEMA = T.StructType([T.StructField("comuna", T.IntegerType()), T.StructField("zona", T.StringType())])
OVERRIDE_SCHEMA = T.StructType(
    [T.StructField("barrio", T.StringType()), T.StructField("latitud", T.StringType()),
     T.StructField("longitud", T.StringType())]
)
HOLIDAY_SCHEMA = T.StructType([T.StructField("fecha", T.DateType()), T.StructField("descripcion", T.StringType())])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class IncidentTables:
    """The raw extract and its reference tables, as DataFrames."""

    raw: DataFrame
    overrides: DataFrame
    zones: DataFrame
    population: DataFrame
    holidays: DataFrame


def load_tables(spark: SparkSession, folder: str) -> IncidentTables:
    """Read all five tables of a dataset folder with their declared schemas."""
    return IncidentTables(
        raw=read_table(spark, folder, "incident_raw"),  # unknown columns are carried through
        overrides=read_table(spark, folder, "coord_override", OVERRIDE_SCHEMA),
        zones=read_table(spark, folder, "comuna_zone", ZONE_SCHEMA),
        population=read_table(spark, folder, "comuna_population", POPULATION_SCHEMA),
        holidays=read_table(spark, folder, "holiday", HOLIDAY_SCHEMA),
    )


def read_delimited_lookup(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read a headed, delimited lookup file (such as 'comuna;poblacion') with a declared schema."""
    return spark.read.csv(path, sep=sep, header=True, schema=schema, enforceSchema=False)
