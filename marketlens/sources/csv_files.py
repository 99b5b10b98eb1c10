"""Headed CSV files, loaded by a declared positional schema or by inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _misfit(name: str, kind: str) -> Column:
    """Fails on a value that isn't of its column's type; NULL for one that is."""
    message = F.concat(F.lit(f"not a {kind} in column {name}: "), F.col(name))
    return F.when(F.col(name).isNotNull() & F.col(name).try_cast(kind).isNull(), F.raise_error(message).cast("boolean"))


def csv_typed_load(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the CSV at ``path`` (a file, folder or glob on any Hadoop
    file system) typed by ``schema`` taken by position, the header line
    skipped.  Quoted fields may hold commas, doubled quotes and newlines;
    empty fields are NULL.  A row with a wrong field count or a value that
    does not fit its column fails the whole load.

    Values are read as text and checked in a filter, so a bad one also fails
    queries that don't read its column."""
    fields = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema).fields]
    text = (spark.read.schema(", ".join(f"`{name}` string" for name, _ in fields))
            .option("header", True).option("enforceSchema", True)
            .option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(path))
    checks = [_misfit(name, kind) for name, kind in fields if kind != "string"]
    return (text.where(F.coalesce(*checks, F.lit(True)))
            .select(*[F.col(name).cast(kind).alias(name) for name, kind in fields]))


def csv_inferred_load(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a headed CSV with column types inferred from all values
    (dates as DATE where every value is a date)."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("multiLine", True).option("escape", '"')
            .csv(path))
