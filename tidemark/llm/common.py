"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import work_dir
from tidemark.sources.tables import table_path

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def pinned(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once, whatever refers to them later.

    They pass through a one-row generator. Without it the optimizer copies a costly
    expression into every later filter and projection that names its column.
    """
    row = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop input columns whose names (in any case) an operator needs for its own columns."""
    taken = {name.lower() for name in names}
    return df.select(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken])


def durable(df: DataFrame) -> DataFrame:
    """Write the rows as a Parquet table below the shared checkpoint folder and read it from there.

    A lost executor then costs a reread, and later steps see one fixed copy.
    """
    path = work_dir(df.sparkSession, "text")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
