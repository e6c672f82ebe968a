"""Word and table helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.sources.tables import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def split_on(text: Column, separators: str) -> Column:
    """The non-empty pieces of a text between runs of separator characters; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def words(text: Column) -> Column:
    """White-space separated words (space, tab, line feed, vertical tab, form feed, carriage return)."""
    return split_on(text, r"[\x20\x09-\x0D]+")


def let(value: Column, body) -> Column:
    """`body(value)` with the value computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table into the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it was running."""
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
