"""Relational databases over JDBC, and range-partitioned reads.

The append writes in batches with connection settings passed in (credentials
belong in the caller's secret store, never in code or data).  Range reads
split a numeric column into predicates that together cover every row exactly
once, null and out-of-bounds values included; the same predicates partition
any DataFrame.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.schemas import RAW_COLUMNS


def append_jdbc(quotes: DataFrame, url: str, table: str, properties: Mapping[str, str],
                batch_size: int = 10_000, num_partitions: Optional[int] = None) -> None:
    """Append flat quotes to a relational table; appending twice stores rows twice."""
    df = quotes.select(*RAW_COLUMNS)
    if num_partitions:
        df = df.coalesce(int(num_partitions))
    df.write.option("batchsize", int(batch_size)).jdbc(url, table, "append", dict(properties))


def range_bounds(lower: int, upper: int, n: int):
    """Stride boundaries of n ranges over [lower, upper)."""
    if n < 1:
        raise ValueError("at least one range")
    if upper <= lower:
        return []
    stride = max(1, (upper - lower) // n)
    return [lower + i * stride for i in range(1, n) if lower + i * stride < upper]


def range_predicates(column: str, lower: int, upper: int, n: int) -> list:
    """SQL predicates, one per range, that partition every row of the table.

    The first range also takes nulls and everything below its upper boundary,
    the last everything from its lower boundary up, so rows outside the bounds
    are neither lost nor repeated.
    """
    cuts = range_bounds(lower, upper, n)
    c = f"`{column}`"
    if not cuts:
        return [f"{c} IS NOT NULL OR {c} IS NULL"]
    preds = [f"{c} < {cuts[0]} OR {c} IS NULL"]
    preds += [f"{c} >= {a} AND {c} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{c} >= {cuts[-1]}")
    return preds


def range_index(column: str, lower: int, upper: int, n: int) -> Column:
    """The 0-based range of each row under range_predicates."""
    cuts = range_bounds(lower, upper, n)
    c = F.col(column)
    idx = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        idx = F.when(c < F.lit(cuts[i]), F.lit(i)).otherwise(idx)
    return F.when(c.isNull(), F.lit(0)).otherwise(idx)


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     n: int, properties: Mapping[str, str]) -> DataFrame:
    """Read a relational table in parallel, one query per range predicate."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lower, upper, n),
                           properties=dict(properties))


def range_partitioned(df: DataFrame, column: str, lower: int, upper: int, n: int) -> DataFrame:
    """The rows of `df` in n partitions, one per range of `column` (a filtered scan each)."""
    ranges = [df.where(predicate) for predicate in range_predicates(column, lower, upper, n)]
    return reduce(DataFrame.unionByName, ranges)
