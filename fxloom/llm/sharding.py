"""Shards of nearly equal size, cut where sampled keys say.

Records are kept in order of a key, so that equal keys stay together and every shard
is a range of keys.  Where to cut is learned from a sample:

1. Keys are drawn from all records, each the more often the larger it is, and quantiles of the
   draws split the keys into many small ranges.  A splitter is a range of its own.
2. The ranges are measured exactly.  From those that are still too large, keys are
   drawn again.  A single key that is too large is dealt over several parts by record.
3. Shards take the ranges in order.  As each is a small part of a shard, shards differ by about 1 % at most,
   or by one record if that is larger.

The driver sees draws and ranges only.  Their number depends on the number of shards and on
ROWS_PER_RANGE, which keeps the rows of a range few enough to be numbered by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxloom.llm.texts import stored
from fxloom.sources.tables import read_table

SHARDS = 16
RANGES_PER_SHARD = 64
ROWS_PER_RANGE = 2_000_000
DRAWS_PER_RANGE = 16


def _range_of(key: Column, splitters: np.ndarray) -> Column:
    """2 i between splitters i - 1 and i, 2 i + 1 at splitter i."""
    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys, "left") + np.searchsorted(splitters, keys, "right"))
    return find(key)


def _drawn_splitters(weights: DataFrame, most: float, draw: int) -> np.ndarray:
    """Keys that cut the ranges of `weights` (range, key, size, record) into pieces of about half of `most`."""
    chance = F.pmod(F.xxhash64(F.lit(draw), "record"), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(F.col("size") * (2 * DRAWS_PER_RANGE / most) + chance)
    drawn = weights.select("range", "key", times.alias("times")).where("times > 0") \
        .groupBy("range", "key").agg(F.sum("times").alias("times")).toPandas().sort_values(["range", "key"])
    passed = drawn.groupby("range")["times"].cumsum()
    cuts = passed // DRAWS_PER_RANGE > (passed - drawn["times"]) // DRAWS_PER_RANGE
    return drawn["key"][cuts].to_numpy(np.int64)


def into_shards(records: DataFrame, key: str, size: str, record: str, shards: int = SHARDS) -> DataFrame:
    """The records with `shard` (from 0) and `slot`, their place in it without gaps.

    `key` and `size` name long columns, `record` one that tells records with one key apart.
    Null keys come first; sizes are positive.  Repeated rows each get a slot.  Columns that are already
    named shard or slot are replaced.  The records are read several times, so store them first."""
    key_ = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    weights = records.select(key_.alias("key"), F.col(size).alias("size"), F.col(record).alias("record"))
    total, rows = weights.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    most = total / max(shards * RANGES_PER_SHARD, rows // ROWS_PER_RANGE)
    splitters, draw = np.zeros(0, np.int64), 0
    while True:
        ranged = weights.withColumn("range", _range_of(F.col("key"), splitters))
        ranges = ranged.groupBy("range").agg(F.sum("size").alias("size")).toPandas()
        large = ranges[ranges["size"] > most]
        wide = large["range"][large["range"] % 2 == 0].tolist()
        if not wide:
            break
        splitters = np.union1d(splitters, _drawn_splitters(ranged.where(F.col("range").isin(wide)), most, draw))
        draw += 1

    hot = {int(at): int(-(-weight // most)) for at, weight in zip(large["range"], large["size"])}
    range_ = _range_of(key_, splitters)
    parts = F.lit(1)
    if hot:
        parts = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in hot.items() for x in pair]), F.col("_at.range")), parts)
    placed = records.select(F.struct(*[c for c in records.columns if c not in ("shard", "slot")]).alias("_row"),
                            F.struct(range_.alias("range"), key_.alias("key"), F.col(size).alias("size"),
                                     F.col(record).alias("record")).alias("_at"))
    placed = placed.withColumn("_part", F.pmod(F.xxhash64("_at.record"), parts).cast("int"))
    found = placed.groupBy(F.col("_at.range").alias("range"), F.col("_part").alias("part")) \
        .agg(F.sum("_at.size").alias("size"), F.count("*").alias("rows")).toPandas().sort_values(["range", "part"])
    middle = found["size"].cumsum() - found["size"] / 2
    found["shard"] = np.minimum(middle * shards // max(total, 1), shards - 1).astype(int)
    found["before"] = found.groupby("shard")["rows"].cumsum() - found["rows"]
    plan = records.sparkSession.createDataFrame(
        found[["range", "part", "shard", "before"]].astype(int).values.tolist(), "_range int, _p int, shard int, before long")
    order = Window.partitionBy("_at.range", "_part").orderBy("_at.key", "_at.record", "_at.size")
    numbered = placed.withColumn("_n", F.row_number().over(order))
    return numbered.join(F.broadcast(plan), (F.col("_at.range") == F.col("_range")) & (F.col("_part") == F.col("_p"))) \
        .select("_row.*", "shard", (F.col("before") + F.col("_n") - 1).alias("slot"))  # the plan has one row per range


def _sized(docs: DataFrame, *others: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *others, (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))


def write_shards(spark: SparkSession, docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write documents (doc_id, text) into a new folder, one subfolder for each shard, equal texts side by side."""
    sized = stored(spark, _sized(docs, "text"), "sized")
    into_shards(sized, "text_key", "size", "doc_id", shards).select("doc_id", "text", "shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; shards hold nearly equal numbers of bytes."""
    sized = stored(spark, _sized(read_table(spark, folder, "documents")), "sized")
    return into_shards(sized, "text_key", "size", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
