"""The quote history: full build, high-water mark, delta selection and keyed upsert.

The history is a table with versions (`sources.versions`): every load writes a folder of its own, laid
out by the UTC day of `ts` (`ts_day`, days since 1970-01-01; null for rows without a timestamp;
instants before 1900 or after 2199 share one overflow day on each side) and, within a day,
by whether a row is `irregular`: a null field or a | in a text field.  Only such rows can share
their fingerprint with a row of another day.  The current version names the folder that each day is in.

A refresh fetches the newest `ts` (the high-water mark, one scalar, from the newest day only),
selects raw rows strictly newer than it with a filter on the raw epoch column that Parquet
can skip row groups on, and upserts them by `hash_key`: history rows whose key occurs in the
delta are deleted and the whole delta is inserted.  The delta goes into new folders; only partitions that
hold keys of it are written again, without them, and so are those that many refreshes have left in
many folders.  One switch makes all of it current, so a refresh that ends early changes nothing.
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from typing import Callable, Iterable, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom.functions.epoch import MAX_EPOCH_SECONDS, epoch_day, epoch_to_ts
from fxloom.functions.fingerprint import with_hash_key
from fxloom.operators.staging import history_rows
from fxloom.schemas import DAY_COLUMN, HISTORY_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS
from fxloom.sources.raw_table import quotes_since
from fxloom.sources.tables import configure_timestamp_writes, hadoop_path
from fxloom.sources.versions import current_version, new_folder, put_version

IRREGULAR = "irregular"
LAYOUT = [DAY_COLUMN, IRREGULAR]
MOST_FOLDERS = 8
HISTORY_SCHEMA = T.StructType([
    T.StructField("hash_key", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField(DAY_COLUMN, T.IntegerType()),
    T.StructField(IRREGULAR, T.BooleanType()),
])


def _read(spark: SparkSession, path: str, folders: Iterable[str]) -> DataFrame:
    folders = [f"{path}/{folder}" for folder in folders]
    if not folders:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).option("basePath", path).parquet(*folders).select(*HISTORY_SCHEMA.fieldNames())


def read_history(spark: SparkSession, path: str, with_layout: bool = False) -> DataFrame:
    """The current rows.  Later refreshes don't disturb whoever still reads them."""
    version = current_version(spark, path)
    if version is None:
        raise ValueError(f"no quote history at {path}")
    df = _read(spark, path, version.folders)
    return df if with_layout else df.select(*HISTORY_COLUMNS)


def _has_bar() -> Column:
    return F.concat_ws("", "source", "base_currency", "target_currency").contains("|")


def _irregular(columns: Iterable[str]) -> Column:
    missing = F.lit(False)
    for column in columns:
        missing = missing | F.col(column).isNull()
    return missing | _has_bar()


def _laid_out(rows: DataFrame) -> DataFrame:
    """History rows (with ts_day) and the other partition column, in the table's order."""
    return rows.withColumn(IRREGULAR, _irregular(STAGED_COLUMNS)).select(*HISTORY_SCHEMA.fieldNames()).hint("rebalance", *LAYOUT)


def _built(raw: DataFrame, by_hour: bool = False) -> DataFrame:
    """Raw quotes as history rows in the table's layout.

    They are dealt out to their files as they are; the fingerprint, half as long as a row, is made after that.
    `by_hour` deals the hours of a day out apart: a refresh often brings one day, which few tasks would get otherwise."""
    dealt = raw.select(*RAW_COLUMNS, epoch_day(F.col("timestamp")).alias(DAY_COLUMN), F.floor(F.col("timestamp") / 3600).alias("hour")) \
        .withColumn(IRREGULAR, _irregular([*RAW_COLUMNS, DAY_COLUMN])).hint("rebalance", *LAYOUT, *["hour"] * by_hour)
    return with_hash_key(dealt).withColumn("ts", epoch_to_ts(F.col("timestamp"))).select(*HISTORY_SCHEMA.fieldNames())


def _written(rows: DataFrame, path: str) -> list[str]:
    """Write rows in the table's layout into a load folder of their own; returns the day folders in it."""
    spark, load = rows.sparkSession, new_folder()
    configure_timestamp_writes(spark)
    rows.write.partitionBy(*LAYOUT).parquet(f"{path}/{load}")
    fs, days = hadoop_path(spark, f"{path}/{load}/{DAY_COLUMN}=*/{IRREGULAR}=*")
    return ["/".join([load, found.getPath().getParent().getName(), found.getPath().getName()]) for found in fs.globStatus(days) or []]


def write_history(rows: DataFrame, path: str, notes: Optional[dict] = None) -> None:
    """Replace the table's contents with `rows` (history columns plus ts_day)."""
    before = current_version(rows.sparkSession, path)
    put_version(rows.sparkSession, path, before, dict.fromkeys(_written(_laid_out(rows), path), {}), notes)


def full_build(raw: DataFrame, path: str, dedupe: bool = False, notes: Optional[dict] = None) -> None:
    """First run or full refresh: every raw row, fingerprinted and staged.

    With `dedupe`, one row per distinct hash_key is kept, so that the unique
    rule on hash_key holds; where rows sharing a key differ (null fields in
    different places) any one of them is kept.
    """
    before = current_version(raw.sparkSession, path)
    rows = _built(distinct_quotes(raw) if dedupe else raw)
    put_version(raw.sparkSession, path, before, dict.fromkeys(_written(rows, path), {}), notes)


def distinct_quotes(raw: DataFrame) -> DataFrame:
    """One raw quote per fingerprint.

    Different quotes can share theirs only if one has a null field or a | in a text, so fingerprints are compared
    among those alone, and with all others only where there is a |.  Grouping takes -0.0 for 0.0, whose
    fingerprints differ, so the sign is grouped by too."""
    minus_zero = (F.col("rate") == 0) & (F.col("rate").cast("string") == "-0.0")
    once = raw.select(*RAW_COLUMNS, minus_zero.alias("minus_zero")).distinct() \
        .withColumn("rate", F.when(F.col("minus_zero"), F.lit(-0.0)).otherwise(F.col("rate"))).drop("minus_zero")
    regular = once.where(~_irregular(RAW_COLUMNS))
    others = with_hash_key(once.where(_irregular(RAW_COLUMNS))).dropDuplicates(["hash_key"])
    if not raw.where(_has_bar()).isEmpty():
        regular = with_hash_key(regular).join(others.select("hash_key"), "hash_key", "left_anti")
    return regular.select(*RAW_COLUMNS).unionByName(others.select(*RAW_COLUMNS))


def create_empty_history(spark: SparkSession, path: str) -> None:
    write_history(spark.createDataFrame([], HISTORY_SCHEMA), path)


def mark_frame(history: DataFrame) -> DataFrame:
    """One row: the newest non-null ts over all sources, or null."""
    return history.agg(F.max("ts").alias("mark"))


def _partition(folder: str) -> tuple:
    """(ts_day, irregular) of a day folder."""
    day, irregular = (part.partition("=")[2] for part in folder.split("/")[-2:])
    return (int(day) if day.lstrip("-").isdigit() else None), irregular == "true"


def high_water_mark_seconds(spark: SparkSession, path: str) -> Optional[int]:
    """The history's newest ts as epoch seconds; only the newest day that holds rows is read."""
    folders = current_version(spark, path).folders
    for day in sorted({_partition(f)[0] for f in folders} - {None}, reverse=True):
        newest = _read(spark, path, [f for f in folders if _partition(f)[0] == day]).agg(F.max(F.unix_seconds("ts"))).first()[0]
        if newest is not None:
            return int(newest)
    return None


def newer_quotes(raw: DataFrame, mark_seconds: int, lookback_seconds: int = 0) -> DataFrame:
    """Raw quotes whose ts is strictly newer than mark - lookback.

    Stated on the raw epoch so that the comparison reaches the Parquet scan;
    rows without a timestamp (null or out-of-range epoch) are never selected.
    """
    lower = int(mark_seconds) - int(lookback_seconds)
    return raw.where((F.col("timestamp") > F.lit(lower)) &
                     (F.col("timestamp") <= F.lit(MAX_EPOCH_SECONDS)))


def delta_rows(raw: DataFrame, mark_seconds: int, lookback_seconds: int = 0) -> DataFrame:
    """The history rows of `newer_quotes`."""
    return history_rows(newer_quotes(raw, mark_seconds, lookback_seconds))


def _sharing(spark: SparkSession, path: str, folders: Iterable[str], new: list[str]) -> set:
    """The partitions of `folders` that hold keys of the delta in the folders `new`, or seem to by a short hash.

    Rows of other days can share a key with the delta only when a null field or a | shifts the
    fingerprint text.  So the keys are searched in the delta's own partitions and among the irregular rows; the
    regular ones of other days are read only for delta rows that hold a |."""
    key = F.xxhash64("hash_key").alias("key")

    def holding(searched: list[str], delta: DataFrame) -> set:
        if not searched:
            return set()
        found = _read(spark, path, searched).select(*LAYOUT, key).join(delta.select(key), "key", "left_semi").select(*LAYOUT).distinct()
        return {(row[DAY_COLUMN], row[IRREGULAR]) for row in found.collect()}  # one row per partition
    touched = {_partition(f) for f in new}
    near = [f for f in folders if _partition(f)[1] or _partition(f) in touched]
    found = holding(near, _read(spark, path, new))
    shifted = [f for f in new if _partition(f)[1]]
    barred = _read(spark, path, shifted).where(_has_bar())
    if shifted and not barred.isEmpty():
        found |= holding([f for f in folders if f not in near], barred)
    return found


def _put_delta(spark: SparkSession, path: str, delta: DataFrame, notes: Optional[dict] = None) -> None:
    before = current_version(spark, path)
    notes = before.notes if notes is None else notes
    new = _written(delta, path)
    if not new:
        if notes != before.notes:
            put_version(spark, path, before, before.folders, notes)
        return
    count = Counter(map(_partition, before.folders))
    again = _sharing(spark, path, before.folders, new) | {p for p in map(_partition, new) if count[p] >= MOST_FOLDERS}
    old = [f for f in before.folders if _partition(f) in again]
    if old:
        kept = _read(spark, path, old).join(_read(spark, path, new).select("hash_key").distinct(), "hash_key", "left_anti")
        new = _written(kept.select(*HISTORY_SCHEMA.fieldNames()).hint("rebalance", *LAYOUT), path) + new
    put_version(spark, path, before, {f: {} for f in [*(f for f in before.folders if f not in old), *new]}, notes)


def upsert(spark: SparkSession, path: str, delta: DataFrame, notes: Optional[dict] = None) -> None:
    """Delete history rows whose hash_key occurs in `delta`, then insert all of `delta`.

    `delta` holds history columns plus ts_day.  Repeats inside the delta are all
    inserted (nothing is deduplicated).  Only partitions that hold its keys are written again; the
    history changes when everything is complete, or not at all.  `notes` replace those of the version."""
    _put_delta(spark, path, _laid_out(delta), notes)


def refresh(spark: SparkSession, raw: DataFrame, path: str, lookback_seconds: int = 0,
            newer_than: Optional[Callable[[int], DataFrame]] = None) -> str:
    """Incremental refresh of the history at `path` against the raw quotes.

    A missing table is created by a full build.  An existing but empty table
    (no mark) is also loaded in full, where a strict `ts > max(ts)` filter would
    load nothing.  Otherwise the mark is fetched first, then the delta of rows
    newer than mark - lookback is upserted.  `newer_than` may give a smaller part of
    the raw quotes that holds all rows after an epoch.  Returns what was done.
    """
    if current_version(spark, path) is None:
        full_build(raw, path)
        return "created"
    mark = high_water_mark_seconds(spark, path)
    if mark is None:
        full_build(raw, path)
        return "loaded_empty_target"
    newer = newer_than(mark - lookback_seconds) if newer_than else raw
    _put_delta(spark, path, _built(newer_quotes(newer, mark, lookback_seconds), by_hour=True))
    return "refreshed"


def refresh_by_arrival(spark: SparkSession, raw_table: str, path: str) -> str:
    """Bring all raw rows into the history that arrived since it last did so, however old they are.

    The history's version notes the version of the raw table that it has taken in, in the same
    step as the rows themselves, so every append is taken once.  A history without that note is built anew."""
    history = current_version(spark, path)
    taken = history.notes.get("raw_version") if history else None
    arrived, number = quotes_since(spark, raw_table, taken)
    if taken is None:
        full_build(arrived, path, notes={"raw_version": number})
        return "created"
    if number > taken:
        _put_delta(spark, path, _built(arrived, by_hour=True), notes={"raw_version": number})
    return "refreshed"


def rebuild_days(spark: SparkSession, raw: DataFrame, path: str, first: date, last: date) -> None:
    """Build the history of some UTC days anew from the raw quotes, late rows included; other days stay as they are.

    Days before 1900 or after 2199 share a partition and can't be chosen."""
    low, high = ((day - date(1970, 1, 1)).days for day in (first, last))
    before = current_version(spark, path)
    in_period = raw.where(F.col("timestamp").between(low * 86400, high * 86400 + 86399))
    new = _written(_built(in_period), path)
    others = [f for f in before.folders if _partition(f)[0] is None or not low <= _partition(f)[0] <= high]
    put_version(spark, path, before, dict.fromkeys([*others, *new], {}), before.notes)
