"""The raw quote table, its upkeep, and the staging view over it.

The table has versions (`sources.versions`): every append writes a folder of its own, and the
version file notes its size and its lowest and highest epoch.  In the catalog the table is a view over the
current folders, renewed with every version, so SQL and views over it always see whole appends.

`pack_raw` merges the small files that a stream leaves, while readers and the load go on.
`quotes_newer_than` opens only folders with newer rows, and `quotes_since` only those appended
after a version, however old their rows are.
"""

from __future__ import annotations

from typing import Mapping, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.operators.staging import STAGING_VIEW_SQL
from fxloom.schemas import RAW_COLUMNS, RAW_QUOTES
from fxloom.sources.tables import folder_names, hadoop_path
from fxloom.sources.versions import Version, change_version, current_version, new_folder, put_version, versions_after

FILE_BYTES = 256 << 20
FILE_ROWS = 4_000_000
FOLDER_BYTES = 16 << 30
_LOCATION = "quotes.location"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def quotes_location(spark: SparkSession, table: str) -> Optional[str]:
    """The storage folder of a raw quote table; None for any other table or view."""
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").collect()}.get(_LOCATION)


def _publish(spark: SparkSession, table: str, location: str) -> None:
    """Let the catalog's view show the current version."""
    shown = None
    while shown != (version := current_version(spark, location)).number:
        folders = ",".join(version.folders)
        columns = ", ".join(f"`{c}`" for c in RAW_COLUMNS)
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(table)} TBLPROPERTIES ('{_LOCATION}' = '{location}') "
                  f"AS SELECT {columns} FROM parquet.`{location}/{{{folders}}}`")
        shown = version.number


def _written(quotes: DataFrame, location: str) -> tuple[str, dict]:
    """Write quotes into a new folder; returns its name and what is noted about it."""
    spark, folder = quotes.sparkSession, new_folder()
    path = f"{location}/{folder}"
    quotes.select(*RAW_COLUMNS).write.parquet(path)
    rows, low, high = spark.read.schema(RAW_QUOTES).parquet(path).agg(F.count("*"), F.min("timestamp"), F.max("timestamp")).first()
    fs, found = hadoop_path(spark, path)
    files = sum(name.endswith(".parquet") for name in folder_names(spark, path))
    return folder, {"rows": rows, "low": low, "high": high, "files": files, "bytes": fs.getContentSummary(found).getLength()}


def create_raw_table(spark: SparkSession, namespace: str = "rate", table: str = "exchange_rates",
                     location: Optional[str] = None, namespace_location: Optional[str] = None) -> str:
    """Create the namespace and the raw table if they are missing.

    Columns are all nullable and there is no key.  Running it again is a no-op
    that leaves existing rows alone.  Returns the qualified table name.
    """
    ns_loc = f" LOCATION '{namespace_location}'" if namespace_location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}{ns_loc}")
    name = f"{namespace}.{table}"
    if spark.catalog.tableExists(name):
        return name
    if location is None:
        about = dict(row[:2] for row in spark.sql(f"DESCRIBE NAMESPACE {_quote(namespace)}").collect())
        location = f"{about['Location']}/{table}"
    if current_version(spark, location) is None:
        folder, notes = _written(spark.createDataFrame([], RAW_QUOTES), location)
        put_version(spark, location, None, {folder: notes})
    _publish(spark, name, location)
    return name


def create_table_like(spark: SparkSession, name: str, columns: str, location: Optional[str] = None) -> str:
    """A plain table whose batches lie in folders of their own below its location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true'){loc}")
    return name


def table_location(spark: SparkSession, name: str) -> str:
    """The storage folder of a plain catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"{name} has no location")


def last_batches(spark: SparkSession, table: str) -> dict[str, int]:
    """The last batch of every load that the table holds."""
    return current_version(spark, quotes_location(spark, table)).notes.get("loads", {})


def holds_batch(spark: SparkSession, table: str, load: str, batch_id: int) -> bool:
    """Whether a load's batch is in the table; batch ids of a load only grow."""
    return batch_id <= last_batches(spark, table).get(load, -1)


def append_raw(quotes: DataFrame, table: str, load: Optional[str] = None, batch_id: int = 0,
               batches: Optional[Mapping[str, int]] = None) -> None:
    """Append flat quotes as they are; nothing is merged or deduplicated.

    With the name of a load, its batch is noted in the same step (see `holds_batch`); `batches`
    does so for several loads at once."""
    spark, location = quotes.sparkSession, quotes_location(quotes.sparkSession, table)
    folder, about = _written(quotes, location)

    def added(version: Version) -> tuple[dict, dict]:
        loads = version.notes.get("loads", {}) | ({load: int(batch_id)} if load else {}) | dict(batches or {})
        return {**version.folders, folder: about}, {"loads": loads, "added": [folder]}
    change_version(spark, location, added)
    _publish(spark, table, location)


def replace_raw(quotes: DataFrame, table: str) -> None:
    """Make these quotes all that the table holds."""
    spark, location = quotes.sparkSession, quotes_location(quotes.sparkSession, table)
    folder, about = _written(quotes, location)
    change_version(spark, location, lambda version: ({folder: about}, {"loads": version.notes.get("loads", {}), "added": [folder]}))
    _publish(spark, table, location)


def _read(spark: SparkSession, location: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], RAW_QUOTES)
    return spark.read.schema(RAW_QUOTES).parquet(*[f"{location}/{folder}" for folder in folders])


def quotes_newer_than(spark: SparkSession, table: str, epoch: int) -> DataFrame:
    """A part of the table that holds all rows with a later epoch; other folders are not opened."""
    location = quotes_location(spark, table)
    if location is None:
        return spark.table(table)
    folders = current_version(spark, location).folders
    return _read(spark, location, [name for name, about in folders.items() if about["high"] is not None and about["high"] > epoch])


def quotes_since(spark: SparkSession, table: str, number: Optional[int]) -> tuple[DataFrame, int]:
    """The rows appended after version `number` (None: all rows), and the version that they lead to."""
    location = quotes_location(spark, table)
    if number is None:
        version = current_version(spark, location)
        return _read(spark, location, list(version.folders)), version.number
    later = versions_after(spark, location, number)
    folders = [folder for version in later for folder in version.notes.get("added", [])]
    return _read(spark, location, folders), max([number, *(version.number for version in later)])


def _groups(folders: dict, file_bytes: int, folder_bytes: int, file_rows: int = FILE_ROWS) -> list[list[str]]:
    """Folders with small files, in order of arrival, in groups of up to `folder_bytes`."""
    groups, size = [[]], 0
    for name, about in folders.items():
        if about["bytes"] < about["files"] * file_bytes / 2 and about["rows"] < about["files"] * file_rows / 2:
            if groups[-1] and size + about["bytes"] > folder_bytes:
                groups, size = [*groups, []], 0
            groups[-1].append(name)
            size += about["bytes"]
    return [group for group in groups if sum(folders[name]["files"] for name in group) > 1]


def pack_raw(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES, folder_bytes: int = FOLDER_BYTES,
             file_rows: int = FILE_ROWS) -> int:
    """Merge small files into files of about `file_bytes`, or `file_rows` if that is less; returns how many folders were merged.

    A file's rows are sorted in one task, and quotes that repeat take few bytes in a file but not in memory.  Large files stay as they are.  Each merged folder takes its parts' place in one step, so a run
    that ends early loses nothing and the next one goes on.  Every file has a range of epochs
    and is sorted by them, which lets later scans skip files and parts of them."""
    location, merged = quotes_location(spark, table), 0
    folders = dict(current_version(spark, location).folders)
    for group in _groups(folders, file_bytes, folder_bytes, file_rows):
        files = max(-(-sum(folders[name][what] for name in group) // most) for what, most in (("bytes", file_bytes), ("rows", file_rows)))
        ranges = _read(spark, location, group).repartitionByRange(files, "timestamp", "source", "base_currency", "target_currency")
        packed, about = _written(ranges.sortWithinPartitions("timestamp"), location)

        def swapped(version: Version) -> tuple[dict, dict]:
            if not set(group) <= set(version.folders):
                raise RuntimeError(f"{table} was replaced while it was being packed")
            places = [(packed, about) if name == group[0] else (name, old)
                      for name, old in version.folders.items() if name not in group[1:]]
            return dict(places), {"loads": version.notes.get("loads", {})}
        change_version(spark, location, swapped)
        _publish(spark, table, location)
        merged += len(group)
    return merged


def define_staging_view(spark: SparkSession, raw_table: str, view: str) -> str:
    """A view (not a copy) over the raw table: it shows rows appended later."""
    body = STAGING_VIEW_SQL.format(raw_table=_quote(raw_table))
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(view)} AS {body}")
    return view
