"""Tables made of folders that never change, and a small file that names the current ones.

    <table>/<any folders>          data, written once
    <table>/_versions/000000012    the folders that make up version 12, with notes on each and on the version

A change writes new folders first and then puts the next version file in place, which is one
step.  Readers go by the newest version file.  So a job that ends early, at any point, leaves the
table as it was, and a reader never sees half a change.  What no version names any more stays on
disk for readers of older versions; `unused_folders` lists it for whoever cleans the storage.

Of two writers at once, the slower finds its number taken.  `put_version` then fails without changing the
table; `change_version` applies its change to the version that was faster.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from typing import Callable, Mapping, Optional

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from fxloom.sources.tables import folder_names, hadoop_path, path_exists

VERSIONS = "_versions"


def new_folder() -> str:
    return f"load={uuid.uuid4().hex}"


@dataclass(frozen=True)
class Version:
    """`folders` maps each current folder, relative to the table, to notes on it."""
    number: int
    folders: Mapping[str, dict]
    notes: dict = field(default_factory=dict)


def _numbers(spark: SparkSession, table: str) -> list[int]:
    folder = f"{table}/{VERSIONS}"
    return sorted(int(name) for name in folder_names(spark, folder) if name.isdigit()) if path_exists(spark, folder) else []


def read_version(spark: SparkSession, table: str, number: int) -> Version:
    fs, path = hadoop_path(spark, f"{table}/{VERSIONS}/{number:09d}")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(number, **json.loads(text))


def current_version(spark: SparkSession, table: str) -> Optional[Version]:
    """The newest version, or None where no table is."""
    numbers = _numbers(spark, table)
    return read_version(spark, table, numbers[-1]) if numbers else None


def versions_after(spark: SparkSession, table: str, number: int) -> list[Version]:
    return [read_version(spark, table, n) for n in _numbers(spark, table) if n > number]


def put_version(spark: SparkSession, table: str, before: Optional[Version], folders: Mapping[str, dict],
                notes: Optional[dict] = None) -> Version:
    """Make `folders` the table's contents, provided that `before` is still its newest version."""
    version = Version(before.number + 1 if before else 0, dict(folders), notes or {})
    fs, draft = hadoop_path(spark, f"{table}/{VERSIONS}/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    try:
        stream.write(json.dumps({"folders": version.folders, "notes": version.notes}).encode())
    finally:
        stream.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    _, final = hadoop_path(spark, f"{table}/{VERSIONS}/{version.number:09d}")
    no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    hadoop.FileContext.getFileContext(final.toUri(), spark.sparkContext._jsc.hadoopConfiguration()) \
        .rename(draft, final, no_options)  # fails if another writer was faster
    return version


def change_version(spark: SparkSession, table: str, change: Callable[[Version], tuple[dict, dict]]) -> Version:
    """Replace the newest version by what `change` makes of it (folders and notes), whoever else writes."""
    while True:
        before = current_version(spark, table)
        folders, notes = change(before)
        try:
            return put_version(spark, table, before, folders, notes)
        except Py4JJavaError:
            if _numbers(spark, table)[-1] == before.number:
                raise


def unused_folders(spark: SparkSession, table: str, keep_versions: int = 1) -> list[str]:
    """Folders that older versions name but none of the newest `keep_versions` does."""
    numbers = _numbers(spark, table)
    named = [set(read_version(spark, table, n).folders) for n in numbers]
    return sorted(set().union(*named[:-keep_versions]) - set().union(*named[-keep_versions:]))
