"""Named Parquet tables in a folder, and job-owned working folders.

Input tables live as `<folder>/<name>.parquet` (a file or a folder of part
files).  Jobs that write tables of their own (the raw table, the history, the
quarantine, staging copies) place them under a working root, which is the
cluster's shared checkpoint folder (`spark.checkpoint.dir`), so that every
executor sees the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


PIECE_SETTING = "spark.sql.files.maxPartitionBytes"
QUOTE_PIECE = "16m"
SHUFFLE_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLED_QUOTES_BYTES = 4 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The raw quotes of a folder, in small pieces unless the session sets their size.

    Quotes take about 7 bytes each in a file but over 100 in a task that groups them, so
    pieces of Spark's usual 128 MB would need gigabytes of memory.  For the same reason shuffles start with
    more partitions the larger the table is; adaptive execution merges those that turn out small."""
    if spark.conf.get(PIECE_SETTING, None) is None:
        spark.conf.set(PIECE_SETTING, QUOTE_PIECE)
    fs, path = hadoop_path(spark, table_path(folder, "raw_quotes"))
    needed = fs.getContentSummary(path).getLength() // SHUFFLED_QUOTES_BYTES
    if needed > int(spark.conf.get(SHUFFLE_SETTING, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_SETTING, str(needed))
    return read_table(spark, folder, "raw_quotes")


def stream_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Read a table of the folder as a file stream (new files are new data)."""
    return spark.readStream.schema(schema).parquet(table_path(folder, name) + "*")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job-owned tables: the session's checkpoint folder.

    On a local master without one (tests, laptops) a private folder is made and
    set as the checkpoint folder; on a cluster the setting is required, since a
    machine-local folder would not be visible to the executors.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="fxloom-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the working root."""
    return f"{work_root(spark)}/fxloom/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a storage error is raised, not taken for a missing path."""
    fs, found = hadoop_path(spark, path)
    return bool(fs.exists(found))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder."""
    fs, found = hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(found)]


def configure_timestamp_writes(spark: SparkSession) -> None:
    """Let Parquet hold any instant a 64-bit microsecond count can express.

    The history keeps instants tens of thousands of years away from today;
    Spark's default writes refuse instants before 1900 (calendar rebase check)
    and INT96 cannot hold the far future, so the proleptic calendar and
    microsecond timestamps are used, which is what current readers expect.
    """
    conf = spark.conf
    if conf.get("spark.sql.parquet.datetimeRebaseModeInWrite", "EXCEPTION") == "EXCEPTION":
        conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")
    if conf.get("spark.sql.parquet.int96RebaseModeInWrite", "EXCEPTION") == "EXCEPTION":
        conf.set("spark.sql.parquet.int96RebaseModeInWrite", "CORRECTED")
    if conf.get("spark.sql.parquet.outputTimestampType", "INT96") == "INT96":
        conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
