"""Message topics: Kafka, or an offline dump with Kafka's record schema.

The offline form is a Parquet dataset of records (key, value, topic,
partition, offset, timestamp, timestampType), read in batch or as a file
stream.  Published records are written laid out by topic.  With a Kafka
connector on the classpath the same functions talk to brokers instead.
"""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.operators.messages import select_topics
from fxloom.schemas import TOPIC_RECORD
from fxloom.sources.tables import path_exists

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def read_topic_dump(spark: SparkSession, path: str, topics: Optional[Iterable[str]] = None) -> DataFrame:
    return select_topics(spark.read.schema(TOPIC_RECORD).parquet(path), topics)


def _start_offsets(spark: SparkSession, path: str, topics, checkpoint: Optional[str]) -> DataFrame:
    """Newest offset per topic partition when the load first started.

    They are kept with the checkpoint, so a load that starts again goes on from
    there and finds what arrived while it was stopped."""
    now = read_topic_dump(spark, path, topics).groupBy("topic", "partition") \
        .agg(F.max("offset").alias("start_after"))
    if checkpoint is None:
        return spark.createDataFrame(now.collect(), "topic string, partition int, start_after bigint")
    kept = f"{checkpoint.rstrip('/')}/start-offsets"
    if not path_exists(spark, f"{kept}/_SUCCESS"):
        now.write.mode("overwrite").parquet(kept)
    return spark.read.parquet(kept)


def topic_stream(spark: SparkSession, path: str, topics: Optional[Iterable[str]] = ("fx_rates_live",),
                 starting_offsets: str = "earliest", max_files_per_trigger: Optional[int] = None,
                 checkpoint: Optional[str] = None) -> DataFrame:
    """Stream the records of a topic dump folder (or file glob).

    'earliest' delivers every record; 'latest' only records that arrive after
    the query first starts, as a Kafka source does: records at or below the
    offsets of that moment are skipped.  Name the query's `checkpoint` so that a
    restart uses the same offsets.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = select_topics(reader.parquet(path), topics)
    if starting_offsets == "earliest":
        return stream
    if starting_offsets != "latest":
        raise ValueError("starting_offsets must be 'earliest' or 'latest'")
    start = _start_offsets(spark, path, topics, checkpoint)
    joined = stream.join(start, ["topic", "partition"], "left")
    return joined.where(F.col("start_after").isNull() | (F.col("offset") > F.col("start_after"))) \
        .drop("start_after").select(*TOPIC_RECORD.fieldNames())


def kafka_stream(spark: SparkSession, servers: str, topics: Iterable[str],
                 starting_offsets: str = "latest", **options) -> DataFrame:
    """Subscribe to Kafka topics (requires the spark-sql-kafka connector)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def poll_header(poll_id) -> F.Column:
    """Record headers carrying the poll id; the record itself stays unkeyed."""
    return F.array(F.struct(F.lit("poll_id").alias("key"),
                            poll_id.cast("string").cast("binary").alias("value")))


def write_topic_records(records: DataFrame, path: Optional[str] = None,
                        kafka_servers: Optional[str] = None, mode: str = "append") -> None:
    """Publish records (topic, value[, headers]) once each, without a key.

    To Kafka when servers are given; otherwise appended to an offline dump
    laid out by topic.  The write is one job: when it returns, every record
    is durable.
    """
    has_headers = "headers" in records.columns
    cols = [F.lit(None).cast("binary").alias("key"), "value", "topic"]
    if has_headers:
        cols.append("headers")
    out = records.select(*cols)
    if kafka_servers:
        out.drop("key").write.format("kafka").option("kafka.bootstrap.servers", kafka_servers) \
            .option("includeHeaders", str(has_headers).lower()).save()
        return
    if path is None:
        raise ValueError("a dump path or Kafka servers are required")
    out.write.mode(mode).partitionBy("topic").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Records of an offline dump written by write_topic_records."""
    return spark.read.parquet(path)
