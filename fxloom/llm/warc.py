"""Write pages to WARC archives and read archives back as a table.

The writer is a plain Spark text write: a record's headers, HTTP head and UTF-8
page are one string, records end with the format's blank lines, and a page
whose payload another record already holds becomes a short revisit record.

The reader is a Python data source named "warc".  It plans whole archives into
partitions of similar size, takes over filters on the record type and on header
columns, reads a record's headers first, and skips the bytes of every record it
does not need without decoding them.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull

from fxloom.sources.tables import new_work_dir, read_table

MIN_REVISIT_BYTES = 1000
END_OF_RECORD = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PARTITION_BYTES = 32_000_000
BATCH_BYTES = 16_000_000
HEADER_COLUMNS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to", "payload_length": "x-payload-length",
}


def _header(name: str, value: Column) -> Column:
    """One header line, left out when the value is null; line breaks inside a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, path: str, crawled_at: str = "1970-01-01T00:00:00Z",
               min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of pages (page_id, url, html) below `path`, gzip-compressed.

    Among equal payloads of at least `min_revisit_bytes` the row with the
    largest page_id is the response and the others revisit it; smaller payloads
    are always responses.  A null html is an empty payload.  Repeated rows are records of their own,
    and rows without a page_id are responses."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.select("*", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("bytes"))
    held = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(held, "digest", "left")
    revisit = F.coalesce(F.col("holder") != F.col("page_id"), F.lit(False))
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", F.format_string("<urn:page:%s>", F.col("page_id").cast("string"))),
        _header("WARC-Date", F.lit(crawled_at)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("X-Payload-Length", F.col("bytes").cast("string")),
        _header("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%s>", F.col("holder").cast("string")))),
        _header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.select(record).write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(path)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", re.sub("^s3[an]:", "s3:", path if ":" in path else f"file:{path}")))


class ArchiveFiles(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(None)
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, root: str, with_payload: bool):
        self.root, self.with_payload, self.wanted = root, with_payload, []

    def pushFilters(self, filters: list[Filter]):
        """Take equality, membership and null tests on header columns; hand back the rest."""
        for test in filters:
            name = ".".join(test.attribute) if hasattr(test, "attribute") else None
            if name in HEADER_COLUMNS and name != "payload_length" and isinstance(test, (EqualTo, In, IsNotNull, IsNull)):
                allowed = {EqualTo: lambda t: {t.value}, In: lambda t: set(t.value)}.get(type(test), lambda t: None)(test)
                self.wanted.append((HEADER_COLUMNS[name], allowed, isinstance(test, IsNull)))
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        store, path = _filesystem(self.root)
        files = [f for f in store.get_file_info(fs.FileSelector(path, recursive=True))
                 if f.is_file and not f.base_name.startswith(("_", "."))]
        packs, size = [[]], 0
        for file in sorted(files, key=lambda f: f.path):
            if size and size + file.size > PARTITION_BYTES:
                packs.append([])
                size = 0
            packs[-1].append(file.path)
            size += file.size
        return [ArchiveFiles(pack) for pack in packs]

    def _needs(self, headers: dict[str, str]) -> bool:
        for name, allowed, absent in self.wanted:
            value = headers.get(name)
            if absent != (value is None) or (allowed is not None and value not in allowed):
                return False
        return True

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        store, _ = _filesystem(self.root)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                stream = gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)
                for headers, payload in records(stream, self._needs, self.with_payload):
                    rows.append((headers, payload))
                    size += len(payload or b"") + 500
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple[dict, bytes | None]]) -> pa.RecordBatch:
    columns = {column: pa.array([h.get(name) for h, _ in rows], pa.string()) for column, name in HEADER_COLUMNS.items()}
    columns["payload_length"] = columns["payload_length"].cast(pa.int64())
    return pa.RecordBatch.from_pydict(columns | {"payload": pa.array([p for _, p in rows], pa.binary())})


def records(stream, needs=lambda headers: True, with_payload: bool = True) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers (lower-case names) and payload of the needed records of one archive.

    The payload of an HTTP record is its body; a revisit has none.  An archive
    that ends inside a record raises EOFError."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        wanted = needs(headers)
        if wanted and with_payload and headers.get("warc-type") != "revisit":
            block = stream.read(length)
            if len(block) < length:
                raise EOFError("archive ends inside a record")
            http = headers.get("content-type", "").startswith("application/http")
            yield headers, block.partition(b"\r\n\r\n")[2] if http else block
            continue
        while length:
            if not (skipped := len(stream.read(min(length, 1_000_000)))):
                raise EOFError("archive ends inside a record")
            length -= skipped
        if wanted:
            yield headers, None


class WarcSource(DataSource):
    """Options: path (a folder of .warc or gzip archives) and payload ("false" leaves payloads out)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} {'bigint' if c == 'payload_length' else 'string'}" for c in HEADER_COLUMNS) + ", payload binary"

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report what each page's record holds."""
    path = new_work_dir(spark, "archive")
    write_warc(read_table(spark, sf_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    back = read_warc(spark, path)
    return back.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
