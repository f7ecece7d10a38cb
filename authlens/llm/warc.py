"""WARC archives: writing them from a table, and a data source that reads them.

The writer uses Spark's text files, the reader Arrow's file systems, so both
work on any shared storage that Spark and Arrow know.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow.fs as fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from authlens.llm.frames import stored

VERSION = "WARC/1.1"
SCHEMA = """record_id string, record_type string, target_uri string, date string, payload_digest string,
            refers_to string, headers map<string,string>, payload binary"""
# Columns that come straight from a header, and the headers' names.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
# Small files share a partition up to this size.
PARTITION_BYTES = 64 * 2 ** 20
BREAK = "\r\n"


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans partitions of whole files and reads records header first."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality tests on header columns; Spark applies the others itself."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                held = self.wanted.get(HEADERS[f.attribute[0]])
                self.wanted[HEADERS[f.attribute[0]]] = values if held is None else held & values
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(root)
        found = store.get_file_info(fs.FileSelector(root, recursive=True)) if info.type == fs.FileType.Directory else [info]
        planned: list[Files] = []
        room = 0
        for file in sorted((f for f in found if f.is_file and f.size and f.base_name[0] not in "._"), key=lambda f: f.path):
            if file.size > room:
                planned.append(Files([]))
                room = PARTITION_BYTES
            planned[-1].paths.append(file.path)
            room -= file.size
        return planned or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            # Compressed files are recognised by their names and cannot be skipped through.
            if path.endswith(".gz"):
                with store.open_input_stream(path) as file:
                    yield from self._records(io.BufferedReader(file, 2 ** 20), None)
            else:
                with store.open_input_file(path) as file:
                    yield from self._records(io.BufferedReader(file, 2 ** 16), file)

    def _records(self, stream: io.BufferedReader, seekable: object) -> Iterator[tuple]:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:60]!r}")
            headers = _headers(stream)
            size = int(headers["content-length"])
            if any(headers.get(name) not in values for name, values in self.wanted.items()) \
                    or "payload" not in self.columns:
                _skip(stream, size, seekable is not None)
                block = None
            else:
                block = stream.read(size)
                if len(block) < size:
                    raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
            if all(headers.get(name) in values for name, values in self.wanted.items()):
                yield tuple(self._value(column, headers, block) for column in self.columns)

    @staticmethod
    def _value(column: str, headers: dict[str, str], block: bytes | None) -> object:
        if column == "headers":
            return headers
        if column == "payload":
            http = headers.get("content-type", "").startswith("application/http")
            return block.partition(b"\r\n\r\n")[2] if http and block is not None else block
        return headers.get(HEADERS[column])


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    found: dict[str, str] = {}
    while line := stream.readline().decode("utf-8", "replace").rstrip(BREAK):
        name, _, value = line.partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _skip(stream: io.BufferedReader, size: int, seekable: bool) -> None:
    if seekable:
        stream.seek(size, io.SEEK_CUR)
        return
    while size and (part := stream.read(min(size, 2 ** 20))):
        size -= len(part)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``; a schema without ``payload`` leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)


def read_warc(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of the archives under ``path``.

    Equality filters on header columns are applied before a payload is read.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").schema(columns).load(path)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, as archives state it."""
    digits = F.upper(F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0")
                                for at in (1, 11, 21, 31)]))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for null. Line breaks in a value would start a new header and are escaped."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(BREAK)), F.lit(""))


def _record_name(record: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record.cast("string"), F.lit(">"))


def write_warc(pages: DataFrame, path: str, id_column: str, url_column: str, payload_column: str,
               date: Column | None = None, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to new archives under ``path``.

    Payloads (text or binary; null is empty) are wrapped as HTTP responses. Of
    equal payloads from ``least_bytes`` on, the one with the smallest id is
    written in full; the others are ``revisit`` records that name it and carry
    no payload. Their full length stands in ``X-Payload-Length``. Null urls
    leave out the target. Rows without an id get a record without a number, and
    of rows that repeat an id and its payload, each is a full response. Other
    columns are ignored.
    """
    rows = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                         F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
                         (F.current_timestamp() if date is None else date).alias("date"))
            .withColumns({"digest": payload_digest(F.col("payload")), "length": F.octet_length("payload")}))
    # Only payloads that occur again need to know their first record.
    repeated = stored(rows.where(F.col("length") >= least_bytes).groupBy("digest")
                      .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
                      .select("digest", "first"), "repeated-payloads")
    known = rows.join(repeated, "digest", "left")
    revisit = (F.col("first") < F.col("id")) & (F.col("length") >= least_bytes)
    response = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Length: "), F.col("length").cast("string"),
                        F.lit(BREAK * 2)).cast("binary")
    block = F.when(revisit, F.lit(f"HTTP/1.1 200 OK{BREAK * 2}").cast("binary")).otherwise(F.concat(response, "payload"))
    header = F.concat(
        F.lit(VERSION + BREAK),
        F.when(revisit, F.lit(f"WARC-Type: revisit{BREAK}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                              f"identical-payload-digest{BREAK}")).otherwise(F.lit(f"WARC-Type: response{BREAK}")),
        _line("WARC-Record-ID", F.coalesce(_record_name(F.col("id")), F.lit("<urn:record:>"))),
        _line("WARC-Date", F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Refers-To", F.when(revisit, _record_name(F.col("first")))),
        _line("X-Payload-Length", F.col("length")),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"),
        _line("Content-Length", F.octet_length("block")), F.lit(BREAK))
    # A text file's line break between rows is the two empty lines that end a record.
    (known.withColumn("block", block).select(F.concat(header.cast("binary"), "block").cast("string").alias("value"))
     .write.option("lineSep", BREAK * 2).text(path))


def record_number(name: Column) -> Column:
    """The id that ``write_warc`` put into a record's name."""
    return F.nullif(F.regexp_extract(name, "<urn:record:(.*)>", 1), F.lit("")).cast("long")
