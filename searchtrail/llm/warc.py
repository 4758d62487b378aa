"""WARC archives as a Spark data source, written and read by Python workers.

    spark.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(folder)
    read_warc(spark, folder).where("type = 'response'")

Reading plans one partition for each file, so writers should keep files moderate.
Filters on record type and other header columns are applied to the WARC headers
before anything else of a record is looked at; payloads of records that fail them, or
all payloads with the option ``payload`` set to false, are passed over undecoded.
Any store that pyarrow can open will do.

``page_records`` turns web pages into records in which equal payloads are stored once.
"""

from __future__ import annotations

import base64
import gzip
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
    StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StringType, StructType

from ..session import new_run_dir, written

SCHEMA = ("record_id string, type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
#: Header of each column.
HEADERS = {"record_id": "WARC-Record-ID", "type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_DATE = "1970-01-01T00:00:00Z"
_IDS = ("record_id", "refers_to")
_BATCH_BYTES = 8 * 2**20


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


@dataclass
class _File(InputPartition):
    path: str


class WarcDataSource(DataSource):
    """Options: ``path``, and ``payload`` (true or false) for reading."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], str(self.options.get("payload", "true")).lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder")
        return WarcWriter(self.options["path"])


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task. Archives get names that readers see only once all
    tasks are done, so that lost or repeated tasks leave no records behind."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        name = posixpath.join(folder, f"_part-{uuid.uuid4().hex}.warc.gz")
        with store.open_output_stream(name, compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(gzip.compress(format_record(row), compresslevel=4, mtime=0))
        return _Written([name])

    def commit(self, messages: list[_Written | None]) -> None:
        store, _ = _store(self.path)
        for name in (f for m in messages if m for f in m.files):
            folder, file = posixpath.split(name)
            store.move(name, posixpath.join(folder, file.removeprefix("_")))

    def abort(self, messages: list[_Written | None]) -> None:
        store, _ = _store(self.path)
        for name in (f for m in messages if m for f in m.files):
            store.delete_file(name)


def format_record(row: dict) -> bytes:
    """A record of one web answer. A revisit has only the head of the answer, which
    still tells the length of the payload."""
    size = row["payload_bytes"] if row["payload_bytes"] is not None else len(row["payload"] or b"")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if row["type"] != "revisit":
        block += row["payload"] or b""
    head = ["WARC/1.1", f"WARC-Date: {_DATE}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    for column, name in HEADERS.items():
        if row[column] is not None:
            value = row[column].replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A") if column == "target_uri" else row[column]
            head.append(f"{name}: <{value}>" if column in _IDS else f"{name}: {value}")
    if row["type"] == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | StringStartsWith | IsNotNull) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[_File]:
        store, folder = _store(self.path)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        return [_File(i.path) for i in sorted(found, key=lambda i: i.path)
                if i.is_file and i.base_name[0] not in "_." and ".warc" in i.base_name]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.path)
        rows, size = [], 0
        with store.open_input_stream(partition.path, compression=None) as raw:
            plain = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            for row in read_records(io.BufferedReader(plain, 2**18), self._wanted, self.payload):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size > _BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    def _wanted(self, row: dict) -> bool:
        for f in self.filters:
            value = row[f.attribute[0]]
            if value is None or isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value \
                    or isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [*HEADERS, "payload_bytes", "payload"]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)


def _head(stream: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the next empty line, by lower-case name."""
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields


def read_records(stream: io.BufferedReader, wanted, payload: bool = True) -> Iterator[dict]:
    """Rows of the records in an archive whose headers are ``wanted``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = _head(stream)
        row = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
        for column in _IDS:
            row[column] = row[column].strip("<>") if row[column] is not None else None
        if row["target_uri"] is not None:
            row["target_uri"] = row["target_uri"].replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
        left = int(fields.get("content-length", 0))
        row |= {"payload_bytes": left, "payload": None}
        if wanted(row):
            if fields.get("content-type", "").startswith("application/http"):
                before = left
                lines = []
                while left and (part := stream.readline()) not in (b"\r\n", b"\n", b""):
                    left -= len(part)
                    lines.append(part)
                left -= len(part) if before else 0
                answer = _head(io.BufferedReader(io.BytesIO(b"".join(lines))))
                row["payload_bytes"] = int(answer.get("content-length", left))
            if payload and row["type"] != "revisit":
                row["payload"] = stream.read(left)
                left = 0
            _skip(stream, left)
            yield row
        else:
            _skip(stream, left)


def _skip(stream: io.BufferedReader, n: int) -> None:
    while n > 0 and (part := stream.read(min(n, 2**20))):
        n -= len(part)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records under ``path``. Filters only reach Python sources if the session
    allows it, so this turns that on."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


@F.arrow_udf(StringType())
def _base32(digests: pa.Array) -> pa.Array:
    """Digests in hexadecimal as WARC headers spell them."""
    return pa.array([base64.b32encode(bytes.fromhex(d.as_py())).decode() for d in digests], pa.string())


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records for ``pages`` (page_id, url, html), in which equal payloads of at least
    ``least_bytes`` are stored once: with the largest page_id, to which the others refer.

    Null html is empty. Rows that share the largest page_id are all stored.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("sha1", F.sha1("payload"))
    bytes_ = F.octet_length("payload").cast("long")
    shared = written(rows.where(bytes_ >= least_bytes).groupBy("sha1")
                     .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-payloads")
    joined = rows.join(shared.select("sha1", "first"), "sha1", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))

    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return joined.select(
        name("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("type"),
        F.col("url").alias("target_uri"), F.when(revisit, name("first")).alias("refers_to"), F.concat(F.lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        bytes_.alias("payload_bytes"), F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` in a new folder and read back what the archives hold of each."""
    spark = pages.sparkSession
    spark.dataSource.register(WarcDataSource)
    folder = f"{new_run_dir(spark, 'warc')}/archives"
    page_records(pages, least_bytes).write.format("warc").mode("append").save(folder)
    return archived_payloads(spark, folder)


def archived_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Per page in the archives of ``folder``: page_id, payload_bytes, payload_digest,
    record_type and refers_to.

    Length and digest of a response are those of the payload that is stored. A revisit
    has none, so its headers tell both, and only those are read.
    """
    number = lambda c: F.nullif(F.regexp_replace(c, "^urn:page:", ""), F.lit("")).cast("long")
    about = lambda size, digest: (number("record_id").alias("page_id"), size.alias("payload_bytes"), digest.alias("payload_digest"),
                                  F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
    responses = read_warc(spark, folder).where("type = 'response'").select(
        *about(F.octet_length("payload").cast("long"), _base32(F.sha1("payload"))))
    revisits = read_warc(spark, folder, payload=False).where("type = 'revisit'").select(
        *about(F.col("payload_bytes"), F.regexp_replace("payload_digest", "^sha1:", "")))
    return responses.union(revisits)
