"""WARC archives as a Spark data source, for writing and reading.

``df.write.format("warc")`` writes one archive per task; every payload is
wrapped in an HTTP response, and a ``revisit`` record keeps only the headers of
a page whose payload an earlier record holds.  Reading plans groups of files as
partitions.  Filters on the record type and other header columns are applied
after parsing a record's headers, and a payload that a filter rules out or
nobody asks for is skipped, not decoded.  Paths may be in any store that
PyArrow can open; ``.gz`` archives can be read too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from lendspark.session import new_scratch_path

HEADERS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
COLUMNS = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long"
PARTITION_BYTES = 128 << 20
DATE = "1970-01-01T00:00:00Z"
"""Capture date of records; fixed, so that equal input gives equal archives."""

_FIELDS = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Target-URI": "target_uri",
           "WARC-Refers-To": "refers_to", "WARC-Payload-Digest": "payload_digest"}
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, record_type: str, target_uri: str | None, refers_to: str | None,
           payload: bytes) -> bytes:
    """One WARC record; of a revisit the payload's length and digest are kept, not its bytes."""
    revisit = record_type == "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    uri = "".join(c for c in target_uri or "" if c >= " ")
    lines = ["WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {DATE}",
             *([f"WARC-Target-URI: {uri}"] if uri else []),
             *([f"WARC-Refers-To: {refers_to}", f"WARC-Profile: {_SAME_PAYLOAD}"] if revisit else []),
             f"WARC-Payload-Digest: sha1:{sha1_digest(payload)}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _header_lines(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while (line := stream.readline().strip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip()] = value.strip()
    return headers


def records(stream: BinaryIO, wanted: dict[str, frozenset], with_payload: bool) -> Iterator[tuple]:
    """Records whose header columns have a wanted value; blocks of others are passed over."""
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError("not a WARC record: " + line[:40].decode("latin-1"))
            continue
        headers = _header_lines(stream)
        length = int(headers["Content-Length"])
        found = {column: headers.get(name) for name, column in _FIELDS.items()}
        if found["payload_digest"]:
            found["payload_digest"] = found["payload_digest"].partition(":")[2]
        if any(found[column] not in values for column, values in wanted.items()):
            stream.seek(length, 1)
            continue
        start, size = stream.tell(), length
        if headers.get("Content-Type", "").startswith("application/http"):
            stream.readline()
            size = int(_header_lines(stream).get("Content-Length", size))
        left = length - (stream.tell() - start)
        values = (*(found[c] for c in HEADERS), size)
        if with_payload:
            yield *values, stream.read(left) if found["record_type"] != "revisit" else None
        else:
            stream.seek(left, 1)
            yield values


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(None)
        self.paths = paths


class _Reader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.wanted = path, with_payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for item in filters:
            column = item.attribute[0] if isinstance(item, (EqualTo, In)) else None
            if column in HEADERS:
                values = frozenset(item.value if isinstance(item, In) else [item.value]) - {None}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield item

    def partitions(self) -> list[_Files]:
        """Files in order of name, grouped up to ``PARTITION_BYTES``."""
        store, root = pafs.FileSystem.from_uri(self.path)
        info = store.get_file_info(root)
        found = [info] if info.is_file else store.get_file_info(pafs.FileSelector(root, recursive=True))
        groups, held = [], 0
        for file in sorted((f for f in found if f.path.endswith((".warc", ".warc.gz"))), key=lambda f: f.path):
            if not groups or held + file.size > PARTITION_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(file.path)
            held += file.size
        return [_Files(paths) for paths in groups]

    def read(self, partition: _Files) -> Iterator[tuple]:
        store, _ = pafs.FileSystem.from_uri(self.path)
        for path in partition.paths if partition else []:
            with store.open_input_file(path) as file:
                stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else io.BufferedReader(file)
                yield from records(stream, self.wanted, self.with_payload)


class _Written(WriterCommitMessage):
    def __init__(self, path: str):
        self.path = path


class _Writer(DataSourceArrowWriter):
    """Tasks write under hidden names; the commit shows the files of those that succeeded."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, root = pafs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        name = f"{root.rstrip('/')}/{uuid.uuid4().hex}.warc.inprogress"
        with store.open_output_stream(name) as out:
            for batch in iterator:
                for row in range(batch.num_rows):
                    values = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                    out.write(record(values["record_id"], values["record_type"], values["target_uri"],
                                     values["refers_to"], values["payload"] or b""))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        store, _ = pafs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.move(message.path, message.path.removesuffix(".inprogress"))

    def abort(self, messages: list[_Written | None]) -> None:
        store, _ = pafs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.delete_file(message.path)


class WarcDataSource(DataSource):
    """Format ``warc``; option ``payload`` set to ``true`` adds the binary column ``payload``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def _with_payload(self) -> bool:
        return self.options.get("payload", "false").lower() == "true"

    def schema(self) -> str:
        return COLUMNS + (", payload binary" if self._with_payload() else "")

    def reader(self, schema: StructType) -> _Reader:
        return _Reader(self.options["path"], self._with_payload())

    def writer(self, schema: StructType, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take part in filtering."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str | None = None, least_bytes: int = 0) -> str:
    """Write ``pages(page_id, url, html)`` to WARC archives and return their folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the largest ``page_id`` is stored and the others revisit it.  A null html
    is an empty payload.  Rows that share that largest id are all stored, as are
    rows without an id when no equal page has one.
    """
    spark = pages.sparkSession
    register(spark)
    path = path or new_scratch_path(spark, "warc")
    held = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "sha1", F.sha1("html"))
    kept = held.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("kept_id"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")),
                                   F.lit(">"))
    revisit = F.col("kept_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    rows = held.join(kept, "sha1", "left").select(
        name("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, name("kept_id")).alias("refers_to"),
        F.col("html").cast("binary").alias("payload"))
    rows.write.format("warc").mode("append").save(path)
    return path


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Records of all archives in a folder, with their payloads if asked for."""
    register(spark)
    return spark.read.format("warc").option("payload", str(with_payload).lower()).load(path)
