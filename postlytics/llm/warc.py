"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading plans one partition per archive file, takes over conditions on header
fields, and parses a record's header before anything else: the body of a record
that is not wanted, or whose payload the schema does not ask for, is skipped.
Writing makes one file per task and records the finished files on commit, so
what failed or repeated tasks leave behind is never read.

Columns: record_id, record_type, target_uri, refers_to, payload_digest (bare
base32 SHA-1), payload_bytes, payload. ``register(spark)`` makes the format known.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: Columns that come straight from a header field, so that conditions on them need no body.
FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
          "refers_to": "warc-refers-to"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes of one batch handed to Spark.
BATCH_BYTES = 16 << 20


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let it take over conditions."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def shared_path(spark: SparkSession, path: str) -> str:
    """``path`` on the default file system that the session names, if it names none itself.

    The tasks that write archives know no session settings, so they get whole URIs.
    """
    default = spark.conf.get("spark.hadoop.fs.defaultFS", "file:///")
    return path if urlsplit(path).scheme else f"{default.rstrip('/')}/{path.lstrip('/')}"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it. Spark's names for S3 are understood."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    path = re.sub(r"^s3[an]://", "s3://", path)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    try:
        return fs.FileSystem.from_uri(path)
    except OSError:
        # A bucket's region cannot be looked up from a closed network; the configured one serves then.
        if not path.startswith("s3://"):
            raise
        return fs.S3FileSystem(), path[5:]


class WarcSource(DataSource):
    """Options: path; ``verify`` (true: compare each payload read with its digest)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema, self.options.get("verify", "false").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added; write to a new path")
        return WarcWriter(self.options["path"])


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, verify: bool):
        self.path, self.schema, self.verify = path, schema, verify
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in FIELDS:
                values = set(f.value if isinstance(f, In) else [f.value])
                field = FIELDS[f.attribute[0]]
                self.wanted[field] = self.wanted.get(field, values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        store, path = file_system(self.path)
        found = store.get_file_info(fs.FileSelector(path)) if store.get_file_info(path).type == fs.FileType.Directory else []
        commits = [f.path for f in found if f.base_name.startswith("_files-")]
        if commits:
            names = [n for c in commits for n in json.loads(store.open_input_stream(c).read())]
            return [Archive(f"{path}/{n}") for n in names]
        return [Archive(f.path) for f in found if f.path.endswith((".warc", ".warc.gz"))] or ([] if found else [Archive(path)])

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(self.path)
        schema = to_arrow_schema(self.schema)
        rows, size = [], 0
        with store.open_input_file(partition.path) as raw:
            stream = io.BufferedReader(raw, 1 << 20)
            stream = gzip.open(stream) if partition.path.endswith(".gz") else stream
            for record in records(stream, self.wanted, "payload" in schema.names or self.verify, self.verify):
                rows.append({name: record.get(name) for name in schema.names})
                size += 500 + len(rows[-1].get("payload") or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def header(stream) -> tuple[str, dict[str, str]]:
    """The first line of a header and its fields by lower-cased name; an empty line at the end of a file."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    fields = {}
    while first and (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        fields[name.decode().strip().lower()] = value.decode().strip()
    return first.decode().strip(), fields


def records(stream, wanted: dict[str, set], payloads: bool, verify: bool) -> Iterator[dict]:
    """The wanted records of an archive, in order; bodies are passed over where nothing in them is asked for."""
    while True:
        version, fields = header(stream)
        if not version:
            return
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        end = stream.tell() + int(fields["content-length"])
        if all(fields.get(name) in values for name, values in wanted.items()):
            record = {column: fields.get(name) for column, name in FIELDS.items()}
            record["payload_digest"] = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
            if fields.get("content-type", "").startswith("application/http"):
                _, http = header(stream)
                record["payload_bytes"] = int(http.get("content-length", end - stream.tell()))
            else:
                record["payload_bytes"] = end - stream.tell()
            if payloads and fields["warc-type"] != "revisit":
                record["payload"] = stream.read(end - stream.tell())
                if verify and (digest(record["payload"]), len(record["payload"])) != (
                    record["payload_digest"], record["payload_bytes"]
                ):
                    raise ValueError(f"damaged payload in record {record['record_id']}")
            yield record
        stream.seek(end)


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(row: dict) -> bytes:
    """One record. The body is an HTTP response; a revisit keeps its header and leaves out the payload."""
    payload = row.get("payload") or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": row.get("target_uri"), "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Refers-To": row.get("refers_to"), "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body),
    }
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + body + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = file_system(self.path)
        store.create_dir(path, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc"
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(record_bytes({c: batch.column(c)[i].as_py() for c in batch.schema.names}))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = file_system(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/_files-{uuid.uuid4().hex}") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())
