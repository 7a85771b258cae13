"""WARC archives as a Spark data source.

    register(spark)
    df.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Rows have the columns of ``SCHEMA``. Filters on record type and headers are
decided before a payload is looked at; ``option("payload", "false")`` leaves all
payloads out.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
    "payload_bytes long, payload binary"
)
#: Header of each filterable column.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
#: Bytes of archive that a read task takes on, and after which a write task begins a new file.
SPLIT_BYTES = 128 << 20
#: Records returned at a time are cut off at so many payload bytes.
BATCH_BYTES = 8 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _at(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and the path on it; Spark writes local folders as file:/a, file:///a or /a."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def _header(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def read_headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The named fields of the record that begins here, names in lower case; None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields: dict[str, str] = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def skip(stream: io.BufferedIOBase, size: int) -> None:
    if stream.seekable() and not isinstance(stream, gzip.GzipFile):
        stream.seek(size, io.SEEK_CUR)
        return
    while size > 0 and (read := len(stream.read(min(size, 1 << 20)))):
        size -= read


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.split = int(options.get("splitbytes", SPLIT_BYTES))
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep the filters that headers decide; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, EqualTo | In | StringStartsWith) else None
            if column not in HEADERS:
                yield f
            elif isinstance(f, StringStartsWith):
                self.wanted.append((column, "starts", (f.value,)))
            else:
                self.wanted.append((column, "in", f.value if isinstance(f, In) else (f.value,)))

    def partitions(self) -> list[Files]:
        """Committed archives, largest first, grouped up to the split size."""
        fs, root = _at(self.path)
        infos = fs.get_file_info(pyarrow.fs.FileSelector(root)) if fs.get_file_info(root).type == pyarrow.fs.FileType.Directory else [fs.get_file_info(root)]
        sizes = {i.path: i.size for i in infos if i.path.endswith((".warc", ".warc.gz"))}
        commits = [i.path for i in infos if posixpath.basename(i.path).startswith("_committed-")]
        if commits:  # files of failed attempts are in no list
            named = {posixpath.join(root, f) for c in commits for f in json.loads(fs.open_input_stream(c).read())}
            sizes = {p: n for p, n in sizes.items() if p in named}
        groups, room = [], 0
        for path, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
            if size > room:
                groups.append(Files([]))
                room = self.split
            groups[-1].paths.append(path)
            room -= size
        return groups or [Files([])]

    def _keeps(self, row: dict[str, str | None]) -> bool:
        for column, how, values in self.wanted:
            value = row[column]
            if value is None or not (value.startswith(values[0]) if how == "starts" else value in values):
                return False
        return True

    def _records(self, stream: io.BufferedIOBase) -> Iterator[tuple]:
        while (fields := read_headers(stream)) is not None:
            length = int(fields.get("content-length", 0))
            row = {c: fields.get(h) for c, h in HEADERS.items()}
            if not self._keeps(row):
                skip(stream, length)
                continue
            size, payload = length, None
            if fields.get("content-type", "").startswith("application/http"):
                line = stream.readline()
                length -= len(line)
                while length > 0 and (line := stream.readline()):
                    length -= len(line)
                    if line == b"\r\n":
                        break
                    name, _, value = line.partition(b":")
                    if name.lower() == b"content-length":
                        size = int(value)
            if self.payload and row["record_type"] != "revisit":
                payload = stream.read(length)
            else:
                skip(stream, length)
            yield (*row.values(), size, payload)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for path in partition.paths:
            fs, at = _at(self.path)
            with fs.open_input_file(path) as raw:
                stream = io.BufferedReader(raw, 1 << 20) if path.endswith(".warc") else gzip.GzipFile(fileobj=raw)
                rows, held = [], 0
                for row in self._records(stream):
                    rows.append(row)
                    held += 200 + len(row[-1] or b"")
                    if held >= BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)


class WarcWriter(DataSourceArrowWriter):
    """Writes response and revisit records; a list of the files appears once all tasks are done."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.zipped = options.get("compression", "gzip").lower() != "none"
        self.split = int(options.get("splitbytes", SPLIT_BYTES))

    def _record(self, row: dict, date: str) -> bytes:
        payload = row["payload"] or b""
        size = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
        revisit = row["record_type"] == "revisit"
        body = http if revisit else http + payload
        fields = [
            ("WARC-Type", row["record_type"] or "response"),
            ("WARC-Record-ID", row["record_id"] or f"<urn:uuid:{uuid.uuid4()}>"),
            ("WARC-Date", date),
            ("WARC-Target-URI", row["target_uri"]),
            ("WARC-Payload-Digest", row["payload_digest"]),
            ("WARC-Refers-To", row["refers_to"]),
            ("WARC-Profile", _SAME_PAYLOAD if revisit else None),
            ("Content-Type", "application/http;msgtype=response"),
            ("Content-Length", str(len(body))),
        ]
        head = "".join(f"{k}: {_header(v)}\r\n" for k, v in fields if v is not None)
        return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, root = _at(self.path)
        fs.create_dir(root, recursive=True)
        context = TaskContext.get()
        part = context.partitionId() if context else 0
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        files: list[str] = []
        out, size = None, 0
        try:
            for b in iterator:
                for row in b.to_pylist():
                    if out is None or size >= self.split:
                        if out is not None:
                            out.close()
                        files.append(f"part-{part:05d}-{uuid.uuid4().hex}.warc{'.gz' * self.zipped}")
                        out, size = fs.open_output_stream(posixpath.join(root, files[-1]), compression=None), 0
                    record = self._record(row, date)
                    record = gzip.compress(record, 1) if self.zipped else record
                    out.write(record)
                    size += len(record)
        finally:
            if out is not None:
                out.close()
        return Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, root = _at(self.path)
        fs.create_dir(root, recursive=True)
        names = [f for m in messages if m is not None for f in m.files]
        with fs.open_output_stream(posixpath.join(root, f"_committed-{uuid.uuid4().hex}"), compression=None) as out:
            out.write(json.dumps(names).encode())


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write with mode append")
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format "warc" known to the session and let filters reach it, which Spark leaves off for Python sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_records(pages: DataFrame, key: str, url: str, html: str, least: int = 100) -> DataFrame:
    """One record per page, in the columns of ``SCHEMA``; ``key`` becomes the record id ``<urn:page:KEY>``.

    Of pages with equal payloads of at least ``least`` bytes, that with the
    smallest key is a response and the others are revisits that refer to it.
    Smaller payloads are all responses. A null payload is empty. Rows that repeat
    the smallest key are responses too.
    """
    raw = F.coalesce(F.col(html).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(
        F.col(key).alias("_key"), F.col(url).alias("target_uri"), raw.alias("payload"),
        F.octet_length(raw).cast("long").alias("payload_bytes"), F.sha2(raw, 256).alias("_digest"),
    )
    repeated = (
        rows.where(F.col("payload_bytes") >= least)
        .groupBy("_digest")
        .agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select("_digest", "_first")
    )

    def urn(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    again = F.col("_first").isNotNull() & ~F.col("_first").eqNullSafe(F.col("_key"))
    return rows.join(repeated, "_digest", "left").select(
        urn("_key").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.concat(F.lit("sha256:"), F.col("_digest")).alias("payload_digest"),
        F.when(again, urn("_first")).alias("refers_to"),
        "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )
