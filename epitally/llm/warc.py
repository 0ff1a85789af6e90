"""WARC archives as a Spark data source, written and read in parallel.

``register`` makes the format ``warc`` known to a session and turns on the
setting by which Spark hands filters to Python sources.  Writing takes the
columns of ``RECORD`` and reading returns them.  Paths may be local or in any
store that pyarrow opens; on a cluster they must be shared.

Any WARC archive can be read, plain or compressed.  Those written here are
compressed with one gzip member for each record, as the standard asks.  The
member's extra field holds its length, so that this reader can pass over a
payload without decoding it; other tools ignore that field.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import Row, StructType

from epitally.session import run_folder, table_path

RECORD = ("warc_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
#: Columns that come from headers, so that filters on them spare the payload.
HEADERS = {"warc_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Bytes"}
_GZIP = 31
#: Header of a gzip member with an extra field: magic number and flags, time, system, then size, name, size and value of the field.
_MEMBER = struct.Struct("<4sIHH2sHQ")
_MAGIC, _LENGTH_FIELD = b"\x1f\x8b\x08\x04", b"ML"
_MANIFEST = "manifest.json"
_FILE_BYTES = 256 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (pyarrow.fs.LocalFileSystem(), path)


def _clean(value: object) -> str:
    """A header value on one line; line breaks in it would end the header."""
    return " ".join(str(value).splitlines())


def _packed(data: bytes) -> bytes:
    """One gzip member that tells its own length."""
    packer = zlib.compressobj(level=1, wbits=-15)
    body = packer.compress(data) + packer.flush() + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    return _MEMBER.pack(_MAGIC, 0, 0xFF00, 12, _LENGTH_FIELD, 8, _MEMBER.size + len(body)) + body


def _member_length(start: bytes) -> int | None:
    """The length of a gzip member, if it tells."""
    if len(start) < _MEMBER.size:
        return None
    magic, _, _, _, field, _, length = _MEMBER.unpack_from(start)
    return length if (magic, field) == (_MAGIC, _LENGTH_FIELD) else None


class _Content:
    """The plain content of an archive; gzip members are inflated one after the other."""

    def __init__(self, stream: io.BufferedReader):
        self.stream, self.buffer, self.member, self.end = stream, bytearray(), None, None
        self.packed = stream.peek(2)[:2] == b"\x1f\x8b"

    def _more(self) -> bool:
        """Read on, but not beyond the end of a member; false at the end of the file."""
        chunk = self.stream.read(1 << 12)
        if not self.packed:
            self.buffer += chunk
        elif chunk:
            if self.member is None:
                self.member, length = zlib.decompressobj(wbits=_GZIP), _member_length(chunk)
                self.end = length and self.stream.tell() - len(chunk) + length
            self.buffer += self.member.decompress(chunk)
            if self.member.eof:
                self.stream.seek(-len(self.member.unused_data), 1)
                self.member = None
        elif self.member:
            raise EOFError("the archive ends within a record")
        return bool(chunk)

    def line(self) -> bytes:
        """The next line with its end; nothing at the end of the file."""
        end, seen = self.buffer.find(b"\n"), 0
        while end < 0:
            seen = len(self.buffer)
            if not self._more():
                end = seen - 1
                break
            end = self.buffer.find(b"\n", seen)
        out = bytes(self.buffer[:end + 1])
        del self.buffer[:end + 1]
        return out

    def take(self, size: int, keep: bool = True) -> bytes | None:
        """The next ``size`` bytes, which are only passed over if not to ``keep``."""
        out = bytearray()
        while True:
            part = self.buffer[:size]
            del self.buffer[:size]
            size -= len(part)
            if keep:
                out += part
            if not size:
                return bytes(out) if keep else None
            if not self._more():
                raise EOFError("the archive ends within a record")

    def skip_member(self) -> bool:
        """Pass over the rest of a record whose member tells its length, unless all of it is decoded already."""
        known = self.member is not None and self.end is not None
        if known:
            self.stream.seek(self.end)
            self.buffer.clear()
            self.member = None
        return known

    def headers(self) -> dict[str, str]:
        """The next record's headers by their names in lower case; none at the end of the file."""
        while (line := self.line()) and not line.strip():
            pass
        if line and not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        found, name = {}, ""
        while line and (line := self.line()).strip():
            text = line.decode("utf-8", "replace")
            if text[0] in " \t" and name:
                found[name] += " " + text.strip()
            else:
                name, _, value = text.partition(":")
                name = name.strip().lower()
                found[name] = value.strip()
        return found


def record_bytes(row: Row) -> bytes:
    """One compressed record, dated now.  Null headers are left out, and a revisit has no payload."""
    payload = b"" if row["warc_type"] == "revisit" else bytes(row["payload"] or b"")
    lines = ["WARC/1.1", f"WARC-Date: {dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}", *(f"{name}: {_clean(row[column])}" for column, name in HEADERS.items() if row[column] is not None)]
    if row["warc_type"] == "revisit":
        lines.append(f"WARC-Profile: {_SAME_PAYLOAD}")
    lines.append(f"Content-Length: {len(payload)}")
    return _packed(b"".join(("\r\n".join(lines).encode(), b"\r\n\r\n", payload, b"\r\n\r\n")))


def read_records(stream: io.BufferedReader, wanted: dict[str, set[str]], with_payload: bool = True) -> Iterator[tuple]:
    """Records whose headers have one of the wanted values; other payloads are passed over.

    The payload is all that follows a record's headers, so that of a crawled
    response begins with the HTTP headers.
    """
    content = _Content(stream)
    while headers := content.headers():
        length = int(headers["content-length"])
        fields = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        chosen = all(fields[column] in values for column, values in wanted.items())
        payload = None
        if chosen and with_payload:
            payload = content.take(length)
        elif not content.skip_member():
            content.take(length, keep=False)
        if chosen:
            yield (*(fields[c] for c in HEADERS if c != "payload_bytes"), int(fields["payload_bytes"] or length), payload)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


@dataclass
class ArchivePart(InputPartition):
    files: list[str]


class WarcSource(DataSource):
    """``path``: an archive or a folder of them.  ``payload`` set to false reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return WarcWriter(self.options["path"])


class WarcWriter(DataSourceWriter):
    """Every task attempt writes files of its own; only those in the manifest count."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, rows: Iterator[Row]) -> Written:
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        files, out, size = [], None, 0
        for row in rows:
            if out is None:
                files.append(f"part-{uuid.uuid4().hex}.warc.gz")
                out, size = store.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
            data = record_bytes(row)
            out.write(data)
            size += len(data)
            if size >= _FILE_BYTES:
                out.close()
                out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{_MANIFEST}") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())


class WarcReader(DataSourceReader):
    """One partition per archive; equality filters on header columns are applied before payloads are read."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In)) else None
            if column in HEADERS and column != "payload_bytes":
                values = {one.value} if isinstance(one, EqualTo) else set(one.value) - {None}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield one

    def partitions(self) -> list[ArchivePart]:
        """The manifest's archives, or where there is none, all that lie below the path."""
        store, folder = _store(self.path)
        if store.get_file_info(folder).type == pyarrow.fs.FileType.File:
            return [ArchivePart([folder])]
        if store.get_file_info(f"{folder}/{_MANIFEST}").type == pyarrow.fs.FileType.File:
            with store.open_input_stream(f"{folder}/{_MANIFEST}") as stream:
                files = [f"{folder}/{name}" for name in json.loads(stream.read())]
        else:
            below = store.get_file_info(pyarrow.fs.FileSelector(folder, recursive=True))
            files = sorted(f.path for f in below if f.is_file and f.path.lower().endswith((".warc", ".warc.gz")))
            if not files:
                raise FileNotFoundError(f"no archives in {self.path}")
        return [ArchivePart([f]) for f in files] or [ArchivePart([])]

    def read(self, partition: ArchivePart) -> Iterator[tuple]:
        store, _ = _store(self.path)
        for name in partition.files:
            with io.BufferedReader(store.open_input_file(name), 1 << 16) as stream:
                yield from read_records(stream, self.wanted, self.with_payload)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One record for each page, with its html in UTF-8 as payload (null: empty).

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is the response and the others revisit it.  Smaller
    ones are all responses.  Pages must have an id; those without one are left
    out.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    named = (pages.where("page_id is not null")
             .select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
             .withColumn("digest", F.sha1("payload")).withColumn("payload_bytes", F.length("payload").cast("long")))
    owners = named.groupBy("digest").agg(F.max("page_id").alias("owner"))
    revisit = (F.col("owner") != F.col("page_id")) & (F.col("payload_bytes") >= least_bytes)
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    return named.join(owners, "digest").select(
        F.when(revisit, "revisit").otherwise("response").alias("warc_type"), urn("page_id").alias("record_id"), "target_uri",
        F.when(revisit, urn("owner")).alias("refers_to"), F.concat(F.lit("sha1:"), _base32("digest")).alias("payload_digest"),
        "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def _base32(column: str) -> F.Column:
    """A hexadecimal SHA-1 in base 32: five digits of four bits make four digits of five."""
    parts = [F.lpad(F.upper(F.conv(F.substring(column, 1 + 10 * i, 10), 16, 32)), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def register(spark: SparkSession) -> None:
    """Make the format known to this session."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write all pages as archives below ``path``."""
    register(pages.sparkSession)
    page_records(pages).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives below ``path``."""
    register(spark)
    return spark.read.format("warc").option("payload", str(with_payload)).load(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives, then list the records that are read back.

    Size and digest of a response are those of the payload as read; a revisit has none, so its headers count.
    """
    path = run_folder(spark, "pages")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    number = lambda column: F.regexp_extract(column, "page:(-?[0-9]+)", 1).cast("long")
    response = F.col("warc_type") == "response"
    return read_archives(spark, path).withColumn("digest", F.sha1("payload")).select(
        number("record_id").alias("page_id"),
        F.when(response, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, _base32("digest")).otherwise(F.expr("substring(payload_digest, 6)")).alias("payload_digest"),
        F.col("warc_type").alias("record_type"), F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
