"""Reading and writing WARC archives as a Spark data source.

Archives are written as ``.warc.gz`` files with one gzip member per record.
Members carry their length in the gzip header (the ``sl`` field of the WARC
recommendations), so a reader can step over records it does not want; members
without it are decompressed and discarded.  Archives with several records in
a member and plain ``.warc`` files are read too.

    register(spark)
    df.write.format("warc").mode("append").save(path)
    spark.read.format("warc").load(path).where("record_type = 'response'")
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    In, InputPartition, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_length bigint, payload_digest string, payload binary")
HEADER_COLUMNS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type",
                  "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To"}
FILE_BYTES = 256 * 1024 * 1024  # a task starts another file beyond this size
BATCH_BYTES = 8 * 1024 * 1024
READ_BYTES = 64 * 1024
READABLE = (".warc.gz", ".warc")
_ARCHIVE = re.compile(r"\.w?arc(\.w[ae]t)?(\.(gz|bz2|xz|zst|lz4))?$", re.IGNORECASE)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = b"\x1f\x8b"
MANIFEST = "_written-"
WRITTEN = "tessera-"  # files of this writer, as opposed to other archives in the folder


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a folder given as a path or URI."""
    path = re.sub(r"^s3[an]://", "s3://", path)  # names of Hadoop for the same store
    if "://" in path or path.startswith("file:"):
        if path.startswith("file:"):
            path = "file:///" + path.removeprefix("file:").lstrip("/")
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def encode_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member that states its own length."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    plain = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() \
        + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(plain) + packer.flush()
    length = 10 + 2 + 12 + len(body) + 8
    return (b"\x1f\x8b\x08\x04" + b"\0" * 5 + b"\xff"
            + struct.pack("<H2sHII", 12, b"sl", 8, length & 0xFFFFFFFF, len(plain) & 0xFFFFFFFF)
            + body + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF))


def member_length(start: bytes, record: int) -> int | None:
    """The length a gzip member states in its header, if it does and holds no
    more than one record of ``record`` bytes."""
    if len(start) >= 24 and start[:2] == GZIP and start[3] & 4 and start[12:16] == b"sl\x08\0":
        packed, plain = struct.unpack_from("<II", start, 16)
        # Lengths from 4 GiB on do not fit the field.
        return packed if plain == record and packed else None
    return None


def parse_headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return dict((k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines[1:]) if k)


def scan_records(stream, wanted) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of the records whose headers pass ``wanted``.  The
    blocks of other records are not kept, and not read where they can be
    stepped over."""
    position = 0
    while True:
        stream.seek(position)
        start = stream.read(READ_BYTES)
        if not start:
            return
        unpacker = zlib.decompressobj(31) if start.startswith(GZIP) else None
        plain, read, step = bytearray(), 0, None

        def add(chunk: bytes) -> None:
            nonlocal read
            read += len(chunk)
            plain.extend(unpacker.decompress(chunk) if unpacker else chunk)

        def more(inside: bool) -> bool:
            """Read on; false at the end of the member or plain file."""
            chunk = b"" if unpacker and unpacker.eof else stream.read(READ_BYTES)
            if not chunk and (inside or unpacker and not unpacker.eof):
                raise ValueError(f"archive ends inside a record after byte {position}")
            add(chunk)
            return bool(chunk)

        add(start)
        while True:
            while plain[:1] in (b"\r", b"\n"):
                del plain[:1]
            if not plain:
                if more(inside=False):
                    continue
                break
            while (end := plain.find(b"\r\n\r\n")) < 0:
                more(inside=True)
            if not plain.startswith(b"WARC/"):
                raise ValueError(f"no record where one should start, after byte {position}")
            headers = parse_headers(bytes(plain[:end]))
            size, keep = int(headers["Content-Length"]), wanted(headers)
            if not keep and (step := member_length(start, end + 4 + size + 4)):
                break
            del plain[:end + 4]
            while len(plain) < size:
                if not keep:
                    size -= len(plain)
                    plain.clear()
                more(inside=True)
            if keep:
                yield headers, bytes(plain[:size])
            del plain[:size]
        position += step or read - len(unpacker.unused_data if unpacker else b"")


def record_row(headers: dict[str, str], block: bytes) -> tuple:
    """The columns of a record.  A stored payload must match the length and
    digest that its headers state."""
    digest = (headers.get("WARC-Payload-Digest") or "").removeprefix("sha1:") or None
    payload, length = None, None
    if headers.get("Content-Type", "").startswith("application/http"):
        http, _, body = block.partition(b"\r\n\r\n")
        stated = {k.lower(): v for k, v in parse_headers(http).items()}.get("content-length")
        length = int(stated) if stated else None
        if headers["WARC-Type"] != "revisit":
            payload = body
            if digest not in (None, payload_digest(body)) or length not in (None, len(body)):
                raise ValueError(f"damaged payload in record {headers.get('WARC-Record-ID')}")
            length = len(body)
    return (*(headers.get(h) for h in HEADER_COLUMNS.values()), length, digest, payload)


class WarcReader(DataSourceReader):
    """Reads one archive file per partition and tests pushed filters on the
    headers, before a payload is unpacked."""

    def __init__(self, path: str):
        self.path = path
        self.tests: list[tuple[str, list]] = []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if column in HEADER_COLUMNS:
                values = [f.value] if isinstance(f, EqualTo) else list(f.value)
                self.tests.append((HEADER_COLUMNS[column], values))
            else:
                yield f

    def partitions(self):
        fs, root = open_folder(self.path)
        found = [f.path for f in fs.get_file_info(pafs.FileSelector(root))]
        manifests = [p for p in found if p.rpartition("/")[2].startswith(MANIFEST)]
        if manifests:  # written files of failed attempts are not listed in any manifest
            names = [n for m in manifests for n in json.loads(fs.open_input_stream(m).readall())]
            others = [p for p in found if not p.rpartition("/")[2].startswith(WRITTEN)]
            found = {*others, *(f"{root.rstrip('/')}/{n}" for n in names)}
        archives = sorted(p for p in found if _ARCHIVE.search(p))
        if unknown := [p for p in archives if not p.lower().endswith(READABLE)]:
            raise ValueError(f"only {' and '.join(READABLE)} archives can be read, not {', '.join(unknown[:5])}")
        return [InputPartition(p) for p in archives]

    def read(self, partition):
        if partition is None:  # Spark's stand-in for a folder without archives
            return
        fs, _ = open_folder(self.path)
        fields = [f.name for f in pa_schema()]
        rows, size = [], 0
        with fs.open_input_file(partition.value) as stream:
            for headers, block in scan_records(
                    stream, lambda h: all(h.get(k) in v for k, v in self.tests)):
                rows.append(record_row(headers, block))
                size += len(block)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(fields, r)) for r in rows], pa_schema())
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(fields, r)) for r in rows], pa_schema())


def pa_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in SCHEMA.split(", "))])


class WarcWriter(DataSourceArrowWriter):
    """Every task writes files of its own names; they count once the job's
    manifest lists them, so a repeated or lost task leaves no record twice."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator):
        fs, root = open_folder(self.path)
        fs.create_dir(root, recursive=True)
        names, stream = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if stream is None or stream.tell() > FILE_BYTES:
                    if stream is not None:
                        stream.close()
                    names.append(f"{WRITTEN}{uuid.uuid4().hex}.warc.gz")
                    stream = fs.open_output_stream(f"{root}/{names[-1]}", compression=None)
                    stream.write(encode_record(
                        {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                         "WARC-Date": self.date, "Content-Type": "application/warc-fields"},
                        b"format: WARC File Format 1.1\r\n"))
                stream.write(self.encode(row))
        if stream is not None:
            stream.close()
        message = WriterCommitMessage()
        message.names = names
        return message

    def encode(self, row: dict) -> bytes:
        revisit, payload = row["record_type"] == "revisit", row["payload"] or b""
        http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {row['payload_length']}\r\n\r\n").encode()
        return encode_record(
            {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"],
             "WARC-Date": self.date, "WARC-Target-URI": row["target_uri"],
             "WARC-Refers-To": row["refers_to"],
             "WARC-Profile": REVISIT_PROFILE if revisit else None,
             "WARC-Payload-Digest": f"sha1:{row['payload_digest'] or payload_digest(payload)}",
             "Content-Type": "application/http; msgtype=response"}, http + (b"" if revisit else payload))

    def commit(self, messages):
        fs, root = open_folder(self.path)
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(f"{root}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([n for m in messages if m for n in m.names]).encode())

    def abort(self, messages):
        """An empty manifest keeps the files of this attempt from being read."""
        self.commit([])


class WarcSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """A WARC record per page.  Of pages with equal payloads of at least
    ``min_bytes`` bytes the smallest id is the response, and the others are
    revisits that refer to it and store no payload.

    A missing html counts as empty.  Header values keep no line breaks.
    """
    page = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\r\n]+", " ").alias("target_uri"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    page = page.withColumn("payload_length", F.length("payload").cast("bigint")) \
               .withColumn("content", F.sha2("payload", 256))
    # Grouped by one more column than the join uses: the join then shuffles
    # both sides itself and Spark can split the pages of a common payload.
    first = page.groupBy("content", "payload_length").agg(F.min("id").alias("first")) \
                .select("content", "first")
    repeated = (F.col("payload_length") >= min_bytes) & (F.col("id") > F.col("first"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return page.join(first, "content").select(
        name("id").alias("record_id"), F.when(repeated, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(repeated, name("first")).alias("refers_to"), "payload_length",
        F.when(repeated, digest_column("payload")).alias("payload_digest"),
        F.when(~repeated, F.col("payload")).alias("payload"))


def digest_column(payload: str):
    """SHA-1 in base 32, from built-in functions: 160 bits are 32 letters of five."""
    digest = F.sha1(payload)
    letters = []
    for k in range(4):  # ten hexadecimal digits are eight letters
        number = F.conv(F.substring(digest, 10 * k + 1, 10), 16, 10).cast("bigint")
        letters += [F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
                                (F.shiftright(number, 5 * (7 - j)) % 32 + 1).cast("int"), F.lit(1))
                    for j in range(8)]
    return F.concat(*letters)


def page_id(record: str):
    """The page id in a record id written by ``page_records``."""
    return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1)
