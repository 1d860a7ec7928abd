"""WARC archives: one gzip member for each record, read sequentially.

A page whose payload another page also has is written as a ``revisit`` record that refers to the
other's ``response`` and holds the HTTP header only. The reader decompresses a file incrementally,
member by member, frames each record by its content length, and verifies its digests.

Files are written and read through pyarrow's filesystems, so the folder may be a mounted one or lie
in an object store. A task writes to names of its own attempt, and only the files that finished
tasks report are read, so lost or repeated tasks leave no half or double archives.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.llm.tables import written
from keystep.workers import ship_package

CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    """A header block; line breaks in values would end the field, so they become spaces."""
    lines = [f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def record_bytes(record_id: str | None, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit if ``refers_to`` is given."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if record_id is None else f"<urn:page:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to else None,
        "WARC-Profile": REVISIT_PROFILE if refers_to else None,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_header("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """The unpacked gzip members of ``file``, read by chunks; holds one member at a time."""
    data = file.read(CHUNK)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data and not (data := file.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
        yield b"".join(parts)
        data = data or file.read(CHUNK)


def _fields(header: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in header.decode().split("\r\n")[1:])}


def _page(uri: str | None) -> str | None:
    return uri[len("<urn:page:") : -1] if uri and uri.startswith("<urn:page:") else None


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS`` of one unpacked record; ``ValueError`` if it is damaged."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    block = rest[: int(fields["content-length"])]
    if rest[len(block) :] != b"\r\n\r\n" or len(block) != int(fields["content-length"]):
        raise ValueError(f"record {fields['warc-record-id']} doesn't have the length it states")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    if _digest(block) != fields["warc-block-digest"] or not revisit and _digest(payload) != fields["warc-payload-digest"]:
        raise ValueError(f"record {fields['warc-record-id']} doesn't match its digest")
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    size = int(_fields(http)["content-length"])
    return _page(fields["warc-record-id"]), fields["warc-type"], fields.get("warc-target-uri"), _page(fields.get("warc-refers-to")), digest, size, None if revisit else payload


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) under the folder ``path``; returns its files' paths.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with the largest ``page_id``
    is the response and the others revisit it. Smaller payloads, null ones (which are empty) and
    pages without an id are responses. ``date`` is the records' date. Rows that repeat the largest
    ``page_id`` are all responses.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    key = [F.sha1(payload.cast("binary")).alias("sha1"), F.octet_length(payload).alias("size")]
    large = F.octet_length(payload) >= min_revisit_bytes
    shared = pages.where(large).select("page_id", *key).groupBy("sha1", "size")
    shared = written(shared.agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1 AND latest IS NOT NULL").drop("n"), "shared-payloads")
    records = (
        pages.select(F.col("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html"), *key)
        .join(shared.hint("merge"), ["sha1", "size"], "left")
        .select(
            F.col("page_id").cast("string"),
            "url",
            # A revisit's record needs the payload for its digest and length.
            F.col("html").cast("binary"),
            F.when(F.col("page_id") != F.col("latest"), F.col("latest").cast("string")).alias("refers_to"),
        )
    )

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = pa.fs.FileSystem.from_uri(path)
        files.create_dir(folder, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or files.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(record_bytes(page_id, url, html, refers_to, date))
        if out:
            out.close()
            yield pa.record_batch([[f"{path}/{name}"]], ["path"])

    return written(records.mapInArrow(archived, "path string"), "archives")


def read_warc(archives: DataFrame) -> DataFrame:
    """Every record of the files in ``archives`` (``path``), one task for each file or more.

    Columns: ``record_id`` (null for pages without an id), ``record_type, target_uri, refers_to, payload_digest`` (SHA-1 in lower-case
    hex), ``payload_bytes`` and ``payload``. A revisit states its full payload's digest and length
    and has a null ``payload``. A damaged archive fails with the record's id.
    """
    ship_package(archives.sparkSession)
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                files, file = pa.fs.FileSystem.from_uri(uri)
                rows, size = [], 0
                with files.open_input_stream(file, compression=None) as stream:
                    for record in members(stream):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 16 * CHUNK:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    n = max(1, archives.count())
    return archives.repartition(n, "path").mapInArrow(records, RECORDS)
