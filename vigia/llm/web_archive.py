"""WARC archives written and read by Spark tasks, record by record.

Archives are read as a table of chunks: a payload of any size becomes rows with
its record's identifier, a chunk number and the digest so far, so no task ever
holds a whole record. Repeated payloads are stored once; the other records of
an equal payload are revisits of it.

Tasks write through `pyarrow.fs`, so the folder can be local to a shared mount
or in a store that pyarrow knows (hdfs, s3, gs). A task that is run again writes
a new file, and only files that a finished task reports are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Equal payloads of fewer bytes are stored again.
REVISIT_BYTES = 1000
CHUNK_BYTES = 1 << 20
#: A task starts a new archive beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Repeated payloads up to this number are sent to every executor; more are joined by shuffle.
BROADCAST_PAYLOADS = 200_000

CHUNKS = """page_id long, record_type string, target_uri string, refers_to long, declared_sha1 string,
            chunk long, data binary, bytes_so_far long, sha1_so_far string, last boolean"""


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    parts = urlsplit(folder)
    return fs.FileSystem.from_uri(parts.path if parts.scheme == "file" else folder)


def _header(fields: dict[str, str | int | None]) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def _record_uri(page_id: int | None) -> str | None:
    return None if page_id is None else f"<urn:page:{page_id}>"


def write_record(out, page_id: int | None, url: str | None, payload: memoryview, sha1: str, refers_to: int | None, date: str) -> None:
    """Append one record as a gzip member: a response, or a revisit of `refers_to` without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is not None:
        payload = payload[:0]
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
        member.write(_header({
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": _record_uri(page_id),
            "WARC-Date": date,
            "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=-._~"),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
            "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_uri(refers_to),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http) + len(payload),
        }))
        member.write(http)
        for at in range(0, len(payload), CHUNK_BYTES):
            member.write(payload[at : at + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        out, name, count = None, "", 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

        for batch in batches:
            payloads = batch.column("html")
            for i, (page_id, url, sha1, refers_to) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "sha1", "refers_to")), strict=True)):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                payload = memoryview(payloads[i].as_buffer() or b"") if payloads[i].is_valid else memoryview(b"")
                write_record(out, page_id, url, payload, sha1, refers_to, date)
                count += 1
                if out.tell() > ARCHIVE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write `pages` (`page_id, url, html`) into archives under `folder`, one record each.

    Of the records with an equal payload of at least 1000 bytes, the one with
    the largest `page_id` holds it; the others revisit that one. A NULL html is
    empty. Returns the manifest, `archive, records`.
    """
    _store(folder)[0].create_dir(_store(folder)[1], recursive=True)
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"), F.octet_length(html).alias("bytes"))
    repeated = (digested.where(F.col("bytes") >= REVISIT_BYTES).groupBy("sha1")
                .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1 and holder is not null").select("sha1", "holder").checkpoint())
    small = repeated.count() <= BROADCAST_PAYLOADS
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return digested.join(F.broadcast(repeated) if small else repeated, "sha1", "left").select(
        "page_id", "url", "html", "sha1", refers_to.alias("refers_to")).mapInArrow(_write(folder, date), "archive string, records long").checkpoint()


def _lines(stream) -> dict[str, str]:
    """Header fields up to the empty line."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page_id(uri: str | None) -> int | None:
    return int(uri.strip("<>").rpartition(":")[2]) if uri else None


def read_records(stream) -> Iterator[dict]:
    """The chunks of all records in an uncompressed WARC stream."""
    while first := stream.readline():
        if not first.strip():
            continue
        fields = _lines(stream)
        left = int(fields["content-length"])
        while left and (line := stream.readline()):  # the HTTP header
            left -= len(line)
            if not line.strip():
                break
        declared = fields["warc-payload-digest"].removeprefix("sha1:")
        row = {"page_id": _page_id(fields.get("warc-record-id")), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
               "refers_to": _page_id(fields.get("warc-refers-to")), "declared_sha1": base64.b32decode(declared).hex()}
        digest, chunk, total = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, CHUNK_BYTES))
            if len(data) < min(left, CHUNK_BYTES):
                raise EOFError(f"record {fields.get('warc-record-id')} is cut off")
            digest.update(data)
            left, total = left - len(data), total + len(data)
            yield row | {"chunk": chunk, "data": data, "bytes_so_far": total, "sha1_so_far": digest.hexdigest(), "last": not left}
            chunk += 1
            if not left:
                break


def _read(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = _store(archive)
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
                    for row in read_records(stream):
                        rows.append(row)
                        size += len(row["data"])
                        if size > 4 * CHUNK_BYTES or len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(manifest: DataFrame) -> DataFrame:
    """The chunk table of all archives in `manifest` (`archive`): for each
    record at least one row, with `bytes_so_far` and `sha1_so_far` of its
    payload up to and including this chunk; `last` marks the final one."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(CHUNKS))
    shuffles = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("archive").repartition(shuffles).mapInArrow(_read(schema), CHUNKS)


def archived_payloads(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` to archives and read them back: one row per record, `page_id,
    payload_bytes, payload_digest` (hex SHA-1; both of the full payload, which
    a revisit has from the record it refers to), `record_type, refers_to`."""
    whole = read_archives(write_archives(pages, folder)).where("last").select(
        "page_id", "record_type", "refers_to", "declared_sha1", "bytes_so_far", "sha1_so_far").checkpoint()
    revisits = whole.where("record_type = 'revisit'").select("page_id", "refers_to", F.col("declared_sha1").alias("sha1_so_far"))
    # By digest too, as pages that repeat an id can have different payloads.
    held = revisits.select(F.col("refers_to").alias("page_id"), "sha1_so_far").distinct()
    holders = (whole.where("record_type = 'response'").join(held, ["page_id", "sha1_so_far"], "left_semi")
               .groupBy(F.col("page_id").alias("refers_to"), "sha1_so_far").agg(F.max("bytes_so_far").alias("bytes_so_far")))
    result = ["page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("sha1_so_far").alias("payload_digest"), "record_type", "refers_to"]
    return whole.where("record_type = 'response'").select(*result).union(
        revisits.join(holders, ["refers_to", "sha1_so_far"]).withColumn("record_type", F.lit("revisit")).select(*result))
