"""Web archives (WARC 1.1): one gzip member per record, written and read by Spark.

Archives are ordinary ``.warc.gz`` content in a folder that the whole cluster
shares. Equal payloads are stored once; later captures are revisit records
that refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 16
_LEVEL = 4
_RECORD_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary())])
_RECORD_DDL = ("record_id string, record_type string, refers_to string, target_uri string, "
               "payload_digest string, payload binary")


def _digest_label(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(record_id: str, uri: str, date: str, payload: bytes, digest: bytes, original: str | None) -> bytes:
    """One record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if original else payload)
    fields = [("WARC-Type", "revisit" if original else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", quote(uri, safe=":/?#[]@!$&'()*+,;=%~")),
              ("WARC-Payload-Digest", _digest_label(digest)),
              ("WARC-Block-Digest", _digest_label(hashlib.sha1(block).digest())),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if original:
        fields += [("WARC-Refers-To", f"<{original}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    member = _gzip(head.encode() + block + b"\r\n\r\n")
    # The file writer ends each row with a zero byte. A member of less than 16 MiB ends with one
    # anyway (the high byte of its length); after a longer one comes an empty member, which does.
    return (member if member[-1] == 0 else member + _gzip(b""))[:-1]


def write_archives(pages: DataFrame, path: str, record_id: str, uri: str, payload: str, date: str,
                   revisit_bytes: int = 1000) -> None:
    """Write one record per row of ``pages`` into archive files under the new folder ``path``.

    ``record_id`` (unique, not null) and ``uri`` (null: empty) name columns, and
    ``payload`` a text column, stored as UTF-8 (null: empty). Of rows with
    equal payloads of at least ``revisit_bytes`` bytes, that with the largest
    id is a response and the others are revisits of it. ``date`` is the
    capture time, such as ``2024-03-01T00:00:00Z``.
    """
    rows = pages.select(F.col(f"`{record_id}`").alias("id"), F.coalesce(F.col(f"`{uri}`"), F.lit("")).alias("uri"),
                        F.coalesce(F.col(f"`{payload}`"), F.lit("")).cast("binary").alias("body"))
    rows = rows.withColumn("digest", F.sha1("body"))
    originals = (rows.where(F.length("body") >= revisit_bytes).groupBy("digest")
                 .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("copies"))
                 .where("copies > 1").drop("copies"))
    copies = (rows.select("id", "digest").join(originals, "digest").where("id <> original")
              .select("id", "original"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                key, link, body, digest, original = (batch.column(k)[i].as_py() for k in range(5))
                out.append(_record(f"urn:record:{key}", link, date, body, bytes.fromhex(digest),
                                   None if original is None else f"urn:record:{original}"))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    (rows.join(copies, "id", "left").select("id", "uri", "body", "digest", "original")
     .mapInArrow(records, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").text(path))


def _members(data: memoryview) -> Iterator[bytes]:
    """The gzip members of an archive, each unpacked piece by piece."""
    start = 0
    while start < len(data):
        unpacker, pieces = zlib.decompressobj(31), []
        while not unpacker.eof:
            if start >= len(data):
                raise ValueError("the archive ends inside a record")
            chunk = data[start:start + _READ]
            pieces.append(unpacker.decompress(chunk))
            start += len(chunk) - len(unpacker.unused_data)
        yield b"".join(pieces)


def parse_record(record: bytes) -> dict | None:
    """Fields of one unpacked record; ``None`` for an empty member or a record without HTTP content.

    Raises ``ValueError`` if the record is shorter or longer than its length
    field says, or if a digest doesn't match.
    """
    if not record:
        return None
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
    length = int(fields["content-length"])
    if not lines[0].startswith("WARC/") or len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"badly framed record {fields.get('warc-record-id')}")
    block = rest[:length]
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    payload = block.partition(b"\r\n\r\n")[2]
    checked = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (fields["warc-type"] == "response")
    for name, data in checked:
        if name in fields and fields[name] != _digest_label(hashlib.sha1(data).digest()):
            raise ValueError(f"{name} of {fields.get('warc-record-id')} doesn't match")
    label = fields.get("warc-payload-digest")
    digest = base64.b32decode(label.partition(":")[2]).hex() if label else hashlib.sha1(payload).hexdigest()
    refers = fields.get("warc-refers-to")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "refers_to": refers and refers.strip("<>"), "target_uri": fields.get("warc-target-uri"),
            "payload_digest": digest, "payload": payload if fields["warc-type"] == "response" else None}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Response and revisit records of all archives under ``path``, checked against their digests.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
    ``payload_digest`` (SHA-1 in hex) and ``payload`` (null for revisits). A task
    reads one archive at a time, record by record. A damaged archive fails the job.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for member in _members(memoryview(content.as_buffer())):
                    row = parse_record(member)
                    if row:
                        rows.append(row)
                        size += len(row["payload"] or b"")
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD_DDL)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records with ``payload_bytes`` in place of ``payload``; a revisit has the size of what it refers to."""
    sized = records.withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload")
    originals = sized.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"))
    return (sized.join(originals, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes"))
