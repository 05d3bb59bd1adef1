"""Web archives in WARC 1.1, compressed with Zstandard: one frame per record, the dictionary in front."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import written

#: Skippable frames: the one that holds the dictionary, and an empty one. Decoders pass over both. Spark's text writer
#: puts a separator after each row, and the empty frame is one that may stand between records.
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
DICTIONARY_BYTES, SAMPLES, SAMPLE_BYTES = 1 << 15, 128, 1 << 14

PAGE_URN = "<urn:page:%d>"
RECORDS = ("page_id long, record_type string, target_uri string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary, error string")


def _record(page: dict, date: str) -> bytes:
    """A response, or a revisit that repeats just its HTTP head."""
    payload = (page["payload"] or "").encode()
    revisit = page["refers_to"] is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if revisit else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": PAGE_URN % page["page_id"],
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}"}
    if uri := "".join((page["url"] or "").split()):
        fields["WARC-Target-URI"] = uri
    if revisit:
        fields["WARC-Refers-To"] = PAGE_URN % page["refers_to"]
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    samples = [r[:SAMPLE_BYTES] for r in records[:SAMPLES]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few records to train on
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 1000) -> None:
    """Write a record per page, in one archive per task, each with a dictionary of its own first records.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is the response, and the others are revisits that refer to it.
    A null page is an empty payload. Pages without an id can't be referred to and
    are left out. Repeated rows become repeated records.

    Spark's own writer stores the archives, so they can go wherever Spark can
    write, and a lost task leaves nothing behind.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(html_col, F.lit(""))
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("payload"),
        F.when(F.octet_length(html) >= min_revisit_bytes, F.unhex(F.sha1(html))).alias("digest"))
    responses = written(
        rows.where("digest is not null").groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("first")).where("first < response")
        .select("digest", "response"), "repeated-payloads")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            for start in range(0, batch.num_rows, SAMPLES):
                records = [_record(page, date) for page in batch.slice(start, SAMPLES).to_pylist()]
                out = []
                if compressor is None:
                    dictionary = _dictionary(records)
                    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
                    data = dictionary.as_bytes()
                    out.append(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out + [compressor.compress(r) for r in records], pa.binary())], ["frame"])

    refers = F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("refers_to")
    (rows.join(responses, "digest", "left").select("page_id", "url", "payload", refers)
     .mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("compression", "none").option("maxRecordsPerFile", 0).text(path))


def _frame_size(data: memoryview) -> int:
    """The bytes of the frame at the front: its header, its blocks and a checksum."""
    at = zstandard.frame_header_size(data)
    last = False
    while not last:
        head = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        at += 3 + (1 if kind == 1 else size)
    at += 4 * zstandard.get_frame_parameters(data).has_checksum
    if at > len(data):
        raise ValueError("the last frame is cut off")
    return at


def _page_of(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode().split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parsed(record: bytes) -> dict:
    """Check a record's headers, lengths and digest; what is wrong with it goes to ``error``."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    size = int(fields.get("content-length", -1))
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    status, answer = _fields(http)
    length = int(answer.get("content-length", -1))
    kind = fields.get("warc-type")
    digest = base64.b32decode(fields.get("warc-payload-digest", "").removeprefix("sha1:"))
    wrong = [what for what, bad in {
        "version": not version.startswith("WARC/1.") or not gap, "type": kind not in ("response", "revisit"),
        "record length": size != len(rest) - 4 or rest[-4:] != b"\r\n\r\n", "HTTP head": not status.startswith("HTTP/"),
        "payload length": length != len(payload) if kind == "response" else length < 0 or payload != b"",
        "payload digest": kind == "response" and hashlib.sha1(payload).digest() != digest,
        "reference": (kind == "revisit") != ("warc-refers-to" in fields)}.items() if bad]
    return {"page_id": _page_of(fields.get("warc-record-id")), "record_type": kind,
            "target_uri": fields.get("warc-target-uri"), "refers_to": _page_of(fields.get("warc-refers-to")),
            "payload_bytes": length, "payload_digest": digest.hex(),
            "payload": payload if kind == "response" else None, "error": "bad " + ", ".join(wrong) if wrong else None}


def _records(archive: memoryview) -> Iterator[dict]:
    """All records of an archive. Where a frame can't be read, the rest is one row that tells why."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    try:
        while at < len(archive):
            magic = int.from_bytes(archive[at:at + 4], "little")
            if magic >> 4 == DICTIONARY_FRAME >> 4:
                size = int.from_bytes(archive[at + 4:at + 8], "little")
                if magic == DICTIONARY_FRAME and at == 0:
                    data = bytes(archive[8:8 + size])
                    if data[:4] == zstandard.FRAME_HEADER:  # a dictionary may be compressed itself
                        data = decompressor.decompress(data)
                    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
                at += 8 + size
                continue
            size = _frame_size(archive[at:])
            record = decompressor.decompress(archive[at:at + size])
            at += size
            try:
                yield _parsed(record)
            except ValueError as problem:
                yield {"error": f"bad header: {problem}"}
    except (ValueError, zstandard.ZstdError) as problem:
        yield {"error": f"unreadable from byte {at}: {problem}"}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of the archives in a folder.

    Returns page_id, record_type, target_uri, refers_to, payload_bytes and
    payload_digest (SHA-1 in hex), both of the full payload also for revisits,
    payload (null for revisits) and error, null for a sound record. An empty
    folder gives no rows.
    """
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary()), ("error", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in _records(memoryview(content.as_buffer())):
                    rows.append(record)
                    size += len(record.get("payload") or b"")
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, RECORDS)
