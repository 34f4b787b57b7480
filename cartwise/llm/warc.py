"""Web pages as WARC 1.1 archives: written by Spark, read back and reassembled.

A page is an HTTP response in chunked framing.  Long responses are split into segments: a
first record and continuation records that name it.  A page whose content another page
already has becomes a revisit record without content.  Reading groups the segments by the
record they continue, orders them, checks the total length and removes the framing.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import checkpointed, new_run_dir

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK_BYTES = 8192
SEGMENT_BYTES = 32768
REVISIT_PARTS = 256


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), CHUNK_BYTES):
        chunk = payload[at:at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if the framing is broken or ends early."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def record_id(page_id: int | None, url: str | None, digest: bytes) -> str:
    """The same page gets the same id on every run; a page without an id is known by its address."""
    name = f"{url if page_id is None else page_id}\n{digest.hex()}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(page_id: int | None, url: str | None, payload: bytes, origin: int | None, date: str,
                 segment_bytes: int) -> list[bytes]:
    """The records of one page; ``origin`` is the page_id of the page it repeats, if any."""
    digest = hashlib.sha1(payload).digest()
    name = record_id(page_id, url, digest)
    target = None if url is None else "".join(url.split())
    fields = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": target, "WARC-Page-ID": page_id,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode()}
    if origin is not None:
        return [_record("revisit", fields | {"WARC-Profile": SAME_CONTENT, "WARC-Refers-To": record_id(origin, None, digest)}, b"")]
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record("response", fields, block)]
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    records = [_record("response", fields | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        more = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {number}')}>", "WARC-Date": date,
                "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}
        records.append(_record("continuation", more, part))
    return records


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) to compressed archives in the new folder ``path``.

    Of pages with equal content of at least ``min_revisit_bytes``, the one with the largest page_id
    keeps it and the others refer to it; repeated rows of that page all keep it.  A null html is
    written as an empty page.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digest = F.sha1("payload")
    long = F.octet_length("payload") >= min_revisit_bytes
    origins = checkpointed(
        rows.where(long).groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("origin"), F.count("*").alias("pages")).where("pages > 1"))
    marked = (
        rows.withColumn("digest", F.when(long, digest)).join(origins, "digest", "left")
        .select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("origin")), F.col("origin")).alias("origin")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                records = [
                    record for page_id, url, payload, origin in zip(*(part[c].to_pylist() for c in part.schema.names))
                    for record in page_records(page_id, url, payload, origin, date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    # A record is one line of a text file whose line end is the end of a WARC record.
    marked.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", RECORD_END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _parsed(batches):
    """Records from pieces of files cut at the version line.

    A page may contain that line itself; pieces are joined again until the record has its length.
    """
    names = ["WARC-Type", "WARC-Record-ID", "WARC-Segment-Origin-ID", "WARC-Segment-Number", "WARC-Segment-Total-Length",
             "WARC-Page-ID", "WARC-Target-URI", "WARC-Refers-To"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    numbers = {"WARC-Segment-Number", "WARC-Segment-Total-Length", "WARC-Page-ID"}
    waiting, file = b"", None
    for batch in batches:
        rows = []
        for piece, path in zip(batch["piece"].to_pylist(), batch["file"].to_pylist()):
            waiting, file = (waiting + VERSION + piece if waiting and path == file else piece), path
            head, found, block = waiting.partition(b"\r\n\r\n")
            if not found:
                continue
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
            size = int(fields["Content-Length"])
            if len(block) < size:
                continue
            rows.append((*(int(fields[n]) if n in numbers and n in fields else fields.get(n) for n in names), block[:size]))
            waiting = b""
        columns = list(zip(*rows)) or [[]] * (len(names) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [*kinds, pa.binary()])],
                                         names=["type", "record_id", "origin", "segment", "total", "page_id", "url",
                                                "refers_to", "block"])


def _payloads(batches):
    """Remove the HTTP head and the chunked framing."""
    for batch in batches:
        out = []
        for block in batch["block"].to_pylist():
            head, _, body = (block or b"").partition(b"\r\n\r\n")
            framed = b"transfer-encoding: chunked" in head.lower()
            out.append(None if block is None else unchunked(body) if framed else body)
        yield pa.RecordBatch.from_arrays([batch["page"], pa.array(out, pa.binary())], names=["page", "payload"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: record_id, type, page_id, url, refers_to and payload.

    The archives are gzip files, each read as one stream.  The payload is null for a revisit, and
    where a segment is missing, the total length differs or the framing is broken.  Records
    that were written several times are returned as often.
    """
    pieces = spark.read.option("lineSep", VERSION.decode()).text(path).select(
        F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"))
    records = pieces.mapInArrow(
        _parsed, "type string, record_id string, origin string, segment int, total long, page_id long, url string, "
                 "refers_to string, block binary")
    first = F.col("origin").isNull()
    segment = F.struct(F.coalesce("segment", F.lit(1)).alias("number"), F.col("block").cast("string").alias("block"))
    whole = (
        records.groupBy(F.coalesce("origin", "record_id").alias("record_id"))
        .agg(F.max(F.when(first, F.struct("type", "page_id", "url", "refers_to"))).alias("head"),
             F.count(F.when(first, 1)).cast("int").alias("copies"), F.max("total").alias("total"),
             F.max(F.coalesce("segment", F.lit(1))).alias("last"), F.collect_set(segment).alias("segments"))
        .where("copies > 0")
        .withColumn("block", F.array_join(F.transform(F.sort_array("segments"), lambda s: s["block"]), ""))
        .withColumn("good", (F.size("segments") == F.col("last"))
                    & (F.octet_length("block") == F.coalesce("total", F.octet_length("block"))))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    page = F.struct("record_id", "head.*")
    kept = whole.select(page.alias("page"), F.when(F.col("good") & (F.col("head.type") != "revisit"),
                                                   F.col("block").cast("binary")).alias("block"))
    kind = kept.schema["page"].dataType.simpleString()
    return kept.mapInArrow(_payloads, f"page {kind}, payload binary").select("page.*", "payload")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's content."""
    path = new_run_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    read = checkpointed(read_archive(spark, path).select(
        "record_id", "type", "page_id", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest")))
    # Many pages may refer to one: they are dealt into parts, and that page's row is repeated for each part in use.
    revisits = read.where("type = 'revisit'").withColumn("part", F.pmod(F.xxhash64("record_id"), F.lit(REVISIT_PARTS)))
    response = read.where("type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias("origin"))
    wanted = revisits.select("refers_to", "part").distinct().join(response, "refers_to", "left")
    repeated = revisits.select("page_id", "refers_to", "part").join(wanted, ["refers_to", "part"]).select(
        "page_id", "origin.payload_bytes", "origin.payload_digest", F.lit("revisit").alias("record_type"),
        F.col("origin.page_id").alias("refers_to"))
    return read.where("type = 'response'").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to")).unionByName(repeated)
