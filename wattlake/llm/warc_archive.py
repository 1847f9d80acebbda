"""WARC archives of web pages, written and read as streams.

Every task writes its rows as records of one gzip-compressed archive, one gzip member per
record. Archives are read back as a chunk table: a payload arrives as rows of record
identifier and chunk number, each with the digest of all bytes so far, so a task holds
one chunk of an oversized record at a time and never the record. Within a corpus, a payload is stored
once; later copies are ``revisit`` records that refer to it.
"""

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.columns import private_name, stored
from wattlake.sources.sinks import filesystem

# Payloads shorter than this are always stored: a reference would save nothing.
MIN_REVISIT_BYTES = 100
CHUNK_BYTES = 1 << 20
# Rows gathered before a batch of chunks goes to Spark.
BATCH_BYTES, BATCH_ROWS = 8 << 20, 2_000

CHUNK_SCHEMA = ("record_id string, target_uri string, record_type string, refers_to string, payload_digest string, "
                "chunk int, bytes_so_far long, digest_so_far string, is_last boolean, data binary")
_ARROW_CHUNKS = pa.schema([
    ("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("chunk", pa.int32()), ("bytes_so_far", pa.int64()),
    ("digest_so_far", pa.string()), ("is_last", pa.bool_()), ("data", pa.binary())])
# Head of the HTTP reply that a response record holds before its payload.
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def plan_revisits(pages: DataFrame, page_id: str, payload: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Adds ``payload_digest`` (hex SHA-256 of the UTF-8 payload; null counts as empty) and ``refers_to``.

    Of equal payloads of ``min_bytes`` or more, the smallest ``page_id`` is stored and the
    others refer to it; rows that share that id are all stored. ``refers_to`` is null for
    stored payloads. Only payloads that occur twice take part in the join, so the
    texts themselves are shuffled only if those outgrow a broadcast.
    """
    pages = pages.drop("payload_digest", "refers_to").withColumn(payload, F.coalesce(F.col(payload), F.lit("")))
    pages = pages.withColumn("payload_digest", F.sha2(F.col(payload), 256))
    first = private_name("first")
    repeated = (pages.where(F.octet_length(payload) >= min_bytes).groupBy("payload_digest")
                .agg(F.min(page_id).alias(first), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    linked = pages.join(repeated, "payload_digest", "left")
    return linked.withColumn("refers_to", F.when(F.col(page_id) > F.col(first), F.col(first))).drop(first)


def _header(lines: dict[str, str | None]) -> bytes:
    held = (f"{name}: {' '.join(value.split())}\r\n" for name, value in lines.items() if value is not None)
    return ("WARC/1.1\r\n" + "".join(held) + "\r\n").encode()


def _record_id(value) -> str:
    return f"<urn:page:{value}>"


def write_archives(planned: DataFrame, folder: str, page_id: str, url: str, payload: str) -> DataFrame:
    """Writes the rows of ``plan_revisits`` as archives in ``folder``; returns ``archive`` and ``records``.

    The result must be computed once and kept: it names the archives that belong to the
    corpus. A task that is run again writes another file, and a file that no row names is
    not part of the result. ``folder`` must be one that every executor reaches.
    """
    rows = planned.select(page_id, url, payload, "payload_digest", "refers_to")

    def write(batches):
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        now = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with fs.open_output_stream(f"{root.rstrip('/')}/{name}", compression=None) as sink:
            for batch in batches:
                bodies = batch.column(2).cast(pa.binary())
                keys, urls, digests, refers = (batch.column(i).to_pylist() for i in (0, 1, 3, 4))
                for i, key in enumerate(keys):
                    body = memoryview(bodies[i].as_buffer()) if refers[i] is None else memoryview(b"")
                    reply = _HTTP_HEAD % len(body) if refers[i] is None else b""
                    head = _header({
                        "WARC-Type": "response" if refers[i] is None else "revisit",
                        "WARC-Record-ID": _record_id(key), "WARC-Date": now, "WARC-Target-URI": urls[i],
                        "WARC-Payload-Digest": f"sha256:{digests[i]}",
                        "WARC-Refers-To": None if refers[i] is None else _record_id(refers[i]),
                        "WARC-Profile": None if refers[i] is None else
                        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(reply) + len(body))})
                    with gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1, mtime=0) as member:
                        member.write(head + reply)
                        for at in range(0, len(body), CHUNK_BYTES):
                            member.write(body[at:at + CHUNK_BYTES])
                        member.write(b"\r\n\r\n")
                    records += 1
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder.rstrip('/')}/{name}"], "records": pa.array([records], pa.int64())})

    return rows.mapInArrow(write, "archive string, records long")


def _chunks(stream, chunk_bytes: int) -> Iterator[tuple]:
    """The chunk rows of one open archive; raises on damaged records."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        about = (head.get("warc-record-id"), head.get("warc-target-uri"), head.get("warc-type"),
                 head.get("warc-refers-to"), head.get("warc-payload-digest"))
        left, done, number, digest = int(head["content-length"]), 0, 0, hashlib.sha256()
        if head.get("content-type", "").startswith("application/http"):  # the payload follows the reply's own head
            while left and (line := stream.readline()):
                left -= len(line)
                if line == b"\r\n":
                    break
        while number == 0 or left:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"record {about[0]} ends early")
            digest.update(data)
            done, left = done + len(data), left - len(data)
            yield (*about, number, done, digest.hexdigest(), left == 0, data)
            number += 1
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {about[0]} has no end")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Reads the archives that column ``archive`` names as the chunk table of ``CHUNK_SCHEMA``.

    A record has one row per ``chunk_bytes`` of payload and at least one; the row with
    ``is_last`` holds the digest and size of the whole payload. Without ``with_data``, ``data`` is null.
    """
    def read(batches):
        rows, held = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, plain = filesystem(path)
                with fs.open_input_stream(plain, compression=None) as source, gzip.GzipFile(fileobj=source) as stream:
                    for row in _chunks(stream, chunk_bytes):
                        rows.append(row if with_data else (*row[:-1], None))
                        held += len(row[-1]) if with_data else 0
                        if held >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                            yield _batch(rows)
                            rows, held = [], 0
        if rows:
            yield _batch(rows)

    return archives.select("archive").mapInArrow(read, CHUNK_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_CHUNKS)], schema=_ARROW_CHUNKS)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                  payload: str = "html") -> DataFrame:
    """Archives all ``pages`` below ``folder`` and returns the list of archives, as written."""
    planned = plan_revisits(pages, page_id, payload)
    return stored(spark, write_archives(planned, folder, page_id, url, payload), "warc_manifest")


def record_summary(chunks: DataFrame) -> DataFrame:
    """One row per record: ``record_id``, ``record_type``, ``refers_to`` and its payload's size and digest.

    A revisit has no payload of its own and takes both from the record that it refers to;
    if that is missing, its size is null.
    """
    records = chunks.where("is_last")
    whole = records.where("record_type <> 'revisit'").select(
        "record_id", "record_type", F.lit(None).cast("string").alias("refers_to"),
        F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"))
    revisits = records.where("record_type = 'revisit'").select("record_id", "record_type", "refers_to")
    origins = whole.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    return whole.unionByName(revisits.join(origins, "refers_to", "left"))


def page_number(record: str):
    """The page id inside a record identifier, as a number."""
    return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
