"""Web pages in WARC archives, written and read in chunks.

A payload is handled as rows of record, chunk number and bytes. Each row also carries the size and
SHA-1 digest of the payload up to its end, so the last row of a record has those of the whole, and
no step needs room for more than a chunk of an oversized payload.

Of records with equal payloads, one is stored as a response; the others become revisit records,
which refer to it and have no payload. Archives are gzip files with one member per record, as WARC
readers expect.

Tasks write archives under names of their own and report them when complete; a table of the
reported files says which ones count. A task that is lost and run again leaves at most a file that
no table names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm.storage import broadcast_if_small, stored
from kennel.llm.workers import map_batches

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
ARCHIVE_BYTES = 1 << 30
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = {"chunk": pa.int32(), "last": pa.bool_(), "n_bytes": pa.int64(), "sha1": pa.string(), "data": pa.binary()}
_CHUNK_SQL = "chunk int, last boolean, n_bytes bigint, sha1 string, data binary"
_READ = {"record_id": pa.string(), "target_uri": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), **_CHUNK}


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _batched(rows: Iterator[tuple], types: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows, the last field being their payload or None, in batches of about BATCH_BYTES."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[-1] or b"")
        if size >= BATCH_BYTES:
            yield _batch(held, types)
            held, size = [], 0
    if held:
        yield _batch(held, types)


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(zip(*rows), types.values())], list(types))


def payload_chunks(records: DataFrame, keep_data: bool = True) -> DataFrame:
    """Each record's payload as chunks: all other columns of records, then chunk (from 0), last, n_bytes, sha1, data.

    n_bytes and sha1 (base32) are those of the payload from its start to the chunk's end. An empty or
    null payload has one empty chunk. Without keep_data, only each record's last row is given, with null data.
    The chunks of a record follow each other in one partition.
    """
    others = [f for f in records.schema.fields if f.name != "payload"]

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = {f.name: batch.schema.field(f.name).type for f in others} | _CHUNK

            def rows() -> Iterator[tuple]:
                columns = [batch.column(f.name).to_pylist() for f in others]
                for own, payload in zip(zip(*columns), batch.column("payload")):
                    whole = memoryview(payload.as_buffer() or b"")
                    sha1 = hashlib.sha1()
                    for at in range(0, max(1, len(whole)), CHUNK_BYTES):
                        piece = whole[at:at + CHUNK_BYTES]
                        sha1.update(piece)
                        last = at + CHUNK_BYTES >= len(whole)
                        if keep_data or last:
                            yield *own, at // CHUNK_BYTES, last, at + len(piece), _base32(sha1.digest()), bytes(piece) if keep_data else None

            yield from _batched(rows(), types)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [_CHUNK_SQL])
    return map_batches(records.withColumn("payload", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")))
                       .select(*[f.name for f in others], "payload"), chunked, schema)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Write a WARC record for each row of pages (record_id, target_uri, payload) under the new folder.

    Of records with equal payloads of at least revisit_bytes bytes, the one with the largest record_id
    is the response, and the others revisit it. Null payloads are empty ones. A null record_id counts as
    the smallest and is written as an empty name; rows that repeat the largest record_id are responses too.
    Blanks and control characters in a target_uri are stored in percent notation.
    Other columns are ignored. An empty table gives no archives.
    """
    # Rows may repeat a record_id with another payload, so a record is known by both.
    records = pages.select("record_id", "target_uri", F.xxhash64(F.col("payload").cast("binary")).alias("payload_hash"), "payload")
    digests = stored(payload_chunks(records.drop("target_uri"), keep_data=False).select(
        "record_id", "payload_hash", F.col("n_bytes").alias("total"), F.col("sha1").alias("digest")).distinct(), "payload-digests")
    newest = digests.filter(F.col("total") >= revisit_bytes).groupBy("digest").agg(
        F.max("record_id").alias("newest"), F.count("*").alias("n")).filter("n > 1").drop("n")
    plan = digests.join(broadcast_if_small(stored(newest, "payload-responses")), "digest", "left")
    revisits = (F.col("total") >= revisit_bytes) & F.col("newest").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("newest"))
    plan = stored(plan.select(F.col("record_id").alias("plan_id"), F.col("payload_hash").alias("plan_hash"), "total", "digest",
                              F.when(revisits, F.col("newest")).alias("refers_to")), "archive-plan")
    planned = records.join(broadcast_if_small(plan), F.col("record_id").eqNullSafe(F.col("plan_id"))
                           & (F.col("payload_hash") == F.col("plan_hash"))).select(
        F.col("record_id").cast("string"), "target_uri", F.col("refers_to").cast("string"), "total", "digest",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    write_chunks(payload_chunks(planned), folder)


def write_chunks(chunks: DataFrame, folder: str) -> None:
    """Write archives of chunk rows: record_id, target_uri, refers_to (null: a response), total, digest, chunk, last, data.

    total and digest describe the whole payload. The chunks of a record must follow each other in order
    in one partition; anything else is an error.
    """
    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(f"{folder}/archives")
        files.create_dir(root, recursive=True)
        done, sink, file, expected, n_records = [], None, "", 0, 0
        for batch in batches:
            for values in zip(*batch.columns):
                row = {name: value.as_py() for name, value in zip(batch.schema.names, values)}
                if row["chunk"] != expected:
                    raise ValueError(f"chunk {row['chunk']} of record {row['record_id']} came where {expected} was due")
                if not expected:
                    if sink is None:
                        file = f"{uuid.uuid4().hex}.warc.gz"
                        sink, n_records = files.open_output_stream(f"{root}/{file}", compression=None), 0
                    member = zlib.compressobj(wbits=31)
                    sink.write(member.compress(_header(row)))
                sink.write(member.compress(row["data"]))
                expected += 1
                if row["last"]:
                    sink.write(member.compress(b"\r\n\r\n") + member.flush())
                    expected, n_records = 0, n_records + 1
                    if sink.tell() >= ARCHIVE_BYTES:
                        done.append((file, n_records, sink.tell()))
                        sink = sink.close()
        if expected:
            raise ValueError("a record lacks its last chunk")
        if sink is not None:
            done.append((file, n_records, sink.tell()))
            sink.close()
        if done:
            yield _batch(done, {"name": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()})

    written = map_batches(chunks.select("record_id", "target_uri", "refers_to", "total", "digest", "chunk", "last", "data"),
                          archived, "name string, n_records bigint, n_bytes bigint")
    written.write.parquet(f"{folder}/files")


def _named(record_id: str | None) -> str:
    return f"<urn:record:{quote(record_id or '', safe='')}>"


def _header(row: dict) -> bytes:
    """The WARC and HTTP headers of a record."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['total']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _named(row["record_id"]), "WARC-Date": DATE,
        # Blanks and control characters, line breaks among them, cannot stand in a URI.
        "WARC-Target-URI": "".join(quote(c) if c <= " " else c for c in row["target_uri"] or ""),
        "WARC-Payload-Digest": f"sha1:{row['digest']}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["total"]),
    } | ({"WARC-Refers-To": _named(row["refers_to"]), "WARC-Profile": PROFILE} if revisit else {})
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def _fields(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, by lower-case name, and the bytes that they took."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def read_archives(spark: SparkSession, folder: str, keep_data: bool = True) -> DataFrame:
    """The records of archives as chunk rows: record_id, target_uri, record_type, refers_to, chunk, last, n_bytes, sha1, data.

    n_bytes and sha1 are those of the payload from its start to the chunk's end. A revisit record has one
    row, with those of the payload that it refers to and no data. Without keep_data, only each record's last
    row is given. A payload that doesn't have the digest its record states is an error.
    """
    def chunked(stream: io.BufferedReader) -> Iterator[tuple]:
        while stream.readline():
            warc, _ = _fields(stream)
            size = int(warc["content-length"])
            stream.readline()
            http, http_size = _fields(stream)
            left = size - http_size - len(b"HTTP/1.1 200 OK\r\n")
            own = [unquote(warc[f][len("<urn:record:"):-1]) or None if f in warc else None for f in ("warc-record-id", "warc-refers-to")]
            own = [own[0], warc["warc-target-uri"] or None, warc["warc-type"], own[1]]
            stated = warc["warc-payload-digest"].removeprefix("sha1:")
            if warc["warc-type"] == "revisit":
                yield *own, 0, True, int(http["content-length"]), stated, None
            else:
                sha1, read, number = hashlib.sha1(), 0, 0
                while left or not number:
                    piece = stream.read(min(CHUNK_BYTES, left))
                    if left and not piece:
                        raise ValueError(f"record {own[0]} is cut off")
                    sha1.update(piece)
                    left, read = left - len(piece), read + len(piece)
                    if keep_data or not left:
                        yield *own, number, not left, read, _base32(sha1.digest()), piece if keep_data else None
                    number += 1
                if _base32(sha1.digest()) != stated:
                    raise ValueError(f"record {own[0]} doesn't have its stated digest")
            stream.read(4)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(f"{folder}/archives")
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with files.open_input_file(f"{root}/{name}") as raw, gzip.open(raw) as text, io.BufferedReader(text, CHUNK_BYTES) as stream:
                    yield from _batched(chunked(stream), _READ)

    files = spark.read.schema("name string, n_records bigint, n_bytes bigint").parquet(f"{folder}/files")
    return map_batches(files.select("name").repartition(max(1, files.count())), records,
                       f"record_id string, target_uri string, record_type string, refers_to string, {_CHUNK_SQL}")
