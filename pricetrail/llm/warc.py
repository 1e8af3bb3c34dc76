"""Zstandard-compressed WARC archives: a writer and a reader.

An archive (``.warc.zst``) starts with a skippable frame that holds the
compression dictionary; every record then is a frame of its own, so a reader
can start at any record.  Spark's text writer puts the frames into files of
any file system it knows: the separator it writes after every frame is itself
an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetrail.settings import checkpoint_root, scratch_path

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame that holds the dictionary
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # skippable frame without content (magic 0x184D2A50, size 0)
DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 2 << 20  # an archive's dictionary is trained on its first records
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())]
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(value: str | None) -> str:
    """A header value; line breaks would end the header."""
    return "" if value is None else value.replace("\r", "%0D").replace("\n", "%0A")


def encode_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _one_line(uri),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _headers(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of ``data`` and what follows them."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not gap or not lines[0].startswith(first):
        raise ValueError(f"no {first.decode()} header")
    fields = {}
    for line in lines[1:]:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise ValueError(f"header line without a colon: {name[:40]}")
        fields[name.lower()] = value.strip()
    return fields, rest


def decode_record(data: bytes) -> dict:
    """Fields of a record; raises ValueError when a header is missing or a
    length or digest does not agree with the content."""
    warc, rest = _headers(data, b"WARC/1.")
    for name in ("warc-type", "warc-record-id", "warc-date", "warc-payload-digest", "content-length"):
        if name not in warc:
            raise ValueError(f"no {name}")
    length = int(warc["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"content-length is {length}, the block has {len(rest) - 4} bytes")
    http, payload = _headers(rest[:length], b"HTTP/")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    size = int(http["content-length"])
    if warc["warc-type"] == "revisit":
        if payload or "warc-refers-to" not in warc:
            raise ValueError("a revisit record names another record and has no payload")
    elif len(payload) != size or _digest(payload) != digest:
        raise ValueError("the payload does not agree with its length or digest")
    return {
        "record_id": warc["warc-record-id"].strip("<>"), "record_type": warc["warc-type"],
        "target_uri": warc.get("warc-target-uri"), "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest, "payload_bytes": size, "payload": payload,
    }


def _trained(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like ``samples``; None if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def encode_archive(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, then a frame per record."""
    first: list[bytes] = []
    size = 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    trained = _trained(first)
    if trained:
        content = trained.as_bytes()
        yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    packer = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
    yield from map(packer.compress, first)
    yield from map(packer.compress, records)


def decode_archive(content: bytes, block: int = 1 << 16) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    view, at, trained = memoryview(content), 0, None
    unpacker = zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic >> 4 == 0x184D2A5:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends within a skippable frame")
            if at == 0 and magic == DICTIONARY_MAGIC:
                trained = zstandard.ZstdCompressionDict(bytes(view[8 : 8 + size]))
                unpacker = zstandard.ZstdDecompressor(dict_data=trained)
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(view[at : at + block]))
            at = min(at + block, len(view)) - len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (record_id, uri, payload string,
    refers_to) under ``path``, one archive per partition.

    A null payload is written as an empty one, a null uri as an empty header.
    ``date`` is the capture time of all records.
    """

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (
            encode_record(r.record_id, r.uri, (r.payload or "").encode(), r.refers_to, date)
            for batch in batches
            for r in batch.itertuples(index=False)
        )
        for frame in encode_archive(records):
            yield pd.DataFrame({"frame": [frame]})  # a row each, so that no batch outgrows memory

    columns = pages.select("record_id", "uri", "payload", "refers_to")
    archives = columns.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string"))
    archives.write.option("lineSep", EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``.

    A record that fails validation gives a row whose ``problem`` says why and
    whose other fields are null; what follows a broken frame cannot be read
    and is one such row.  Without ``payloads`` that column is null, though
    every payload is still checked.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from _batches(_checked(content.as_buffer(), payloads))

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, from_arrow_schema(SCHEMA))


def _checked(content: bytes, payloads: bool) -> Iterator[dict]:
    frames = decode_archive(content)
    while True:
        try:
            data = next(frames, None)
        except (ValueError, zstandard.ZstdError) as broken:
            yield {"problem": str(broken)}
            return
        if data is None:
            return
        try:
            yield decode_record(data) | ({} if payloads else {"payload": None})
        except (ValueError, KeyError) as wrong:
            yield {"problem": str(wrong)}


def _batches(rows: Iterator[dict], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``most_bytes`` of payload, or 2,000 rows."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("payload") or b"")
        if size >= most_bytes or len(held) >= 2000:
            yield pa.RecordBatch.from_pylist(held, schema=SCHEMA)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=SCHEMA)


def page_archives(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive all ``pages`` under ``out`` and report what the archives hold.

    Of pages with equal payloads the one with the largest page_id is kept as
    the response; the others become revisit records that refer to it.  The
    payload is the page's html in UTF-8, empty for null.  Without ``out`` the
    archives go to a fresh folder under ``spark.checkpoint.dir``.
    """
    checkpoint_root(spark)
    out = out or scratch_path(spark, "warc")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.sha2("html", 256))
    # Checkpointed, so that a join on a payload with very many copies can be split.
    kept = keyed.groupBy("digest").agg(F.max("page_id").alias("kept")).checkpoint()
    name = lambda page: F.concat(F.lit("urn:page:"), page.cast("string"))
    write_archives(
        keyed.join(kept, "digest").select(
            name(F.col("page_id")).alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"),
            F.when(F.col("page_id") != F.col("kept"), name(F.col("kept"))).alias("refers_to"),
        ),
        out,
    )
    page = lambda column: F.regexp_extract(column, r"(-?\d+)$", 1).cast("long")
    return read_archives(spark, out, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri", "problem",
    )
