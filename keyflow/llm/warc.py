"""Write pages as sharded WARC archives, and read archives back.

Records are sorted by page id into shards whose bounds depend on the rows alone,
so the same pages give the same files whatever the cluster. A shard is one or
more files, closed when their compressed size reaches a limit. Every task writes
under a temporary name of its own attempt and renames each finished file; the
names and digests of all files form the manifest, which is written last. Readers
follow the manifest, so files of failed or repeated attempts are never read.

Files are reached through Arrow's file systems, so the folder may be any URI that
these know (``file:``, ``hdfs:``, ``s3:``, ``gs:``) and must be shared by all
executors.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.joins import replicated
from keyflow.session import materialize

#: A file is closed once it holds this many compressed bytes.
FILE_BYTES = 128 << 20
#: Payload bytes that a shard should hold; a task writes one shard, file after file.
SHARD_BYTES = 48 << 20
#: Shorter payloads are always stored; a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
#: Page ids from which shard bounds are taken, for each shard.
SAMPLE_PER_SHARD = 50
WARC_DATE = "2026-01-01T00:00:00Z"

MANIFEST = "file string, shard int, records long, compressed_bytes long, sha256 string"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def link_copies(pages: DataFrame) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) with their payload digest and, for copies, the page to refer to.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES``, the smallest page id
    keeps the payload. Only digests are compared, and summed before they move.
    A repeated row of the page that keeps the payload is stored again.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", "html", F.length(payload).cast("long").alias("payload_bytes"),
                         F.sha2(payload, 256).alias("payload_digest"))
    shared = (
        sized.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
        .where("n > 1").select(F.col("payload_digest").alias("shared_digest"), "first_page")
    )
    # Few digests are shared, so payloads mostly stay where they are.
    linked = sized.join(replicated(materialize(shared, "shared-digests")), F.col("payload_digest") == F.col("shared_digest"), "left")
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return linked.select("page_id", "url", F.when(~revisit, F.col("html")).alias("html"), "payload_bytes", "payload_digest",
                         F.when(revisit, F.col("first_page")).alias("refers_to"))


def shard_bounds(pages: DataFrame, shards: int) -> list[int]:
    """Page ids that cut the pages into about equal shards, from a bounded sample chosen by hash."""
    if shards < 2:
        return []
    sample = pages.where("page_id is not null").groupBy("page_id").agg(F.lit(1)).select("page_id")
    ids = sample.orderBy(F.xxhash64("page_id"), "page_id").limit(shards * SAMPLE_PER_SHARD).toArrow()["page_id"]
    ids = np.sort(ids.to_numpy())
    return sorted({int(ids[len(ids) * i // shards]) for i in range(1, shards)}) if len(ids) else []


def shard_of(page_id: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at or below the id (0 for null), by halving steps."""
    table = F.from_json(F.lit(json.dumps(bounds)), "array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(max(len(bounds), 1).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(table, n + step - 1) <= page_id, n + step).otherwise(n))


def _record(page: dict) -> bytes:
    """One WARC record as its own gzip member."""
    revisit = page["refers_to"] is not None
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    body = b"" if revisit else (page["html"] or "").encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page['page_id'])}",
        f"WARC-Date: {WARC_DATE}", "WARC-Target-URI: " + " ".join((page["url"] or "").split()),
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}", f"WARC-Payload-Length: {page['payload_bytes']}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}",
        "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {name(page['refers_to'])}"]
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n") + squeeze.flush()


class _Shard:
    """The files of one shard, written one after the other."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.number, self.done = shard, limit, 0, []
        self.out = None

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.folder}/.{self.shard:06d}-{self.number:05d}-{uuid.uuid4().hex}.tmp"
            self.out, self.sum, self.size, self.records = self.store.open_output_stream(self.temporary), hashlib.sha256(), 0, 0
        self.out.write(record)
        self.sum.update(record)
        self.size, self.records = self.size + len(record), self.records + 1
        if self.size >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.store.move(self.temporary, f"{self.folder}/{name}")
            self.done.append((name, self.shard, self.records, self.size, self.sum.hexdigest()))
            self.out, self.number = None, self.number + 1


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write a record for every page into ``folder`` (a new one) and return the manifest.

    Null payloads are empty, null ids stay empty and sort first, repeated rows
    give repeated records.
    """
    spark = pages.sparkSession
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    bounds = shard_bounds(pages, int(total // shard_bytes) + 1)
    placed = (
        link_copies(pages).withColumn("shard", shard_of(F.col("page_id"), bounds))
        .repartitionById(len(bounds) + 1, F.col("shard"))
        .sortWithinPartitions("shard", "page_id", "url", "payload_digest")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, current = [], None
        for batch in batches:
            for page in (x for i in range(0, len(batch), 64) for x in batch.slice(i, 64).to_pylist()):
                if current is None or current.shard != page["shard"]:
                    if current is not None:
                        current.close()
                        files += current.done
                    current = _Shard(folder, page["shard"], file_bytes)
                current.write(_record(page))
        if current is not None:
            current.close()
            files += current.done
        names = ["file", "shard", "records", "compressed_bytes", "sha256"]
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*files), types)], names=names)

    placed.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _members(source) -> Iterator[bytes]:
    """The gzip members of a stream, unpacked one at a time."""
    rest = b""
    while True:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            rest = rest or source.read(1 << 20)
            if not rest:
                return
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data
        yield b"".join(parts)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of all files of a manifest; a revisit has no payload of its own."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        names = [x.split()[0] for x in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        number = lambda x: int(x) if x else None
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for record in _members(source):
                        head, _, rest = record.partition(b"\r\n\r\n")
                        field = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                        body = rest[: int(field["Content-Length"])]
                        if hashlib.sha256(body).hexdigest() != field["WARC-Block-Digest"].removeprefix("sha256:"):
                            raise ValueError(f"damaged record {field['WARC-Record-ID']} in {name}")
                        page = lambda key: number(field.get(key, "").removeprefix("<urn:page:").rstrip(">"))
                        rows.append((page("WARC-Record-ID"), field["WARC-Target-URI"] or None, int(field["WARC-Payload-Length"]),
                                     field["WARC-Payload-Digest"].removeprefix("sha256:"), field["WARC-Type"],
                                     page("WARC-Refers-To"), body))
                        size += len(body)
                        if size > 8 << 20 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # One task for each file; without a number, Spark would merge tasks with so little input.
    return manifest.select("file").repartition(max(manifest.count(), 1)).mapInArrow(read, RECORDS)
