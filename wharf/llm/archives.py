"""Write web pages as WARC archives in a fixed order, and read them back.

Pages are sorted by id over shards whose bounds depend on the pages alone, and files roll over
at a compressed size, so equal pages always give equal archives.  Tasks write under temporary
names; files get their final names and enter the manifest only after every task has ended,
and readers follow the manifest.  What a lost or repeated task leaves behind is never read.

Folders may be on any file system that pyarrow knows by its URI (file, hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wharf.llm.rows import column
from wharf.tables import read_table
from wharf.workspace import checkpoint_root, fresh_workspace

FILE_BYTES = 16 << 20
SHARD_BYTES = 128 << 20
READ_TASKS = 10_000
REVISIT_FROM = 1000
SAMPLED_IDS = 10_000
LEVEL = 4
MANIFEST = "manifest"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit has no payload of its own."""
    def identity(page):
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}:{digest}')}>"

    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": identity(page_id), "WARC-Date": date,
        "WARC-Target-URI": (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Page-ID": page_id, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": identity(refers_to) if revisit else None, "WARC-Refers-To-Page-ID": refers_to,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A record as a gzip member of its own, without a time stamp."""
    out = zlib.compressobj(LEVEL, wbits=31)
    return out.compress(record) + out.flush()


def _with_shards(records: DataFrame, shard_bytes: int) -> DataFrame:
    """``records`` with ``shard``, ranges of page_id with about ``shard_bytes`` of payload each.

    The bounds come from the ids with the least hashes, the same sample however rows are
    spread over partitions.
    """
    pages = records.where("payload_bytes is not null")
    size = pages.agg(F.sum("payload_bytes")).first()[0] or 0
    shards = int(size // shard_bytes) + 1
    sample = pages.where("page_id is not null").select("page_id", F.xxhash64("page_id").alias("h"))
    ids = sorted(r.page_id for r in sample.orderBy("h", "page_id").limit(max(SAMPLED_IDS, 10 * shards)).collect())
    bounds = sorted({float(ids[len(ids) * i // shards]) for i in range(1, shards)}) if ids else []
    if not bounds:
        return records.withColumn("shard", F.lit(0.0))
    splits = [float("-inf"), *bounds, float("inf")]
    return Bucketizer(splits=splits, inputCol="place", outputCol="shard", handleInvalid="keep").transform(
        records.withColumn("place", F.coalesce(F.col("page_id").cast("double"), F.lit(float("nan"))))).drop("place")


def _records(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, its size and digest, and rows without payload that tell of revisits.

    Such a row has the id and digest of a page and, in ``refers_to``, the page whose equal
    payload stands for it.  Only ids and digests are moved to find them.
    """
    records = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    records = records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn(
        "digest", F.sha1("payload"))
    digests = records.where(F.col("payload_bytes") >= REVISIT_FROM).select("page_id", "digest")
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    repeated = repeated.where("copies > 1 and refers_to is not null").drop("copies")
    revisits = digests.join(repeated, "digest").where("not page_id <=> refers_to").distinct()
    return records.unionByName(revisits, allowMissingColumns=True)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES, date: datetime | None = None) -> DataFrame:
    """Write a WARC record per page into the new folder ``folder``; returns the manifest.

    The payload is ``html`` in UTF-8, NULL as an empty one.  Of pages with equal payloads of at
    least 1000 bytes, that with the largest id is written whole and the others refer to it.
    Rows that repeat an id are each written; ``page_id`` is an integer column and may be NULL.
    Files close once they exceed ``file_bytes`` compressed.  ``date`` stands in all records,
    by default the first second of 1970.  Other columns are not written.
    """
    checkpoint_root(pages.sparkSession)
    stamp = (date or datetime.fromtimestamp(0, timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = _with_shards(_records(pages.select(
        column(page_id).cast("long").alias("page_id"), column(url).alias("url"), column(html).alias("html"))), shard_bytes)
    rows = rows.repartition("shard").sortWithinPartitions(
        "shard", "page_id", F.col("refers_to").isNull(), "url", "digest")  # what tells of revisits comes first

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        attempt, out, done, shard, number = uuid.uuid4().hex, None, [], None, 0
        page, revisits = None, {}

        def close():
            nonlocal out
            if out:
                done[-1]["bytes"] = out.tell()
                out.close()
                out = None

        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, revisits = row["page_id"], {}
                if row["payload"] is None:
                    revisits[row["digest"]] = row["refers_to"]
                    continue
                if row["shard"] != shard:
                    close()
                    shard, number = row["shard"], 0
                if not out:
                    name = f"{int(shard):06d}-{number:05d}.warc.gz"
                    done.append({"name": name, "written": f"{name}.{attempt}.tmp", "records": 0})
                    out, number = system.open_output_stream(f"{root}/{done[-1]['written']}", compression=None), number + 1
                out.write(_member(_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                          revisits.get(row["digest"]), stamp)))
                done[-1]["records"] += 1
                if out.tell() >= file_bytes:
                    close()
        close()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if system.get_file_info(f"{root}/{row['written']}").type != fs.FileType.NotFound:  # else renamed before
                    system.move(f"{root}/{row['written']}", f"{root}/{row['name']}")
            yield batch.select(["name", "records", "bytes"])

    written = rows.mapInArrow(write, "name string, written string, records bigint, bytes bigint").checkpoint()
    written.mapInArrow(rename, "name string, records bigint, bytes bigint").write.parquet(f"{folder}/{MANIFEST}")
    return pages.sparkSession.read.parquet(f"{folder}/{MANIFEST}")


def parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record in an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in the manifest of ``folder``.

    Columns: page_id, url, record_type, refers_to, payload_bytes and payload_digest (hexadecimal
    SHA-1) of the whole payload, and payload, NULL for revisits.  Digests of payloads that the
    archives hold are computed anew.
    """
    schema = StructType([StructField("page_id", LongType()), *StructType.fromDDL(
        "url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        arrow = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("payload", pa.binary())])
        rows, size = [], 0
        for name in (n for batch in batches for n in batch["name"].to_pylist()):
            with system.open_input_stream(f"{root}/{name}", compression=None) as raw:
                for fields, block in parse(io.BufferedReader(gzip.GzipFile(fileobj=raw))):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["warc-type"] == "revisit"
                    page, other = fields.get("warc-page-id"), fields.get("warc-refers-to-page-id")
                    rows.append({
                        "page_id": page and int(page), "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
                        "refers_to": other and int(other),
                        "payload_bytes": int(head.rpartition(b":")[2]) if revisit else len(payload),
                        "payload_digest": base64.b32decode(fields["warc-payload-digest"][5:]).hex() if revisit
                        else hashlib.sha1(payload).hexdigest(), "payload": None if revisit else payload})
                    size += len(payload)
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("name")
    # An explicit number, as Spark would merge a short list of names into one task.
    return files.repartition(min(READ_TASKS, max(1, files.count())), "name").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records as read back from them."""
    folder = fresh_workspace(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
