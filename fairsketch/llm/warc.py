"""Write pages as a sharded WARC archive, and read it back.

Records are sorted by id over all shards. A task rolls to a new file when the compressed
size of the current one reaches ``roll_bytes``. Every try of a task writes files under names
of its own; the rows that Spark accepts from the tasks are the manifest, and only the files
it lists are renamed to their final names. Tries that failed or came second leave files
that no manifest lists. Equal input rows in equal ranges give equal bytes. The number of
ranges follows the number of records alone, whatever the session's shuffle settings are.

Copies of a payload become revisit records, which have its digest and not the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.sources.tables import read_table
from fairsketch.workspace import new_run_dir, written

ROLL_BYTES = 256 << 20
#: Records in each range of ids: about 0.5 GB of web pages of usual length.
SHARD_RECORDS = 5000
SMALLEST_COPY = 1000
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, written string, records long, bytes long, sha256 string"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, offset long"


def record(page: int | None, url: str | None, payload: bytes, size: int, sha1: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record: a response, or without payload a revisit of ``refers_to``."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {url} {sha1}')}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "X-Page-ID": "" if page is None else str(page),
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "X-Refers-To-Page-ID": str(refers_to)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Shard:
    """A file being written: gzip members, one for each record."""

    def __init__(self, store: fs.FileSystem, folder: str):
        self.path = f"{folder}/parts/{uuid.uuid4().hex}.warc.gz"
        self._out, self._sha = store.open_output_stream(self.path, compression=None), hashlib.sha256()
        self.records = self.bytes = 0

    def add(self, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(data) + packer.flush()
        self._out.write(data)
        self._sha.update(data)
        self.records, self.bytes = self.records + 1, self.bytes + len(data)

    def close(self) -> tuple[str, int, int, str]:
        self._out.close()
        return self.path, self.records, self.bytes, self._sha.hexdigest()


def _write(folder: str, roll_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        shard, done, first, last = None, [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                same = (row["page_id"], row["sha1"])
                refers_to = row["refers_to"]
                if row["size"] >= SMALLEST_COPY and same == last:  # a repeated row revisits the first
                    refers_to = row["page_id"]
                last = same
                if shard is None:
                    shard, first = _Shard(store, path), len(done)
                shard.add(record(row["page_id"], row["url"], (row["html"] or "").encode(), row["size"], row["sha1"], refers_to))
                if shard.bytes >= roll_bytes:
                    done.append((f"{row['shard']:06d}-{first:04d}.warc.gz", *shard.close()))
                    shard = None
        if shard is not None:
            done.append((f"{row['shard']:06d}-{first:04d}.warc.gz", *shard.close()))
        columns = list(zip(*done, strict=True)) or [()] * 5
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [c.split()[0] for c in _MANIFEST.split(", ")])

    return run


def _commit(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, part in zip(batch["file"].to_pylist(), batch["written"].to_pylist(), strict=True):
                # A second try finds the file already renamed.
                if store.get_file_info(part).type != fs.FileType.NotFound:
                    store.move(part, f"{path}/{file}")
            yield batch

    return run


def located(spark: SparkSession, folder: str) -> str:
    """The folder's URI in Arrow's terms: a bare path lies in Spark's default file system, and s3a is s3."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    scheme, _, rest = full.partition(":")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"


def write_archive(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, shard_records: int = SHARD_RECORDS) -> DataFrame:
    """Write a record for each row (page_id, url, html) under ``folder``; return the manifest.

    Of the records with equal payloads of ``SMALLEST_COPY`` bytes or more, the one with the
    largest page_id is the response and the others revisit it; a row without an id counts
    as smaller than all. Null html is an empty payload. Rows that repeat an id and a
    payload revisit the first of them. The manifest lists file, records, bytes and sha256.
    There is a range of ids, with files of its own, for about every ``shard_records`` rows.
    """
    spark = pages.sparkSession
    place = located(spark, folder)
    store, path = fs.FileSystem.from_uri(place)
    store.create_dir(f"{path}/parts", recursive=True)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("html"), F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).cast("long").alias("size"))
    copies = pages.where(F.col("size") >= SMALLEST_COPY).groupBy("sha1").agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
    # A written table has an exchange of its own in the join, whose skewed side Spark can split.
    copies = written(copies.where("n > 1").drop("n"), "payload_copies")
    revisit = (F.col("size") >= SMALLEST_COPY) & ~F.col("page_id").eqNullSafe(F.col("newest"))
    records = pages.join(copies, "sha1", "left").withColumn("refers_to", F.when(revisit, F.col("newest")))
    records = records.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    ranges = max(1, -(-pages.count() // shard_records))
    shards = records.repartitionByRange(ranges, "page_id", "sha1").sortWithinPartitions("page_id", "sha1", "url")
    shards = shards.select("page_id", "url", "html", "sha1", "size", "refers_to", F.spark_partition_id().alias("shard"))
    manifest = written(shards.mapInArrow(_write(place, roll_bytes), _MANIFEST), "manifest")
    done = written(manifest.mapInArrow(_commit(place), _MANIFEST), "manifest").drop("written")
    done.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _members(source) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member of a stream."""
    unpacker, parts, at, start = zlib.decompressobj(31), [], 0, 0
    while data := source.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            rest = unpacker.unused_data
            at += len(data) - len(rest)
            data = rest
            if unpacker.eof:
                yield start, b"".join(parts)
                unpacker, parts, start = zlib.decompressobj(31), [], at


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in _RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for file in batch["file"].to_pylist():
                rows = []
                with store.open_input_stream(f"{path}/{file}", compression=None) as source:
                    for offset, data in _members(source):
                        rows.append((*parsed(data), file, offset))
                        if len(rows) == 4096:
                            yield batch_of(rows)
                            rows = []
                yield batch_of(rows)

    return run


def parsed(data: bytes) -> tuple[int | None, str, int, str, str, int | None]:
    """The fields of a record; a digest that doesn't match the block is an error."""
    head, _, block = data.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Block-Digest"] != f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged payload {fields['WARC-Record-ID']}")
    page, other = (int(fields[k]) if fields.get(k) else None for k in ("X-Page-ID", "X-Refers-To-Page-ID"))
    return page, fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], other


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the files that the archive's manifest lists, with file and offset."""
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    cores = spark.sparkContext.defaultParallelism
    return files.repartition(max(cores, files.rdd.getNumPartitions())).mapInArrow(_read(located(spark, folder)), _RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return what the archive holds of each."""
    folder = new_run_dir(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file", "offset")
