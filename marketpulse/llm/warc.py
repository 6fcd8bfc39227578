"""Web archives (WARC) written in deterministic shards, and read back.

Records are sorted into shards by page id, and a shard's files roll over at a compressed
size.  Files appear under their final name only when complete, and a manifest, written
last, lists the files that make up the archive.  The same pages give the same bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.storage import run_folder, sized, stored
from marketpulse.session import short_batches
from marketpulse.sources.tables import read_table

#: Compressed bytes after which a file is full.
FILE_BYTES = 64 << 20
#: Payload bytes of a shard, which one task writes.
SHARD_BYTES = 256 << 20
#: Page ids from which the shards' bounds are taken.
BOUNDS_SAMPLE = 100_000
#: Equal payloads of at least so many bytes are written once.
LEAST_REPEATED = 100
#: The time that all records carry; pages come without one.
DATE = "1970-01-01T00:00:00Z"
READ_AT_ONCE = 1 << 20


def record(page: dict, date: str = DATE) -> bytes:
    """One WARC record as a gzip member.

    A response holds the page's HTTP answer.  A revisit holds its headers only and names the response
    that has the same payload.
    """
    payload = (page["html"] or "").encode("utf-8")
    revisit = page["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": page["record_type"], "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date}
    if page["url"] is not None:
        fields["WARC-Target-URI"] = quote(page["url"], safe="".join(map(chr, range(33, 127))))
    fields |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
               "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _members(stream):
    """The uncompressed content of each gzip member of a file, one at a time."""
    left = b""
    while True:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            left = left or stream.read(READ_AT_ONCE)
            if not left:
                if parts:
                    raise ValueError("the archive ends inside a record")
                return
            parts.append(inflate.decompress(left))
            left = inflate.unused_data
        yield b"".join(parts)


def read_record(content: bytes) -> dict:
    """Fields of one record; checks its digests."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, number = fields["WARC-Payload-Digest"].removeprefix("sha256:"), lambda x: None if x == "None" else int(x)
    if hashlib.sha256(block).hexdigest() != fields["WARC-Block-Digest"].removeprefix("sha256:"):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    if fields["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page = lambda name: number(fields[name][len("<urn:page:"):-1]) if name in fields else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_bytes": length, "payload_digest": digest, "refers_to": page("WARC-Refers-To"),
            "html": payload.decode() if fields["WARC-Type"] == "response" else None}


def _typed(pages: DataFrame) -> DataFrame:
    """Pages with ``record_type`` and ``refers_to``."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    given = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                         F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n_bytes"))
    repeated = (given.where((F.col("n_bytes") >= LEAST_REPEATED) & F.col("page_id").isNotNull()).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    again = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    return (given.join(sized(stored(repeated, "repeated-payloads")), "digest", "left")
            .select("page_id", "url", "html", "n_bytes", F.when(again, "revisit").otherwise("response").alias("record_type"),
                    F.when(again, F.col("first_id")).alias("refers_to")))


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files in ``folder``, a URI that all machines reach.

    Of equal payloads of at least 100 bytes, the page with the smallest id is a response and the others revisit it.
    A null page is an empty response; pages without an id are responses and come first.  Returns the manifest:
    ``file``, ``shard``, ``records``, ``bytes`` and ``sha256`` of each file.  A task that runs again writes the same
    files again, and files that the manifest doesn't list are no part of the archive.
    """
    typed = _typed(pages)
    size = pages.agg(F.sum(F.octet_length("html")).alias("bytes"), F.count("page_id").alias("n")).first()
    shards = max(1, -(-(size["bytes"] or 0) // shard_bytes))
    # The bounds follow from the ids alone, not from how Spark deals the rows.
    part = min(1.0, BOUNDS_SAMPLE / max(1, size["n"]))
    ids = np.sort(pages.select(F.col("page_id").cast("long")).where("page_id is not null").where(
        F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < int(part * (1 << 20))).toPandas()["page_id"].to_numpy(np.int64)) if shards > 1 else np.array([])
    bounds = ids[np.arange(1, shards) * len(ids) // shards] if len(ids) else np.array([], np.int64)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_id.fillna(-2**63).to_numpy(np.int64), side="right"), dtype="int32")

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shard, number, records, content = None, 0, 0, io.BytesIO()

        def finish():
            name, data = f"pages-{shard:06d}-{number:04d}.warc.gz", content.getvalue()
            # Two attempts at one task may run at once, so each has its own temporary file.
            temporary = f"{root}/.{name}.{np.random.default_rng().integers(1 << 62):x}"
            with store.open_output_stream(temporary, compression=None) as out:
                out.write(data)
            store.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "shard": pa.array([shard], pa.int32()), "records": [records],
                                               "bytes": [len(data)], "sha256": [hashlib.sha256(data).hexdigest()]})

        for batch in batches:
            for page in batch.to_pylist():
                if records and (page["shard"] != shard or content.tell() >= file_bytes):
                    yield finish()
                    number, records, content = number + 1, 0, io.BytesIO()
                if page["shard"] != shard:
                    shard, number = page["shard"], 0
                content.write(record(page))
                records += 1
        if records:
            yield finish()

    short_batches(pages.sparkSession)
    dealt = (typed.drop("n_bytes").withColumn("shard", shard_of("page_id")).repartition(shards, "shard")
             .sortWithinPartitions("shard", "page_id", "url", "html"))
    dealt.mapInArrow(write, "file string, shard int, records long, bytes long, sha256 string").write.mode("overwrite").parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, each file read by one task as a stream: the fields that ``read_record`` returns."""
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string"
    arrow = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in schema.split(", ")])

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for content in _members(stream):
                        found.append(read_record(content))
                        size += len(content)
                        if size >= READ_AT_ONCE:
                            yield pa.RecordBatch.from_pylist(found, arrow)
                            found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, arrow)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to an archive in the shared folder and reads it back."""
    folder = run_folder(spark, "warc")
    folder = folder if ":/" in folder else f"file://{folder}"
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
