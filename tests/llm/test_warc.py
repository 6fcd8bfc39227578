"""Archives against the pages they were written from."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

from marketpulse.llm import warc


def test_round_trip_and_same_bytes(spark, scratch):
    rng = random.Random(1)
    texts = ["<p>" + "é" * 60, "x" * 99, "x" * 100, None, "", "a\r\n\r\nb" * 30]
    rows = [(i, rng.choice(["http://a.example/é x", None, "http://b.example/%20?q=1"]), rng.choice(texts + [rng.randbytes(300).hex()])) for i in rng.sample(range(10_000), 300)]
    pages = spark.createDataFrame(rows + [(None, None, "no id" * 30)], "page_id long, url string, html string")
    manifest = warc.write_archive(pages, f"file://{scratch}/a", file_bytes=4000, shard_bytes=20_000).collect()
    assert sum(r.records for r in manifest) == 301 and len({r.shard for r in manifest}) > 2 and max(r.bytes for r in manifest) < 6000
    first = {}
    for i, _, t in rows:
        if len((t or "").encode()) >= 100:
            first[t] = min(i, first.get(t, i))
    want = {(i, len((t or "").encode()), hashlib.sha256((t or "").encode()).hexdigest(), *(("revisit", first[t]) if first.get(t, i) != i else ("response", None)))
            for i, _, t in rows}
    got = warc.read_archive(spark, f"file://{scratch}/a").collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got if r.page_id is not None} == want
    html = {i: t or "" for i, _, t in rows}
    assert all(r.html == html[r.page_id] for r in got if r.record_type == "response" and r.page_id is not None)
    warc.write_archive(pages.repartition(5), f"file://{scratch}/b", file_bytes=4000, shard_bytes=20_000)
    files = lambda name: {p.name: p.read_bytes() for p in Path(scratch, name).glob("*.warc.gz")}
    assert files("a") == files("b") and len(files("a")) == len(manifest)


def test_empty_table(spark, scratch):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{scratch}/none")
    assert warc.read_archive(spark, f"file://{scratch}/none").collect() == []
