"""Mixing, archive and vector search against plain Python, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm.mixing import mix, take
from cinelake.llm.topk import nearest_vectors, search_block
from cinelake.llm.warc import read_archive, record_bytes, write_archive


@pytest.mark.parametrize("rows_per_group", [1_000_000, 5])
def test_mix_meets_targets(spark, monkeypatch, rows_per_group):
    monkeypatch.setattr("cinelake.llm.mixing.ROWS_PER_GROUP", rows_per_group)
    rng = random.Random(1)
    rows = [(k, " ".join(["w"] * rng.randint(1, 90)), ["a", "b", "", None][k % 4 if k % 7 else 0]) for k in range(600)] + [(900, None, "a"), (901, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    for name in ("a", "b", "", None):
        own = [r for r in found if r.source == name]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.02 * own[0].target
    assert abs(sum({r.source: r.target for r in found}.values()) - sum(r.size for r in found)) < 1e-6
    assert take(docs).count() == sum(r.copies for r in found)
    assert mix(docs.limit(0)).count() == 0


def test_small_sources_stop_at_three_times_their_size(spark):
    rows = [(1, "w " * 10, "a"), (2, "w " * 10, "b")] + [(k, "w " * 50, "c") for k in range(3, 23)]
    found = {r.source: r.target for r in mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {"a": 30.0, "b": 30.0, "c": 960.0}


def test_archive_gives_every_record_back(spark, scratch):
    page = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a", page), (2, "http://b", page), (3, None, page), (4, "http://c", "short"), (5, "http://d", "short"), (6, "http://e", None)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/archive")
    assert spark.read.parquet(scratch + "/archive/payloads").count() == 3
    archive = read_archive(spark, scratch + "/archive")
    assert {r.page_id: bytes(r.payload) for r in archive.collect()} == {i: (h or "").encode() for i, _, h in rows}
    records = {r.page_id: bytes(r.record) for r in record_bytes(archive).collect()}
    assert records[3].endswith(b"\r\n\r\n" + page.encode() + b"\r\n\r\n") and b"WARC-Type: response" in records[5]
    assert b"WARC-Refers-To: <urn:page:3>" in records[1] and records[1].endswith(b"Content-Length: 0\r\n\r\n\r\n\r\n")


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(-200, 200, (900, 6))
    values[100:140] = values[0]
    queries, ids = values[:30], np.arange(900)
    best = {q: [] for q in range(30)}
    for q, c, s in search_block(queries, ids[:30], values, ids, 5):
        best[q].append((-s, c))
    for q in range(30):
        every = sorted((-int(values[c] @ queries[q]), c) for c in range(900) if c != q)
        assert sorted(best[q])[:5] == every[:5]
    rows = [(k, [float(x) / 256 for x in v]) for k, v in enumerate(values[:60].tolist())] + [(900, None), (901, [float("nan")] * 6), (902, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    every = sorted((-int(values[c] @ values[50]), c) for c in range(60) if c != 50)[:5]
    assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 50] == every
