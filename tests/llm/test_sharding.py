"""Shards: their sizes, and how well they keep like documents together.  All rows are made up for the tests."""

from __future__ import annotations

import random
import zlib

import pytest

from burstlens.llm.sharding import assign_shards, document_points, total_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, first int, size string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, None) for row in rows], SCHEMA)


def corpus(n: int, seed: int = 1) -> list[tuple]:
    """Two thirds of all documents are of one source; texts have very different lengths."""
    draw = random.Random(seed)
    rows = []
    for k in range(n):
        text = "é" * int(draw.paretovariate(1) * 20 % 3000)
        rows.append((k, text, draw.choice(["de", "en", None]), draw.choice(["web", "web", "books"]), len(text)))
    return rows


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_sizes_and_slots(spark, shards):
    rows = [*corpus(1500), (None, None, None, None, None), (None, None, None, None, None), (7, "", "en", "web", 0)]
    points = document_points(table(spark, rows))
    found = assign_shards(points, total_bytes(points) / shards).collect()
    expected = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in found), key=str) == sorted(expected, key=str)
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r)
    assert set(by_shard) == set(range(shards))
    share, largest = sum(r.size for r in found) / shards, max(r.size for r in found)
    for members in by_shard.values():
        assert abs(sum(r.size for r in members) - share) < largest
        assert sorted(r.slot for r in members) == list(range(len(members)))


def test_cuts_follow_the_metadata(spark):
    """Four equal groups that differ in source and length become the four shards."""
    rows = [(k, "x" * 99, "en", ["aaa", "zzz"][k % 2], [5, 9000][k // 2 % 2]) for k in range(400)]
    found = assign_shards(document_points(table(spark, rows)), 10_000).collect()
    assert len({(r.shard, r.doc_id % 4) for r in found}) == 4


def test_few_equal_or_no_documents(spark):
    for rows, shards in (([(1, "same", "en", "web", 4)] * 40, 4), ([(k, None, None, None, None) for k in range(16)], 8), ([(1, "one", "en", "web", 3)], 8)):
        points = document_points(table(spark, rows))
        found = assign_shards(points, total_bytes(points) / shards).collect()
        sizes = [sum(r.shard == k for r in found) for k in range(shards)]
        assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= (1 if len(rows) < shards else 0)
    assert assign_shards(document_points(table(spark, [])), 10).count() == 0
