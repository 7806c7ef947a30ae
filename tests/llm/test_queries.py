"""The corpus jobs over a folder of tables, column by column against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from burstlens.llm import queries

DRAW = random.Random(11)
BASE = [" ".join(f"W{DRAW.randrange(300)}" for _ in range(n)) for n in (60, 45, 90, 30, 2, 16)]
ITEMS = {7: " ".join(f"q{k}" for k in range(20)), 10: " ".join(f"r{k}" for k in range(13)), 3: "short-item here", 4: "", 5: None}
DOCUMENTS = [
    *enumerate([*BASE, *BASE, None, "", " \n\t", "é É", BASE[0].lower(), BASE[2].replace("W1", "w1", 1)]),
    (100, f"{BASE[0]} {ITEMS[7]} {ITEMS[10]}"),
    (101, "see Q0. " + " ".join(f"q{k}" for k in range(1, 14))),
    (102, f"{BASE[1]} " * 6 + "short item here"),
    (103, " ".join(f"q{k}" for k in range(12))),
]
PAGES = {1: "a" * 1500, 2: "é" * 600, 3: "a" * 1500, 4: "tiny", 5: "tiny", 6: None, 7: "é" * 600, 8: "a" * 1500}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    space = np.random.default_rng(5)
    near = space.normal(size=(4, 16))
    vectors = [near[k % 4] + space.normal(size=16) * 0.12 for k in range(40)] + [np.zeros(16), np.full(16, np.nan)]
    rows = [(k, [float(x) for x in v], f"l{k % 3}" if k % 7 else None) for k, v in enumerate(vectors)] + [(99, None, "l0")]
    tables = {
        "documents": (
            [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in DOCUMENTS],
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "benchmark": (list(ITEMS.items()), "item_id long, text string"),
        "pages": ([(i, f"http://a.example/{i}", h) for i, h in PAGES.items()], "page_id long, url string, html string"),
        "embeddings": (rows, "vec_id long, embedding array<double>, label string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def smallest_reachable(links: dict) -> dict:
    """Per node, the smallest node that a chain of links reaches."""
    found = {}
    for first in sorted(links):
        waiting = [first] if first not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = first
                waiting += links[node]
    return found


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, folder):
    prints = {i: fingerprint(t) for i, t in DOCUMENTS}
    groups = smallest_reachable({i: [j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3] for i in prints})
    found = queries.near_duplicate_groups(spark, folder).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert len(found) == len(DOCUMENTS) > len(set(groups.values()))


def test_benchmark_overlap(spark, folder):
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = set()
    for doc_id, text in DOCUMENTS:
        have, hit, items = words(text), set(), set()
        for item_id, item in ITEMS.items():
            wanted = words(item)
            size = min(13, len(wanted))
            windows = [wanted[k : k + size] for k in range(len(wanted) - size + 1)] if wanted else []
            for at in range(len(have)):
                if any(have[at : at + size] == w for w in windows):
                    hit.update(range(at, at + size))
                    items.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.add((doc_id, len(have), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(have)))
    found = queries.benchmark_overlap(spark, folder)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert set(map(tuple, found.collect())) == expected
    assert {row[5] for row in expected if row[2]} == {True, False}


def test_near_duplicate_vectors(spark, folder):
    rows = {r.vec_id: r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    unit = {}
    for i, r in rows.items():
        v = np.array(r.embedding if r.embedding is not None else [0.0])
        if r.label is not None and np.isfinite(v).all() and v.any():
            unit[i] = v / np.linalg.norm(v)
    links = {i: [j for j in unit if i in unit and i != j and rows[i].label == rows[j].label and unit[i] @ unit[j] >= 0.93] for i in rows}
    groups = smallest_reachable(links)
    found = queries.near_duplicate_vectors(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    assert {tuple(r) for r in found} == {(i, len(links[i]), groups[i], groups[i] == i) for i in rows}
    assert any(links.values())


def test_archived_pages(spark, folder):
    payloads = {i: (h or "").encode() for i, h in PAGES.items()}
    newest = {p: max(i for i, q in payloads.items() if q == p) for p in payloads.values() if len(p) >= 1000}
    expected = set()
    for i, p in payloads.items():
        original = newest.get(p, i)
        kind = ("response", None) if original == i else ("revisit", original)
        expected.add((i, len(p), hashlib.sha1(p).hexdigest(), *kind, None))
    found = queries.archived_pages(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(PAGES)


def test_folds_and_sizes(spark, folder):
    fold = lambda i, n: zlib.crc32(str(i).encode()) % n
    scored = queries.document_scores(spark, folder).collect()
    assert {(r.doc_id, r.held_out) for r in scored} == {(i, fold(i, 7) == 2) for i, _ in DOCUMENTS}
    labelled = queries.document_languages(spark, folder).collect()
    assert {(r.doc_id, r.held_out, r.lang_pred) for r in labelled} == {
        (i, fold(i, 3) == 1, "en" if re.search("[^\\W\\d_]", t or "") else "und") for i, t in DOCUMENTS
    }
    sharded = queries.document_shards(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in sharded} == {
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in DOCUMENTS
    }
    mixed = {r.doc_id: r for r in queries.mixed_corpus(spark, folder).collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in DOCUMENTS}
    assert {i: r.size for i, r in mixed.items()} == sizes
    assert all(r.source_size == sum(n for j, n in sizes.items() if j % 4 == i % 4) for i, r in mixed.items())
    assert all(r.taken % r.size == 0 and r.taken <= 3 * r.size if r.size else r.taken == 0 for r in mixed.values())
