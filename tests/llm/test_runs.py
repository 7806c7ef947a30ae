"""Runs of repeated words against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from burstlens.llm.runs import collapse_runs, find_word_runs, summarize_runs


def plain_search(words) -> list[tuple[int, int, int]]:
    """Every run, by trying each period at each place."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)  # smaller periods come first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping(draw: random.Random, letters: int) -> list[int]:
    """Random words with stretches copied onto what follows them, also within one another."""
    words = [draw.randrange(letters) for _ in range(draw.randrange(400))]
    for _ in range(draw.randrange(6)):
        if words:
            start, period = draw.randrange(len(words)), draw.randrange(1, 60)
            for i in range(start + period, min(len(words), start + int(period * draw.uniform(2, 9)))):
                words[i] = words[i - period]
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 1000])
def test_runs_equal_those_of_a_plain_search(letters):
    draw = random.Random(letters)
    for _ in range(400):
        words = looping(draw, letters)
        assert find_word_runs(np.array(words, np.int64)).tolist() == [list(r) for r in plain_search(words)], words


def test_structured_words():
    """Strings known for many and for few repeats: Fibonacci, Thue-Morse and ruler words."""
    a, b = [0], [0, 1]
    while len(b) < 1500:
        a, b = b, b + a
    morse = [bin(k).count("1") % 2 for k in range(1500)]
    ruler = [(k & -k).bit_length() for k in range(1, 1500)]
    nested = (([1] * 9 + [2]) * 6 + [3]) * 5 + [1] * 40
    for words in (b, morse, ruler, nested, b * 5, ([1, 2] * 30 + [3]) * 8):
        assert find_word_runs(np.array(words, np.int64)).tolist() == [list(r) for r in plain_search(words)]


def collapsed(words: list[str]) -> list[str]:
    dropped = {i for start, length, period in plain_search(words) for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def test_documents(spark):
    menu = "Home News About "
    draw = random.Random(1)
    texts = [
        menu * 5 + "the end", menu * 3, "a " * 6, "a " * 5, None, "", " \n\t", "é é " * 7, "x\x0by\x0bx y x\ny x\ry z",
        *(" ".join(f"w{k}" for k in looping(draw, 5)) for _ in range(40)),
        " ".join(f"w{k % 5000}" for k in range(30_000)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, runs string, period int")
    found = collapse_runs(docs)
    lines = summarize_runs(found).collect()
    assert [r.doc_id for r in lines] == [r[0] for r in rows]
    for (_, text), row, line in zip(rows, found.collect(), lines, strict=True):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_search(words) if len(words) < 5000 else [(0, 30_000, 5000)]
        assert [tuple(r) for r in row.runs] == runs and line.n_runs == len(runs)
        kept = " ".join(collapsed(words) if len(words) < 5000 else words[:5000])
        assert row.collapsed == kept and line.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert line.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert (line.start, line.length, line.period) == best
        assert line.exponent_milli == (best[1] * 1000 // best[2] if runs else None)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_bytes_that_are_no_text(spark):
    odd = spark.sql("SELECT 1 AS doc_id, cast(unhex('FF2061') AS string) AS text")
    assert [len(r.runs) for r in collapse_runs(odd).select("doc_id", "runs").collect()] == [0]
