"""The language model against plain counting.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from burstlens.llm import scoring


def corpus(n: int, seed: int) -> list[str]:
    """Texts in which every word has few likely successors."""
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        word, words = draw.randrange(60), []
        for _ in range(draw.randrange(1, 80)):
            words.append(f"w{word}")
            word = (word * 7 + draw.choice([1, 1, 1, 2, 30])) % 60
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("range_tokens, team_ranges", [(1000, 1024), (10**9, 1024), (1000, 3), (300, 1)])
def test_counts_and_scores(spark, monkeypatch, range_tokens, team_ranges):
    monkeypatch.setattr(scoring, "RANGE_TOKENS", range_tokens)
    monkeypatch.setattr(scoring, "TEAM_RANGES", team_ranges)
    rows = [*enumerate(corpus(400, 1)), (900, None), (901, ""), (902, "W1 unheard-of É"), (903, "w1"), (903, "w1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in scoring.score(docs, F.col("doc_id") % 7 != 2).collect()}
    tokens = [(i, [*(t or "").lower().split(), "\n"]) for i, t in rows]
    counts = Counter(w for i, t in tokens if i % 7 != 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len({i for i, _ in rows})
    for i, t in tokens:
        row = found[i]
        assert (row.trained, row.n_tokens, row.train_tokens) == (i % 7 != 2, len(t), n)
        assert row.n_known == sum(counts[w] > 0 for w in t)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
    unseen = [r for r in found.values() if not r.trained]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)


def test_teams_change_no_score(spark, monkeypatch):
    docs = spark.createDataFrame([*enumerate(corpus(300, 4))], "doc_id long, text string").repartition(6)
    found = []
    for team_ranges in (1024, 2):
        monkeypatch.setattr(scoring, "RANGE_TOKENS", 700)
        monkeypatch.setattr(scoring, "TEAM_RANGES", team_ranges)
        found.append({r.doc_id: tuple(r)[1:] for r in scoring.score(docs, F.col("doc_id") % 7 != 2).collect()})
    assert all(found[1][i] == pytest.approx(row) for i, row in found[0].items()) and len(found[1]) == 300


def test_probabilities_of_all_continuations_add_up(spark):
    """Given the text before, all words, the end and one unseen word share a probability of 1."""
    texts = corpus(300, 2)
    words = sorted({w for t in texts for w in t.split()})
    rows = [(i, t, True) for i, t in enumerate(texts)]
    rows += [(1000, "", False)] + [(2000 + k, w, False) for k, w in enumerate([*words, "unseen"])]
    rows += [(3000 + k, f"{w} {w}", False) for k, w in enumerate([*words, "unseen"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, t boolean")
    found = {r.doc_id: 10**r.score for r in scoring.score(docs, F.col("t")).collect()}
    # P(w, end) + P(w, w, end) + ... stays below P(w); the empty text takes the rest of what is certain.
    assert 0 < found[1000] + sum(p for i, p in found.items() if i >= 2000) <= 1


def test_weights_prefer_the_better_estimate():
    cells = np.array([[3, 0.5, 0.01, 100], [3, 0.4, 0.02, 50], [7, 0.0, 0.1, 80]])
    weights = scoring.learn_weights(cells, uniform=0.001)
    assert weights[3, 0] > 0.9 and weights[7, 1] > 0.9
    assert np.allclose(weights.sum(axis=1), 1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c")], "doc_id long, text string")
    found = scoring.score(docs, F.lit(None).cast("boolean")).collect()
    assert [(r.n_known, r.train_tokens) for r in found] == [(0, 0)] * 3
    assert all(math.isfinite(r.score) for r in found)
    assert scoring.score(docs.limit(0), F.lit(True)).count() == 0
