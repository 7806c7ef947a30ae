"""Language identification for texts that may mix languages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.llm.common import text_chunks
from burstlens.session import ship_code

UNKNOWN = "und"
#: Labelled documents per language to learn from; more are thinned out by a hash of their id.
TRAINING_DOCS = 4000
#: Letter triples are counted in this many cells, so the model's size is fixed.
CELLS = 1 << 17
#: What changing the language between two words costs, in natural log units.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that at least this share of its training words use.
SCRIPT_SHARE = 0.01

#: First code points of ranges and the script that begins there.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Other"),
    (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han"),
]
_SCRIPT_NAMES = list(dict.fromkeys(name for _, name in SCRIPTS))
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_OF_RANGE = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

#: Words begin with a letter; the marks that follow letters, as in Devanagari or in decomposed accents, belong to them.
_letters = regex.compile(r"\p{L}[\p{L}\p{M}]*").findall


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of every word's letter triples, where each word's begin, and each word's script."""
    points = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    triples = (points[:-2] * 0x9E3779B1 + points[1:-1] * 0x85EBCA77 + points[2:] * 0xC2B2AE3D) * 0x27D4EB2F
    cells = ((triples >> np.uint64(13)) % np.uint64(CELLS)).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(lengths + 1) - lengths - 1
    scripts = _SCRIPT_OF_RANGE[np.searchsorted(_SCRIPT_STARTS, points[begins + 1].astype(np.int64), side="right") - 1]
    middle = np.ones(len(cells), bool)  # triples around a blank belong to no word
    middle[begins[1:] - 1] = False
    return cells[middle], np.cumsum(lengths) - lengths, scripts


class LanguageModel:
    """Per language: log probabilities of letter triples, and the scripts it uses."""

    def __init__(self, languages: list[str], scores: np.ndarray, uses: np.ndarray):
        self.languages, self.scores, self.uses = languages, scores, uses

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row per word, one column per language; the best is 0.  Languages
        that don't use the word's script are out, unless none does."""
        cells, begins, scripts = _features(words)
        scores = np.add.reduceat(self.scores[cells], begins, axis=0)
        candidates = self.uses[scripts]
        nobody = ~candidates.any(axis=1)
        scores[~candidates & ~nobody[:, None]] = -1e4
        scores[nobody] = 0
        return scores - scores.max(axis=1, keepdims=True)


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of the rows that have both.

    Uses about ``training_docs`` documents of each language, chosen by a hash
    of ``doc_id``.  None if there is nothing to learn from.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[str, np.ndarray] = {}
        for chunk in text_chunks(batches):
            by_language: dict[str, list[str]] = {}
            for text, lang in zip(chunk.column("text").to_pylist(), chunk.column("lang").to_pylist(), strict=True):
                by_language.setdefault(lang, []).extend(_letters(text.lower()))
            for lang, words in by_language.items():
                if words:
                    cells, _, scripts = _features(words)
                    found = np.bincount(np.r_[cells, scripts + CELLS], minlength=CELLS + len(_SCRIPT_NAMES))
                    tallies[lang] = tallies.get(lang, 0) + found
        for lang, tally in tallies.items():
            cells = np.flatnonzero(tally)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(cells)), "cell": pa.array(cells), "n": pa.array(tally[cells])}
            )

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, training_docs / n))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000
    ship_code()
    counted = labelled.where(chosen).select("text", "lang").mapInArrow(run, "lang string, cell long, n long")
    cells = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()  # at most CELLS rows a language
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    table = np.zeros((CELLS + len(_SCRIPT_NAMES), len(languages)))
    table[cells["cell"], cells["lang"].map(languages.index)] = cells["n"]
    triples, scripts = table[:CELLS] + 0.1, table[CELLS:]
    scores = np.log(triples / triples.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, scores, scripts >= np.maximum(SCRIPT_SHARE * scripts.sum(axis=0), 1))


def best_labels(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word by Viterbi search, for texts laid end to end.

    ``scores`` has a row per word, ``lengths`` the words per text.  All texts
    advance together, word by word, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    n_languages = scores.shape[1]
    came_from = np.empty(scores.shape, np.int16)
    same = np.arange(n_languages, dtype=np.int16)
    labels = np.zeros(len(scores), np.int64)
    best = np.zeros((len(lengths), n_languages), np.float64)
    for step, n in enumerate(active.tolist()):
        now, rows = best[:n], starts[:n] + step
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        came_from[rows] = np.where(now >= switched, same, top[:, None])
        np.maximum(now, switched, out=now)
        now += scores[rows]
    last = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = starts[:n] + step
        labels[rows] = last[:n]
        last[:n] = came_from[rows, last[:n]]
    return labels


def identify(docs: DataFrame, model: LanguageModel | None, switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The language of each text and of its parts.

    Returns ``doc_id``, ``lang_pred`` (the language of most words), ``score``
    (their share of the words) and ``spans``: runs of words in one language,
    with ``lang``, ``first_word`` and ``n_words``.  A word is a run of letters.
    Texts that are null or have no letter get ``und``, score 0 and no spans,
    as does everything without a model.  Ties go to the language with more
    training documents.
    """
    ship_code()
    # Broadcast as plain values: tasks can't unpickle this library's classes where it isn't installed.
    shared = docs.sparkSession.sparkContext.broadcast(model and vars(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**shared.value) if shared.value else None
        names = pa.array([*(model.languages if model else []), UNKNOWN])
        for chunk in text_chunks(batches):
            words, lengths = [], np.zeros(chunk.num_rows, np.int64)
            for k, text in enumerate(chunk.column("text") if model else ()):
                found = _letters((text.as_py() or "").lower())
                lengths[k] = len(found)
                words += found
            if words:
                coded = pa.array(words).dictionary_encode()
                scores = model.word_scores(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
                labels = best_labels(scores, lengths, switch_penalty)
            else:
                labels = np.zeros(0, np.int64)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            tally = np.bincount(owner * len(names) + labels, minlength=len(lengths) * len(names))
            tally = tally.reshape(len(lengths), len(names))
            label = np.where(lengths > 0, tally.argmax(axis=1), len(names) - 1)
            new = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(labels) != 0)][: len(owner)])
            spans = pa.StructArray.from_arrays(
                [
                    names.take(pa.array(labels[new])),
                    pa.array((new - (np.cumsum(lengths) - lengths)[owner[new]]).astype(np.int32)),
                    pa.array(np.diff(np.r_[new, len(owner)]).astype(np.int32)),
                ],
                ["lang", "first_word", "n_words"],
            )
            offsets = np.searchsorted(owner[new], np.arange(len(lengths) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": chunk.column("doc_id"),
                    "lang_pred": names.take(pa.array(label)),
                    "score": pa.array(tally.max(axis=1) / np.maximum(lengths, 1)),
                    "spans": pa.ListArray.from_arrays(pa.array(offsets), spans),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<lang: string, first_word: int, n_words: int>>"
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, spans {spans}")
