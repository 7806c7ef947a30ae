"""Runs: stretches of words that repeat with a fixed period, as left by
broken crawlers, copied menus and looping generators.

A run is a stretch of at least ``LEAST_WORDS`` words that holds its period at
least ``LEAST_REPEATS`` times and can't be extended by a word on either side;
the period is the smallest one.  All runs of a text are found, overlapping ones
included.

Periods up to ``SMALL_PERIOD`` come from comparing the text with itself shifted
by the period.  For longer ones, a synchronising set is drawn for each scale
8, 16, 32, ...: a position belongs to it if the hash of the words that start
there, or one scale later, is the smallest between the two.  Whether a position
belongs depends only on the words around it, so the repeats of a run are marked
alike, and two neighbouring positions with equal words after them are one period
apart.  Each such pair proposes a period, which is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.llm.common import text_chunks
from burstlens.session import ship_code

LEAST_WORDS = 6
LEAST_REPEATS = 4
SMALL_PERIOD = 7

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_HIDDEN = np.uint64(2**64 - 1)


def _least_length(period: int) -> int:
    return max(LEAST_WORDS, LEAST_REPEATS * period)


def _stretches(same: np.ndarray) -> np.ndarray:
    """First and last-plus-one position of each stretch of true values, one row each."""
    return np.flatnonzero(np.diff(np.r_[False, same, False])).reshape(-1, 2)


def _small_periods(words: np.ndarray) -> tuple[list[tuple[int, int, int]], dict[int, np.ndarray]]:
    """Runs of small periods, and per period all stretches that hold it three times or more."""
    runs, regions = [], {}
    for period in range(1, SMALL_PERIOD + 1):
        found = _stretches(words[:-period] == words[period:])
        lengths = found[:, 1] - found[:, 0] + period
        regions[period] = found[lengths >= 3 * period]
        for start, length in zip(found[:, 0].tolist(), lengths.tolist(), strict=True):
            if length >= _least_length(period):
                block = words[start : start + period]
                if not any(np.array_equal(block, np.roll(block, d)) for d in range(1, period) if period % d == 0):
                    runs.append((start, length, period))
    return runs, regions


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring pieces taken as one."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=_HIDDEN).reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[:count], so_far[width - 1 : width - 1 + count])


def _synchronising(pieces: np.ndarray, scale: int, regions: dict[int, np.ndarray]) -> np.ndarray:
    """The synchronising positions of one scale; pieces that repeat a small period are left out."""
    hashes = pieces.copy()
    for period, found in regions.items():
        if 3 * period <= scale:
            span = scale - period
            for first, end in found[found[:, 1] - found[:, 0] >= span].tolist():
                hashes[first : end - span + 1] = _HIDDEN
    lowest = _window_minimum(hashes, scale + 1)
    count = len(lowest)
    chosen = (lowest == hashes[:count]) | (lowest == hashes[scale : scale + count])
    return np.flatnonzero(chosen & (lowest != _HIDDEN))


def _agreeing(first: np.ndarray, second: np.ndarray) -> int:
    """How many leading values two sequences have in common."""
    done, width, end = 0, 64, min(len(first), len(second))
    while done < end:
        stop = min(done + width, end)
        differ = first[done:stop] != second[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, width = stop, 2 * width
    return end


def find_word_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs as rows of start, length and period, in that order.

    ``words`` holds a number for each word, equal ones for equal words.
    ``longest`` is the most words a run can have, where the caller knows it.
    """
    runs, regions = _small_periods(words)
    longest = len(words) if longest is None else longest
    pieces, scale = _joined(words.astype(np.uint64), np.uint64(0)), 1
    while LEAST_REPEATS * scale <= longest:
        # Two scales of words follow a position; both pieces start within the text.
        context = _joined(pieces[:-scale], pieces[scale:])
        if scale > SMALL_PERIOD:
            chosen = _synchronising(pieces, scale, regions)
            order = np.argsort(context[chosen], kind="stable")
            chosen, after = chosen[order], context[chosen][order]
            gaps = np.diff(chosen)
            near = (after[1:] == after[:-1]) & (gaps >= scale) & (gaps < 2 * scale)
            known_period, known_end = 0, 0
            for period, at in sorted(zip(gaps[near].tolist(), chosen[:-1][near].tolist(), strict=True)):
                if period == known_period and at < known_end:
                    continue
                after_it = _agreeing(words[at:], words[at + period :])
                before_it = _agreeing(words[:at][::-1], words[period : at + period][::-1])
                known_period, known_end = period, at + after_it
                if before_it + after_it + period >= _least_length(period):
                    runs.append((at - before_it, before_it + after_it + period, period))
        pieces, scale = context, 2 * scale
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _texts_without_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        texts = [(text or b"").split() for text in chunk.column("text").to_pylist()]
        lengths = np.array([len(text) for text in texts], np.int64)
        # The texts of a chunk are searched as one, with a word of its own after each.
        starts = np.cumsum(lengths + 1) - lengths - 1
        numbers: dict[bytes | int, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for k, text in enumerate(texts) for w in (*text, k)], np.int64)
        runs = find_word_runs(words, int(lengths.max(initial=0)))
        bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
        runs[:, 0] -= np.repeat(starts, np.diff(bounds))
        kept = []
        for text, first, end in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if first < end:
                repeated = np.zeros(len(text), bool)
                for start, length, period in runs[first:end].tolist():
                    repeated[start + period : start + length] = True
                text = [text[i] for i in np.flatnonzero(~repeated).tolist()]
            kept.append(b" ".join(text))
        found = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], fields=list(_RUN))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)
        yield pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), lists, pa.array(kept, pa.binary())], ["doc_id", "runs", "collapsed"]
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists the runs of the text by start and period; ``start`` is the
    number of a word, from 0.  ``collapsed`` holds the words that remain when
    every run is cut down to its first period, joined by single spaces.  Words end
    at ASCII white space.  A null, empty or blank text has no runs and an empty
    ``collapsed``.  Each row is judged by itself, so repeated rows, shared ids and
    null ids stay as they are; other columns are not read.
    """
    ship_code()
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _texts_without_repeats, f"doc_id {kind}, runs {RUNS_TYPE}, collapsed binary"
    )
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line per document of ``collapse_runs``: ``n_runs``, the run that
    repeats most often (``start``, ``length``, ``period`` and ``exponent_milli``, a
    thousand times length by period; null without runs; ties go to the first run),
    and digests of all runs and of the collapsed text."""
    def oftener(best, run):
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), oftener)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
