"""Find passages of test sets in training documents with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from burstlens.llm.common import run_positions, stored, text_chunks
from burstlens.session import run_folder, ship_code

#: Bytes as words see them: 0-9, a-z and all of non-ASCII stay, A-Z become lower case, the rest separates.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)
#: Text of one index segment, which is built and searched in memory.
SEGMENT_BYTES = 8 << 20
#: Words of test items searched for at a time; a longer test set takes several passes.
PASS_WORDS = 2_000_000

_SEGMENT = "segment long, doc_ids array<{id}>, doc_words array<int>, terms binary, counts binary, places binary"
_MATCH = "segment long, doc int, doc_id {id}, item_id {item}, first_word int, n_words int"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """The positional inverted index of all documents, written to the shared folder.

    One row is a segment: whole documents with about 8 MB of text, their ids
    and word counts, the segment's distinct terms, and for each term the
    ascending places where it stands.  Places count through the segment, with
    one free place after each document.  Null and empty texts are documents
    without words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, max_bytes=SEGMENT_BYTES):
            words, lengths = [], []
            for text in chunk.column("text"):
                found = words_of(text.as_py())
                lengths.append(len(found))
                words += found
            terms = pa.array(words, pa.binary()).dictionary_encode()
            codes = terms.indices.to_numpy()
            places = np.arange(len(codes)) + np.repeat(np.arange(len(lengths)), lengths)
            places = places[np.argsort(codes, kind="stable")].astype(np.uint32)
            row = {
                "segment": chunk.column("segment")[0].as_py(),
                "doc_ids": chunk.column("doc_id").to_pylist(),
                "doc_words": lengths,
                "terms": b" ".join(terms.dictionary.to_pylist()),
                "counts": np.bincount(codes, minlength=len(terms.dictionary)).astype(np.int32).tobytes(),
                "places": np.diff(places, prepend=np.uint32(0)).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    ship_code()
    kind = _SEGMENT.format(id=docs.schema["doc_id"].dataType.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(kind))
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("segment"))
    return stored(rows.mapInArrow(run, kind), "positional-index")


def _phrases(items: list[tuple[object, list[bytes]]], window: int) -> SimpleNamespace:
    """The windows of some test items, as numbers of their terms.

    A plain namespace, as tasks can't unpickle this library's classes from a
    broadcast where it isn't installed.
    """
    numbers: dict[bytes, int] = {}
    rows, owners = [], []
    for owner, (_, words) in enumerate(items):
        codes = [numbers.setdefault(w, len(numbers)) for w in words]
        for first in range(max(1, len(codes) - window + 1) if codes else 0):
            part = codes[first : first + window]
            rows.append(part + [-1] * (window - len(part)))
            owners.append(owner)
    return SimpleNamespace(
        item_ids=[item_id for item_id, _ in items],
        terms=pa.array(numbers, pa.binary()),
        windows=np.array(rows, np.int64).reshape(-1, window),
        owners=np.array(owners, np.int64),
    )


def _find(row: dict, phrases: SimpleNamespace, slack: int) -> tuple[np.ndarray, ...]:
    """Runs of matched words in one segment: document, item, first word and length."""
    counts = np.frombuffer(row["counts"], np.int32)
    places = np.cumsum(np.frombuffer(row["places"], np.uint32), dtype=np.uint32).astype(np.int64)
    doc_words = np.asarray(row["doc_words"], np.int64)
    doc_starts = np.cumsum(doc_words + 1) - doc_words - 1
    known = pc.index_in(pa.array(row["terms"].split(b" "), pa.binary()), phrases.terms)
    known = pc.fill_null(known, -1).to_numpy(zero_copy_only=False)[: len(counts)]
    wanted = known >= 0
    # The lists of all test terms, end to end: `rank` numbers the lists, `keys` sorts by list and place.
    rank = np.full(len(phrases.terms) + 1, -1)
    rank[known[wanted]] = np.arange(wanted.sum())
    sizes = counts[wanted].astype(np.int64)
    keys = places[np.repeat(wanted, counts)] + (np.repeat(np.arange(len(sizes)), sizes) << 33)
    begins = np.cumsum(sizes) - sizes
    used = phrases.windows >= 0
    windows = np.where(used, rank[phrases.windows], -1)
    alive = np.flatnonzero((windows >= 0).sum(axis=1) == used.sum(axis=1))
    if not len(alive):
        return (np.empty(0, np.int64),) * 4
    lists = windows[alive]
    order = np.argsort(np.where(lists >= 0, sizes[lists], 1 << 40), axis=1, kind="stable")
    # Candidates: every place of each window's rarest term, moved back by the term's offset.
    rarest = np.take_along_axis(lists, order[:, :1], axis=1)[:, 0]
    repeats = sizes[rarest]
    which = np.repeat(np.arange(len(alive)), repeats)
    at = keys[np.repeat(begins[rarest], repeats) + run_positions(repeats)] & ((1 << 33) - 1)
    doc = np.searchsorted(doc_starts, at, side="right") - 1
    shifts = np.arange(-slack, slack + 1)
    start = np.add.outer(at - order[which, 0], shifts).ravel()
    which, doc = np.repeat(which, len(shifts)), np.repeat(doc, len(shifts))
    for k in range(1, order.shape[1]):
        offset = order[which, k]
        term = lists[which, offset]
        lowest = np.maximum(start + offset - slack, doc_starts[doc])
        highest = np.minimum(start + offset + slack, doc_starts[doc] + doc_words[doc] - 1)
        found = np.searchsorted(keys, lowest + (term << 33))
        hit = keys[np.minimum(found, len(keys) - 1)]
        keep = (term < 0) | ((found < len(keys)) & (hit >= lowest + (term << 33)) & (hit <= highest + (term << 33)))
        which, start, doc = which[keep], start[keep], doc[keep]
    length = used[alive][which].sum(axis=1)
    end = np.minimum(start + length, doc_starts[doc] + doc_words[doc])
    start = np.maximum(start, doc_starts[doc])
    owner = phrases.owners[alive][which]
    order = np.lexsort((start, doc, owner))
    owner, doc, start, end = owner[order], doc[order], start[order], end[order]
    new = np.ones(len(start), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(start)][: len(first)] - 1
    return doc[first], owner[first], (start - doc_starts[doc])[first], end[last] - start[first]


def _passes(items: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The test items in portions of bounded size, read one after the other."""
    portion, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words = words_of(text)
        if portion and size + len(words) > PASS_WORDS:
            yield portion
            portion, size = [], 0
        portion.append((item_id, words))
        size += len(words)
    yield portion


def find_passages(index: DataFrame, items: DataFrame, window: int = 13, slack: int = 0) -> DataFrame:
    """Where windows of ``window`` consecutive item words stand in the indexed documents.

    An item with fewer words is one window; an item without words matches
    nothing.  With ``slack`` above 0, a window also matches where each of its
    words stands within that many places of its own place (proximity).  The
    search starts from the places of each window's rarest word and intersects
    them with the other words' places, rarest first.

    Returns one row per run of matched words: ``segment`` and ``doc`` (the
    document's row in the index), ``doc_id``, ``item_id``, ``first_word`` and
    ``n_words``.  Runs of one item in a document don't overlap.
    """
    kinds = {"id": index.schema["doc_ids"].dataType.elementType.simpleString()}
    kind = _MATCH.format(item=items.schema["item_id"].dataType.simpleString(), **kinds)
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    ship_code()
    spark, path = index.sparkSession, run_folder(index.sparkSession, "passages")
    for portion in _passes(items):
        phrases = spark.sparkContext.broadcast(_phrases(portion, window))

        def run(batches: Iterable[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {name: batch.column(name)[k] for name in ("doc_words", "terms", "counts", "places")}
                    row = {name: v.values.to_numpy() if name == "doc_words" else v.as_py() for name, v in row.items()}
                    doc, owner, first, length = _find(row, phrases.value, slack)
                    ids = phrases.value.item_ids
                    yield pa.RecordBatch.from_pydict(
                        {
                            "segment": pa.repeat(batch.column("segment")[k], len(doc)),
                            "doc": pa.array(doc, pa.int32()),
                            "doc_id": batch.column("doc_ids")[k].values.take(pa.array(doc)),
                            "item_id": pa.array([ids[o] for o in owner.tolist()], item_type),
                            "first_word": pa.array(first, pa.int32()),
                            "n_words": pa.array(length, pa.int32()),
                        }
                    )

        index.mapInArrow(run, kind).write.mode("append").parquet(path)
        phrases.destroy()  # executors hold the windows of one portion at a time
    return spark.read.schema(kind).parquet(path)


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, hit_percent: float = 5.0) -> DataFrame:
    """How much of each document comes from the test items.

    Returns per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any matched window), ``item_ids`` (sorted as text, each once) and
    ``contaminated``: at least one word and ``hit_percent`` of the words are
    hit.  A document without words is clean.  Rows sharing a ``doc_id`` are
    judged apart; items sharing an ``item_id`` count as one.
    """
    index = build_index(docs)
    runs = find_passages(index, items, window)
    by_place = Window.partitionBy("segment", "doc").orderBy("first_word", "n_words")
    end = F.col("first_word") + F.col("n_words")
    reached = F.coalesce(F.max(end).over(by_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = (
        runs.withColumn("new_words", F.greatest(end - F.greatest("first_word", reached), F.lit(0)))
        .groupBy("segment", "doc")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        )
    )
    counted = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "d"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        counted.select("segment", "doc", "d.doc_ids", F.col("d.doc_words").cast("long").alias("n_words"))
        .join(stored(hits, "passage-hits"), ["segment", "doc"], "left")
        .select(
            F.col("doc_ids").alias("doc_id"),
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * F.lit(hit_percent))).alias("contaminated"),
        )
    )
