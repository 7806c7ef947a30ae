"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.llm.common import stored, text_chunks
from burstlens.llm.graphs import connected_components
from burstlens.session import ship_code

HASH_SEED = 42
#: Members of a posting list that one task compares with each other.
LONG_LIST = 4096
FINGERPRINT_BYTES = 8
#: Byte positions in groups of four.  Any three positions miss one of the
#: groups, so fingerprints that differ in at most three bytes agree on all
#: four bytes of some group.
POSITION_GROUPS = [g for g in combinations(range(8), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0]


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text: a bit is 1 if it is 1 in over half the
    hashes of the text's shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every document.

    A-Z are lower-cased, words end at ASCII white space, shingles repeat as
    often as they occur.  A text with fewer words is one shingle; null, empty
    and blank texts have the fingerprint 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = [simhash(text.as_py(), shingle_words) for text in chunk.column("text")]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), signed], ["doc_id", "fingerprint"])

    ship_code()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _group_links(members: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that join all members of one posting list that belong together.

    Each member is compared once with those not yet reached: pairs sharing
    fewer positional bytes than `distance` changed bits must leave are
    dropped, the rest verified bit by bit.
    """
    links, waiting = [], members
    while len(waiting):
        start, waiting = waiting[0], waiting[1:]
        queue = [start]
        while queue and len(waiting):
            changed = waiting ^ queue.pop()
            shared = (changed.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) == 0).sum(axis=1)
            near = shared >= FINGERPRINT_BYTES - distance
            near[near] = np.bitwise_count(changed[near]) <= distance
            if near.any():
                reached, waiting = waiting[near], waiting[~near]
                links.append(np.column_stack([reached, np.full(len(reached), start)]))
                queue.extend(reached)
    return links


def _posting_links(batches: Iterable[pa.RecordBatch], distance: int, longest: int | None) -> Iterator[pa.RecordBatch]:
    """Links within each posting list; rows arrive sorted by list.

    Members of lists longer than ``longest`` are handed on instead, with their
    list's positions and no ``other``.
    """
    lists, prints, handed_on = np.empty((0, 2), np.int64), np.empty(0, np.uint64), None

    def rows(node: np.ndarray, other: np.ndarray | None, positions: np.ndarray | None) -> pa.RecordBatch:
        columns = [pa.nulls(len(node), pa.int64()) if c is None else pa.array(c) for c in (node, other, positions)]
        return pa.RecordBatch.from_arrays(columns, ["node", "other", "positions"])

    for batch in chain(batches, [None]):
        if batch is not None:
            new = np.column_stack([batch.column(k).to_numpy() for k in (0, 1)])
            lists = np.concatenate([lists, new])
            prints = np.concatenate([prints, batch.column(2).to_numpy().view(np.uint64)])
        if not len(prints):
            continue
        starts = np.flatnonzero(np.r_[True, (lists[1:] != lists[:-1]).any(axis=1)])
        done = len(prints) if batch is None else starts[-1]  # the last list may go on in the next batch
        lengths = np.diff(np.r_[starts, len(prints)])
        several = lengths > 1
        several[0] |= handed_on == tuple(lists[0])
        links = []
        for first, length in zip(starts[several].tolist(), lengths[several].tolist(), strict=True):
            if longest is not None and (length > longest or handed_on == tuple(lists[first])):
                end, handed_on = first + length, tuple(lists[first])
                yield rows(prints[first:end].view(np.int64), None, lists[first:end, 0])
                done = max(done, end)
            elif first < done:
                links += _group_links(prints[first : first + length], distance)
        lists, prints = lists[done:], prints[done:]
        if links:
            pairs = np.concatenate(links).view(np.int64)
            yield rows(pairs[:, 0], pairs[:, 1], None)


def _mask(positions: Iterable[int]) -> Column:
    """The bits of these byte positions, as a signed long."""
    bits = sum(255 << 8 * k for k in positions)
    return F.lit(bits - (1 << 64) if bits >= 1 << 63 else bits)


def _postings(number: int, positions: Iterable[int]) -> Column:
    """A fingerprint's place in the lists of one group of positions."""
    return F.struct(F.lit(number).cast("long").alias("positions"), F.col("fingerprint").bitwiseAND(_mask(positions)).alias("bytes"))


def _compared(index: DataFrame, distance: int, longest: int | None = None) -> DataFrame:
    ship_code()
    return (
        index.select("p.positions", "p.bytes", "fingerprint")
        .repartition("positions", "bytes")
        .sortWithinPartitions("positions", "bytes", "fingerprint")
        .mapInArrow(lambda batches: _posting_links(batches, distance, longest), "node long, other long, positions long")
    )


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links that connect all distinct fingerprints at most ``max_distance`` bits apart.

    The index lists fingerprints by the bytes at their positions.  A list for a
    single byte would hold a 256th of the corpus, so positions are taken four
    at a time in groups chosen to lose no pair.  Near fingerprints of a list
    differ in at most three of the other four bytes, so they share a fifth: lists
    of more than ``LONG_LIST`` members are dealt out again by each fifth byte.  A
    list with many members gives a connecting subset of its links, not all pairs.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must lie between 0 and 3")
    index = prints.select("fingerprint", F.explode(F.array(*map(_postings, count(), POSITION_GROUPS))).alias("p"))
    found = stored(_compared(index, max_distance, LONG_LIST), "posting-links")
    fifth = [[(*group, k) for k in range(FINGERPRINT_BYTES) if k not in group] for group in POSITION_GROUPS]
    dealt = F.array(*(F.array(*(_postings(4 * g + k, five) for k, five in enumerate(fives))) for g, fives in enumerate(fifth)))
    long_lists = found.where("other is null").select(F.col("node").alias("fingerprint"), "positions")
    again = long_lists.select("fingerprint", F.explode(F.get(dealt, F.col("positions").cast("int"))).alias("p"))
    return found.where("other is not null").unionByName(_compared(again, max_distance)).select("node", "other")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document's own included.  Exact copies share a fingerprint, so only
    distinct fingerprints are compared.  Repeated rows stay repeated; a null
    ``doc_id`` never names a component unless all its members are null.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(distinct, "distinct-fingerprints")
    groups = connected_components(near_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    names = stored(named.join(smallest, "group").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
