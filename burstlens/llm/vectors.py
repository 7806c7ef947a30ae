"""Near-duplicate vectors found with navigable small-world graphs.

A graph holds the vectors of one shard in layers: every layer has a
sixteenth of the vectors of the one below, and links each vector to near and
varied others.  A search walks from the top layer to the bottom one and keeps
a beam of the best vectors it has seen.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.llm.common import run_positions, stored
from burstlens.llm.graphs import connected_components
from burstlens.session import ship_code

#: Vectors in one graph, which a task builds and searches in memory.
SHARD_VECTORS = 50_000
#: Vectors compared with one shard or tile by a single task.
TASK_QUERIES = 100_000
#: Vectors per tile when the members of a group are compared with each other.
TILE_VECTORS = 4096
LINKS = 16
LAYER_FACTOR = 16
BEAM = 32
#: Vectors with more links than this are compared with the whole shard, which then costs less than a wider beam.
WIDEST_BEAM = 128
#: How far a cosine of single-precision copies may lie from that of the vectors themselves, with a margin.
DOUBT = 1e-6
AUDITED = 200
AUDIT_RECALL = 0.99
_BATCH = 512


class SmallWorld:
    """A layered graph over unit vectors; the first vectors form the upper layers."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        sizes = [len(vectors)]
        while sizes[-1] > LAYER_FACTOR:
            sizes.append(sizes[-1] // LAYER_FACTOR)
        graph = cls(vectors, [])
        for size in reversed(sizes):
            graph.layers.insert(0, np.full((size, 2 * LINKS), -1, np.int32))
            done = 0
            while done < size:
                end = min(size, done + min(_BATCH, max(LINKS, done)))
                graph._insert(done, end)
                done = end
        return graph

    def _insert(self, begin: int, end: int) -> None:
        """Link vectors ``begin`` to ``end`` to those before them, to each other, and back."""
        new = self.vectors[begin:end]
        others = np.broadcast_to(np.arange(begin, end), (len(new), len(new)))
        near = new @ new.T
        np.fill_diagonal(near, -np.inf)
        if begin:
            found, likeness = self._walk(new, self._entries(new, begin), 0, 2 * LINKS)
            others, near = np.concatenate([others, found], axis=1), np.concatenate([near, likeness], axis=1)
        order = np.argsort(-near, axis=1)[:, : 3 * LINKS]
        links = self._varied(np.take_along_axis(others, order, 1), np.take_along_axis(near, order, 1), LINKS)
        layer = self.layers[0]
        layer[begin:end, : links.shape[1]] = links
        source, slot = np.nonzero(links >= 0)
        target, source = links[source, slot], source + begin
        likeness = np.einsum("ij,ij->i", self.vectors[target], self.vectors[source])
        order = np.lexsort((-likeness, target))
        target, source = target[order], source[order]
        touched, counts = np.unique(target, return_counts=True)
        place = run_positions(counts)
        kept = place < 2 * LINKS
        back = np.full((len(touched), 2 * LINKS), -1, np.int64)
        back[np.repeat(np.arange(len(touched)), counts)[kept], place[kept]] = source[kept]
        both = np.concatenate([layer[touched], back], axis=1)
        near = np.einsum("tcd,td->tc", self.vectors[both], self.vectors[touched])
        near[both < 0] = -np.inf
        twice = np.sort(np.where(both < 0, -1 - np.arange(both.shape[1]), both), axis=1)
        if (twice[:, 1:] == twice[:, :-1]).any():
            first = (both[:, :, None] == both[:, None, :]).argmax(axis=2) == np.arange(both.shape[1])
            near[~first] = -np.inf
        order = np.argsort(-near, axis=1)
        layer[touched] = self._varied(np.take_along_axis(both, order, 1), np.take_along_axis(near, order, 1), 2 * LINKS)

    def _varied(self, others: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of each row's candidates, nearest first: those closer to the
        vector than to any chosen before them, then the nearest of the rest."""
        there = self.vectors[others]
        among = there @ there.transpose(0, 2, 1)
        chosen = np.zeros(others.shape, bool)
        for k in range(others.shape[1]):
            hidden = (chosen[:, :k] & (among[:, :k, k] >= near[:, k, None])).any(axis=1)
            chosen[:, k] = ~hidden & np.isfinite(near[:, k]) & (chosen[:, :k].sum(axis=1) < most)
        order = np.argsort(np.where(chosen, 0, np.where(np.isfinite(near), 1, 2)), axis=1, kind="stable")[:, :most]
        return np.where(
            np.isfinite(np.take_along_axis(near, order, 1)), np.take_along_axis(others, order, 1), -1
        )

    def _entries(self, queries: np.ndarray, visible: int | None = None) -> np.ndarray:
        """Where each query enters the bottom layer, found by walking down the layers above."""
        at = np.zeros((len(queries), 1), np.int64)
        for layer in range(len(self.layers) - 1, 0, -1):
            at = self._walk(queries, at, layer, 4)[0][:, :1]
        return at if visible is None else np.where(at < visible, at, 0)

    def _walk(self, queries: np.ndarray, entries: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The beam after a best-first walk: vectors and their cosines, best first, -1 where free."""
        links, rows = self.layers[layer], np.arange(len(queries))
        seen = np.zeros((len(queries), len(links)), bool)
        ids = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        fresh = np.zeros((len(queries), beam), bool)
        ids[:, :1], fresh[:, 0] = entries, True
        near[:, 0] = np.einsum("qd,qd->q", self.vectors[entries[:, 0]], queries)
        seen[rows, entries[:, 0]] = True
        active = rows
        while len(active):
            step = np.where(fresh[active], near[active], -np.inf).argmax(axis=1)
            fresh[active, step] = False
            others = links[ids[active, step]]
            new = (others >= 0) & ~seen[active[:, None], others]
            row, slot = np.nonzero(new)
            seen[active[row], others[row, slot]] = True
            likeness = np.einsum("qkd,qd->qk", self.vectors[others], queries[active])
            likeness[~new] = -np.inf
            all_near = np.concatenate([near[active], likeness], axis=1)
            order = np.argsort(-all_near, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, order, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], others], axis=1), order, 1)
            fresh[active] = np.take_along_axis(np.concatenate([fresh[active], new], axis=1), order, 1)
            active = active[fresh[active].any(axis=1)]
        ids[~np.isfinite(near)] = -1
        return ids, near

    def search(self, queries: np.ndarray, threshold: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and vector whose cosine reaches ``threshold``.  A query whose
        whole beam does so is searched again with a beam twice as wide, in the end
        with all vectors of the graph."""
        found, waiting = [], np.arange(len(queries))
        while len(waiting):
            if beam > WIDEST_BEAM:
                for part in np.split(waiting, range(_BATCH, len(waiting), _BATCH)):
                    row, other = np.nonzero(queries[part] @ self.vectors.T >= threshold)
                    found.append(np.column_stack([part[row], other]))
                break
            wider = []
            size = max(1, min(_BATCH, (1 << 26) // max(len(self.vectors), 64 * beam)))
            for part in np.split(waiting, range(size, len(waiting), size)):
                ids, near = self._walk(queries[part], self._entries(queries[part]), 0, beam)
                linked = near >= threshold
                full = linked.all(axis=1)
                row, slot = np.nonzero(linked & ~full[:, None])
                found.append(np.column_stack([part[row], ids[row, slot]]))
                wider.append(part[full])
            waiting, beam = np.concatenate(wider), 2 * beam
        pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
        return pairs[:, 0], pairs[:, 1]

    def passing_beam(self, threshold: float) -> int:
        """The first beam width whose search finds the links of audited vectors that a full comparison finds."""
        audited = self.vectors[:: max(1, len(self.vectors) // AUDITED)]
        expected = (audited @ self.vectors.T >= threshold).sum()
        beam = BEAM
        while beam <= WIDEST_BEAM and len(self.search(audited, threshold, beam)[0]) < AUDIT_RECALL * expected:
            beam *= 2
        return beam


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of the column scaled to length 1, in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _tree(pairs: np.ndarray) -> np.ndarray:
    """As few of the pairs' links as connect the same ids."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in pairs.tolist():
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return np.array([(x, find(x)) for x in root if find(x) != x], np.int64).reshape(-1, 2)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """Consecutive rows with the same task and part."""
    for batch in batches:
        if batch.num_rows:
            codes = batch.column("task").dictionary_encode().indices.to_numpy() * 2 + batch.column("part").to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1)).tolist()
            for first, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                yield batch.column("task")[first].as_py(), batch.column("part")[first].as_py(), batch.slice(first, end - first)


def _meet(kept: DataFrame, queries: DataFrame) -> DataFrame:
    """Rows by ``task``: first what the task keeps in memory, then the vectors that stream past."""
    rows = kept.withColumn("part", F.lit(0)).unionByName(queries.withColumn("part", F.lit(1)), allowMissingColumns=True)
    return rows.repartition("task").sortWithinPartitions("task", "part")


def _spread(counted: Column, size: int) -> Column:
    return F.ceil(counted / size).cast("int")


def _every(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _task(*parts: str) -> Column:
    return F.concat_ws("/", *parts)


def _verified(pairs: DataFrame, distinct: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose vectors, compared as they were given, reach the threshold."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lengths = pc.list_value_length(batch.column("first")).to_numpy()
                near = np.zeros(batch.num_rows, bool)
                for length in np.unique(lengths).tolist():
                    rows = np.flatnonzero(lengths == length)
                    first, second = (_unit(batch.column(name).take(pa.array(rows))) for name in ("first", "second"))
                    near[rows] = np.einsum("ij,ij->i", first, second) >= threshold
                yield batch.select(["node", "other"]).filter(pa.array(near))

    ends = [distinct.select(F.col("id").alias(end), F.col("embedding").alias(name)) for end, name in (("node", "first"), ("other", "second"))]
    return pairs.join(ends[0], "node").join(ends[1], "other").mapInArrow(compare, "node long, other long")


def _links(distinct: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all vectors found to be near; each vector queries every shard of its set.

    Graphs hold single-precision copies.  Pairs so near the threshold that the
    copies can't decide are looked up and compared in double precision.
    """

    def build(rows: pa.Table) -> pa.Table:
        order = np.random.default_rng(0).permutation(rows.num_rows)
        graph = SmallWorld.build(_unit(rows.column("embedding"))[order].astype(np.float32))
        ids = rows.column("id").to_numpy()[order]
        packed = pickle.dumps((ids, graph.vectors, graph.layers, graph.passing_beam(threshold - 1e-5)))
        return rows.slice(0, 1).select(["set", "shard", "n"]).append_column("graph", pa.array([packed], pa.binary()))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part, rows in _runs(batches):
            if part == 0:
                ids, vectors, layers, beam = pickle.loads(rows.column("graph")[0].as_py())
                graph = SmallWorld(vectors, layers)
                continue
            queries, own = _unit(rows.column("embedding")), rows.column("id").to_numpy()
            query, other = graph.search(queries.astype(np.float32), threshold - 1e-5, beam)
            scale = np.linalg.norm(vectors[other].astype(np.float64), axis=1)
            cosine = np.einsum("ij,ij->i", queries[query], vectors[other].astype(np.float64)) / scale
            pairs = np.column_stack([own[query], ids[other]])
            links = _tree(pairs[cosine >= threshold + DOUBT])
            doubtful = np.sort(pairs[np.abs(cosine - threshold) < DOUBT], axis=1)
            both = np.concatenate([links, doubtful])
            sure = np.arange(len(both)) < len(links)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (both[:, 0], both[:, 1], sure))], ["node", "other", "sure"])

    sizes = distinct.groupBy("set").agg(F.count("*").alias("n"))
    sharded = distinct.join(sizes, "set").withColumn(
        "shard", F.pmod(F.xxhash64("id"), _spread(F.col("n"), SHARD_VECTORS)).cast("int")
    )
    graphs = sharded.groupBy("set", "shard").applyInArrow(build, "set string, shard int, n long, graph binary")
    graphs = stored(graphs, "vector-graphs")
    turns = _spread(F.col("n"), TASK_QUERIES)
    kept = graphs.withColumn("turn", _every(turns))
    queries = (
        sharded.withColumn("turn", F.pmod(F.xxhash64("id", F.lit(1)), turns).cast("int"))
        .withColumn("shard", _every(_spread(F.col("n"), SHARD_VECTORS)))
        .select(_task("set", "shard", "turn").alias("task"), "id", "embedding")
    )
    rows = _meet(kept.select(_task("set", "shard", "turn").alias("task"), "graph"), queries)
    found = stored(rows.mapInArrow(search, "node long, other long, sure boolean"), "vector-links")
    doubtful = found.where("not sure").select("node", "other").distinct()
    return found.where("sure").select("node", "other").unionByName(_verified(doubtful, distinct, threshold))


def _counts(grouped: DataFrame, threshold: float) -> DataFrame:
    """How many vectors of its own group each one is near to, copies counted, itself included.

    Groups are cut into tiles; each member is compared with every tile.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tile, copies = None, [], []
        for name, part, rows in _runs(batches):
            if name != task:
                task, tile, copies = name, [], []
            if part == 0:
                tile.append(_unit(rows.column("embedding")))
                copies.append(rows.column("copies").to_numpy())
                continue
            tile, copies = [np.concatenate(tile)], [np.concatenate(copies)]
            queries = _unit(rows.column("embedding"))
            near = [(q @ tile[0].T >= threshold) @ copies[0] for q in np.split(queries, range(512, len(queries), 512))]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(np.concatenate(near))], ["id", "near"])

    sizes = grouped.groupBy("component").agg(F.count("*").alias("members"))
    sized = grouped.join(sizes, "component")
    tiles, turns = _spread(F.col("members"), TILE_VECTORS), _spread(F.col("members"), TASK_QUERIES)
    kept = sized.withColumn("tile", F.pmod(F.xxhash64("id"), tiles)).withColumn("turn", _every(turns))
    queries = sized.withColumn("turn", F.pmod(F.xxhash64("id", F.lit(1)), turns)).withColumn("tile", _every(tiles))
    rows = (
        side.select(_task("component", "tile", "turn").alias("task"), "id", "embedding", "copies")
        for side in (kept, queries)
    )
    return _meet(*rows).mapInArrow(compare, "id long, near long").groupBy("id").agg(F.sum("near").alias("near"))


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every vector.

    Vectors with the same non-null ``label`` and the same length are linked
    when the cosine of their ``embedding`` reaches ``threshold``; ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable.  Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing.  Equal vectors are searched once;
    repeated rows, and different vectors under one ``vec_id``, count as vectors
    of their own.
    """
    ship_code()
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "set", F.when(usable, F.concat_ws("/", F.size("embedding"), "label"))
    )
    distinct = stored(
        rows.where("set is not null")
        .groupBy("set", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    linked = connected_components(_links(distinct, threshold))
    roots = linked.select(F.col("component").alias("node"), "component").distinct()
    members = stored(
        distinct.join(linked.unionByName(roots).withColumnRenamed("node", "id"), "id"), "linked-vectors"
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.select("id", "component").join(smallest, "component")
    found = distinct.join(named, "id", "left").join(_counts(members, threshold), "id", "left")
    found = found.select(
        "set",
        "embedding",
        F.coalesce("component_id", "first_id").alias("component_id"),
        (F.coalesce("near", "copies") - 1).alias("n_links"),
    )
    return rows.join(found, ["set", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
