"""Score texts with a word-pair language model learned from the same corpus.

The model mixes three estimates of a word's probability after its predecessor:
how often the word followed it, how frequent the word is, and the same
probability for every word.  The mixture depends on how often the predecessor
was seen; its weights are learned on documents held back for that purpose.

The counts of a large corpus fit on no single machine.  Documents are packed
into blocks; each block asks for the corpus counts of its own distinct words
and pairs, in one message per range of hash values, and gets them back.  Blocks
ask in teams of bounded size.  A team adds up its own counts first and asks the
corpus as one, so a block sends no more messages in a larger corpus, and no task
hears from every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from burstlens.llm.common import stored, text_chunks
from burstlens.session import ship_code

#: Stands for the end of a text; no word holds a newline.  It also precedes the first word.
END = b"\n"
#: One of so many training documents is held back to learn the mixture weights.
TUNING_SHARE = 20
BLOCK_BYTES = 8 << 20
#: Tokens of the corpus for each range of hash values, which one task counts in memory.
RANGE_TOKENS = 2_000_000
#: Ranges of a team, and so the messages of a block: about 12 GB of text are a team.
TEAM_RANGES = 1024
#: Probabilities are grouped this finely, per factor of two, to learn the weights.
STEPS = 4

_MESSAGE = "team int, block long, tuning boolean, kind int, part int, hashes binary, counts binary"
_TEAM_MESSAGE = "team int, kind int, part int, slice int, hashes binary, counts binary, tuning_counts binary"
_TEAM_REPLY = "team int, kind int, part int, slice int, counts binary, tuning_counts binary, n_distinct long"
_REPLY = "block long, tuning boolean, kind int, part int, counts binary, tuning_counts binary, n_distinct long"
_NO_PROBABILITY = -1000


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all first bytes first: runs of zeros then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_blocks(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, max_bytes=BLOCK_BYTES):
        tuning = chunk.column("tuning").to_numpy(zero_copy_only=False).astype(bool)
        for part in (True, False):
            rows = chunk.filter(pa.array(tuning == part))
            if not rows.num_rows:
                continue
            tokens, lengths = [], []
            for text in rows.column("text"):
                words = (text.as_py() or "").encode().lower().split()
                lengths.append(len(words) + 1)
                tokens += words
                tokens.append(END)
            coded = pa.array(tokens, pa.binary()).dictionary_encode()
            codes = coded.indices.to_numpy()
            by_count = np.argsort(-np.bincount(codes), kind="stable")
            number = np.empty(len(by_count), np.uint32)
            number[by_count] = np.arange(len(by_count))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64)
            row = {
                "block": rows.column("block")[0].as_py(),
                "tuning": part,
                "doc_ids": rows.column("doc_id").to_pylist(),
                "trained": rows.column("trained").to_pylist(),
                "n_tokens": lengths,
                "codes": _pack(number[codes]),
                "words": hashes[by_count].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema)


class _Block:
    """A block's tokens and its distinct words and pairs, both in order of their hashes."""

    def __init__(self, codes: bytes, words: bytes, n_tokens: np.ndarray, trained: np.ndarray):
        hashes = np.frombuffer(words, np.uint64)
        token = hashes[_unpack(codes, np.uint32)]
        before = np.r_[token[-1:], token[:-1]]  # the last token is an end, like every text's last
        pair = (before * np.uint64(0x9E3779B97F4A7C15) + token) * np.uint64(0xC2B2AE3D27D4EB4F)
        pair ^= pair >> np.uint64(29)
        self.n_tokens = n_tokens
        self.words, self.word = np.unique(token, return_inverse=True)
        self.pairs, self.pair = np.unique(pair, return_inverse=True)
        self.before = np.r_[self.word[-1:], self.word[:-1]]
        self.trained = np.repeat(trained, n_tokens)

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, k: int = 0) -> _Block:
        n_tokens, trained = (np.array(rows.column(c)[k].as_py()) for c in ("n_tokens", "trained"))
        return cls(rows.column("codes")[k].as_py(), rows.column("words")[k].as_py(), n_tokens, trained)


def _ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """The range of hashes that each key lies in; splitting every range into n gives parts * n ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _ask(batches: Iterable[pa.RecordBatch], parts: int, teams: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words (kind 1) and pairs (kind 2) with their training counts, by range of hashes."""
    for batch in batches:
        for k in range(batch.num_rows):
            block, name = _Block.of(batch, k), batch.column("block")[k]
            team = xxhash.xxh32_intdigest(str(name.as_py())) % teams
            for kind, keys, owner in ((1, block.words, block.word), (2, block.pairs, block.pair)):
                counts = np.bincount(owner[block.trained], minlength=len(keys)).astype(np.uint64)
                cuts = np.searchsorted(_ranges(keys, parts), np.arange(parts + 1))
                used = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_pydict(
                    {
                        "team": pa.repeat(pa.scalar(team, pa.int32()), len(used)),
                        "block": pa.repeat(name, len(used)),
                        "tuning": pa.repeat(batch.column("tuning")[k], len(used)),
                        "kind": pa.repeat(pa.scalar(kind, pa.int32()), len(used)),
                        "part": pa.array(used, pa.int32()),
                        "hashes": pa.array([_pack_sorted(keys[cuts[p] : cuts[p + 1]]) for p in used], pa.binary()),
                        "counts": pa.array([_pack(counts[cuts[p] : cuts[p + 1]]) for p in used], pa.binary()),
                    }
                )


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


class _Sums:
    """The counts of one range of hashes, added up over all who ask for it."""

    def __init__(self, asked: pa.Table):
        keys = [np.cumsum(_unpack(h.as_py(), np.uint64), dtype=np.uint64) for h in asked.column("hashes")]
        counts = [_unpack(c.as_py(), np.uint64) for c in asked.column("counts")]
        if "tuning" in asked.column_names:
            held = [c * np.uint64(t) for c, t in zip(counts, asked.column("tuning").to_pylist(), strict=True)]
        else:
            held = [_unpack(c.as_py(), np.uint64) for c in asked.column("tuning_counts")]
        self.keys, owner = np.unique(np.concatenate(keys), return_inverse=True)
        self.total, self.held = (
            np.bincount(owner, np.concatenate(c), len(self.keys)).astype(np.uint64) for c in (counts, held)
        )
        self.owners = np.split(owner, np.cumsum([len(k) for k in keys])[:-1])

    def n_distinct(self) -> int:
        return int((self.total > 0).sum())


def _reply(asked: pa.Table, names: list[str], sums: _Sums, n_distinct: int) -> pa.Table:
    """Everyone's keys with their sums; the first to ask is told how many of all keys occur in training."""
    wants = asked.column("tuning").to_pylist() if "tuning" in names else [True] * len(sums.owners)
    held = [_pack(sums.held[o]) if t else b"" for o, t in zip(sums.owners, wants, strict=True)]
    return pa.table(
        {
            **{name: asked.column(name) for name in names},
            "counts": pa.array([_pack(sums.total[o]) for o in sums.owners], pa.binary()),
            "tuning_counts": pa.array(held, pa.binary()),
            "n_distinct": pa.array([n_distinct] + [0] * (len(sums.owners) - 1), pa.int64()),
        }
    )


def _answer(asked: pa.Table) -> pa.Table:
    """Give every block the counts of its keys where one team is the whole corpus."""
    sums = _Sums(asked)
    return _reply(asked, ["block", "tuning", "kind", "part"], sums, sums.n_distinct())


def _answer_teams(asked: pa.Table) -> pa.Table:
    sums = _Sums(asked)
    return _reply(asked, ["team", "kind", "part", "slice"], sums, sums.n_distinct())


def _answer_members(asked: pa.Table, told: pa.Table) -> pa.Table:
    """Hand the corpus counts that a team was told on to its blocks."""
    sums, told = _Sums(asked), told.sort_by("slice")
    sums.total, sums.held = (
        np.concatenate([_unpack(c.as_py(), np.uint64) for c in told.column(name)]) for name in ("counts", "tuning_counts")
    )
    return _reply(asked, ["block", "tuning", "kind", "part"], sums, sum(told.column("n_distinct").to_pylist()))


def _corpus_counts(blocks: DataFrame, n_tokens: int) -> DataFrame:
    """For every block, the corpus counts of its words and pairs, by range of hashes."""
    teams = 1 + n_tokens // (TEAM_RANGES * RANGE_TOKENS)
    parts = 1 + n_tokens // teams // RANGE_TOKENS
    asked = blocks.mapInArrow(lambda batches: _ask(batches, parts, teams), _MESSAGE)
    if teams == 1:
        return asked.groupBy("kind", "part").applyInArrow(_answer, _REPLY)

    def ask_as_team(members: pa.Table) -> pa.Table:
        """A team's sums, cut into as many slices as there are teams, so that the next task gets no more than this one."""
        sums = _Sums(members)
        cuts = np.flatnonzero(np.diff(_ranges(sums.keys, parts * teams), prepend=np.uint64(1 << 63)))
        pieces = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(sums.keys)], strict=True)]
        same = {name: pa.repeat(members.column(name)[0], len(pieces)) for name in ("team", "kind", "part")}
        return pa.table(
            {
                **same,
                "slice": pa.array(_ranges(sums.keys[cuts], parts * teams).astype(np.int32)),
                "hashes": pa.array([_pack_sorted(sums.keys[p]) for p in pieces], pa.binary()),
                "counts": pa.array([_pack(sums.total[p]) for p in pieces], pa.binary()),
                "tuning_counts": pa.array([_pack(sums.held[p]) for p in pieces], pa.binary()),
            }
        )

    team = ["team", "kind", "part"]
    told = asked.groupBy(*team).applyInArrow(ask_as_team, _TEAM_MESSAGE)
    told = stored(told.groupBy("kind", "slice").applyInArrow(_answer_teams, _TEAM_REPLY), "team-counts")
    return asked.groupBy(*team).cogroup(told.groupBy(*team)).applyInArrow(_answer_members, _REPLY)


def _counts(replies: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """A block's word counts and pair counts, put together from all ranges."""
    replies = replies.sort_by([("kind", "ascending"), ("part", "ascending")])
    kinds = replies.column("kind").to_numpy()
    found = [_unpack(c.as_py(), np.uint64) for c in replies.column(column)]
    return tuple(
        np.concatenate([c for c, k in zip(found, kinds, strict=True) if k == kind]).astype(np.int64)
        for kind in (1, 2)
    )


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    """0 for unseen predecessors, then one class per doubling."""
    return np.frexp(counts.astype(float))[1]


def _estimates(block: _Block, words: np.ndarray, pairs: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Per token: the predecessor's frequency class, the pair's and the word's share."""
    before = words[block.before]
    return _frequency_class(before), pairs[block.pair] / np.maximum(before, 1), words[block.word] / max(n, 1)


def learn_weights(cells: np.ndarray, uniform: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights per frequency class by expectation-maximisation.

    ``cells`` has rows of class, pair probability, word probability and how
    many held-back tokens had them.  Classes without tokens get equal weights.
    """
    weights = np.full((66, 3), 1 / 3)
    for group in np.unique(cells[:, 0]).astype(int):
        rows = cells[cells[:, 0] == group]
        estimates = np.column_stack([rows[:, 1], rows[:, 2], np.full(len(rows), uniform)])
        for _ in range(rounds):
            parts = estimates * weights[group]
            parts *= (rows[:, 3] / parts.sum(axis=1))[:, None]
            weights[group] = parts.sum(axis=0) / parts.sum()
        weights[group] = 0.9999 * weights[group] + 0.0001 / 3  # no estimate is ruled out
    return weights


def score(docs: DataFrame, trained: Column) -> DataFrame:
    """The log10 probability of every text under a model of the ``trained`` ones.

    A-Z are lower-cased; tokens are the words between ASCII white space and
    one end per text.  Returns ``doc_id``, ``trained``, ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (word frequencies with one added to each count) and
    ``score`` (the model).  Null texts are empty ones; with nothing to learn
    from, all words are equally likely.  Repeated rows are scored one by one.
    """
    ship_code()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    packed = (
        f"block long, tuning boolean, doc_ids array<{id_type}>, trained array<boolean>, n_tokens array<int>, "
        "codes binary, words binary"
    )
    schema = to_arrow_schema(StructType.fromDDL(packed))
    is_trained = F.coalesce(trained, F.lit(False))
    is_tuning = is_trained & (F.pmod(F.xxhash64("doc_id"), F.lit(TUNING_SHARE)) == 0)
    rows = docs.select(
        F.monotonically_increasing_id().alias("block"),
        "doc_id",
        "text",
        is_trained.alias("trained"),
        is_tuning.alias("tuning"),
    )
    blocks = stored(rows.mapInArrow(lambda batches: _pack_blocks(batches, schema), packed), "token-blocks")

    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    learned = F.aggregate(
        F.zip_with("n_tokens", "trained", lambda n, t: F.when(t, n).otherwise(0)), F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    n_all, n, n_tuning = blocks.agg(
        F.coalesce(F.sum(tokens), F.lit(0)),
        F.coalesce(F.sum(learned), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col("tuning"), learned)), F.lit(0)),
    ).first()
    replies = stored(_corpus_counts(blocks, n_all), "token-counts")
    n_distinct = replies.where("kind = 1").agg(F.coalesce(F.sum("n_distinct"), F.lit(0))).first()[0]
    uniform = 1 / (n_distinct + 1)

    def held_back(block: pa.Table, found: pa.Table) -> pa.Table:
        block = _Block.of(block)
        words, pairs = (
            a - b for a, b in zip(_counts(found, "counts"), _counts(found, "tuning_counts"), strict=True)
        )
        group, pair, word = _estimates(block, words, pairs, n - n_tuning)
        with np.errstate(divide="ignore"):
            steps = [np.maximum(np.round(np.log2(p) * STEPS), _NO_PROBABILITY).astype(int) for p in (pair, word)]
        cells, count = np.unique(np.column_stack([group, *steps]), axis=0, return_counts=True)
        return pa.table({"frequency": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": count})

    cells = (
        blocks.where("tuning")
        .groupBy("block")
        .cogroup(replies.where("tuning").groupBy("block"))
        .applyInArrow(held_back, "frequency long, pair long, word long, n long")
        .groupBy("frequency", "pair", "word")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # a few steps per factor of two, whatever the corpus holds
        .to_numpy(float)
        .reshape(-1, 4)
    )
    cells[:, 1:3] = np.where(cells[:, 1:3] > _NO_PROBABILITY, 2 ** (cells[:, 1:3] / STEPS), 0)
    weights = learn_weights(cells, uniform)

    def final(block: pa.Table, found: pa.Table) -> pa.Table:
        doc_ids, trained = block.column("doc_ids").chunk(0).flatten(), block.column("trained").chunk(0).flatten()
        block = _Block.of(block)
        words, pairs = _counts(found, "counts")
        group, pair, word = _estimates(block, words, pairs, n)
        weight = weights[group]
        mixed = weight[:, 0] * pair + weight[:, 1] * word + weight[:, 2] * uniform
        count = words[block.word]
        starts = np.cumsum(block.n_tokens) - block.n_tokens
        return pa.table(
            {
                "doc_id": doc_ids,
                "trained": trained,
                "n_tokens": block.n_tokens.astype(np.int64),
                "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(starts), n, np.int64),
                "base_score": np.add.reduceat(np.log10((count + 1) / (n + n_distinct + 1)), starts),
                "score": np.add.reduceat(np.log10(mixed), starts),
            }
        )

    result = (
        f"doc_id {id_type}, trained boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(final, result)
