"""Conversations whose turns are lost, repeated, cut off or under the wrong
role, repaired at the least cost.

The repair reads the roles of a conversation with an LR parser for the grammar

    Talk     -> system Exchange | Exchange | Talk Exchange
    Exchange -> user assistant

and follows all edits at once: keep a turn, give it another role, delete it, or
insert an empty one.  Parses that share a stack top share its future, so of each
top only the cheapest parse goes on, ties going to the edits that sort first.

A conversation may be longer than any task should hold.  Turns are therefore
parsed in blocks, each from every top it could start with; a conversation then
only joins the costs of its blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.llm.common import stored
from burstlens.session import ship_code

#: Turns in a block, as a power of two.
BLOCK_BITS = 11
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
SPACE = " \t\n\x0b\x0c\r"
ROLE_NAMES = {"u": "user", "a": "assistant"}

# Parser states: 0 nothing read, 1 after the system turn, 2 after a user turn,
# 3 after a whole talk.  The others end a rule and are reduced at once.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 4}
REDUCE = {4: ("Exchange", 2), 5: ("Talk", 1), 6: ("Talk", 2), 7: ("Talk", 2)}
GOTO = {(0, "Exchange"): 5, (1, "Exchange"): 6, (3, "Exchange"): 7, (0, "Talk"): 3}
#: A stack is its top state and the stack below; these are the ones a block can start with.
STACKS = {0: (0, None), 1: (1, (0, None)), 2: (2, (0, None)), 3: (3, (0, None))}

#: Initials of neighbouring roles that follow the grammar.
LEGAL_PAIRS = ("su", "ua", "au")


def _shifted(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role`` and all reductions; None where the grammar has no such turn."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        made, length = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], made], stack)
    return stack


def _offer(tops: dict, cost: int, edits: str, roles: str, stack: tuple | None) -> bool:
    """Keep a parse if no other with the same stack top is cheaper, or as cheap with edits that sort first."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, edits)):
        return False
    tops[stack[0]] = (cost, edits, roles, stack)
    return True


def _insert(tops: dict) -> dict:
    """Add the parses that insert turns at this place."""
    waiting = list(tops.values())
    while waiting:
        cost, edits, roles, stack = waiting.pop()
        for role in ROLE_NAMES:
            after = _shifted(stack, role)
            if _offer(tops, cost + INSERT, edits + "I", roles + role, after):
                waiting.append(tops[after[0]])
    return tops


def block_repairs(turns: str, faults: str, top: int) -> dict[int, tuple[int, str, str]]:
    """The cheapest repair of a block for each stack top it can end with: cost, edits and new roles.

    ``turns`` has the initial of each turn's role, ``faults`` a letter for each:
    b blank, d duplicate, t cut off.  ``top`` is the stack top to start with.
    Turns are inserted only before another one; ``closing`` adds those at the end.
    """
    tops = {top: (0, "", "", STACKS[top])}
    for role, fault in zip(turns, faults, strict=True):
        after: dict = {}
        for cost, edits, roles, stack in _insert(tops).values():
            _offer(after, cost + DELETE, edits + "D", roles + "-", stack)
            if fault not in "bd":
                kept = cost + (CUT_OFF if fault == "t" else 0)
                _offer(after, kept, edits + "K", roles + role, _shifted(stack, role))
                for other in ROLE_NAMES:
                    _offer(after, kept + REROLE, edits + "R", roles + other, _shifted(stack, other))
        tops = after
    return {end: found[:3] for end, found in tops.items()}


def closing(top: int) -> tuple[int, str, str]:
    """Cost, edits and roles of the turns to insert for a conversation to end at this stack top."""
    return min(found[:3] for end, found in _insert({top: (0, "", "", STACKS[top])}).items() if end in (0, 3))


def block_ways(turns: str, faults: str) -> list[int]:
    """Each way through a block as four numbers, end to end: the stack tops it
    starts and ends with, its cost, and its rank among the edits from that start."""
    ways = []
    for top in STACKS:
        found = block_repairs(turns, faults, top)
        for rank, end in enumerate(sorted(found, key=lambda end: found[end][1])):
            ways += [top, end, found[end][0], rank]
    return ways


def cheapest_path(blocks: list[list[int]]) -> tuple[int, list[tuple[int, int]]]:
    """The cost of a conversation's cheapest repair, and the stack tops with which it starts and ends each block.

    Of two paths as cheap as each other, the one whose edits sort first wins.
    Different tops are reached by different edits, so the first block in which
    two paths differ decides, and ranks can stand in for the edits.
    """
    reached, entries = {0: (0, 0)}, []
    for ways in blocks:
        offers: dict[int, tuple] = {}
        for top, end, cost, rank in zip(*[iter(ways)] * 4, strict=True):
            if top in reached:
                offer = (reached[top][0] + cost, reached[top][1], rank, top)
                offers[end] = min(offers.get(end, offer), offer)
        order = sorted(offers, key=lambda end: offers[end][1:3])
        reached = {end: (offers[end][0], rank) for rank, end in enumerate(order)}
        entries.append({end: offer[3] for end, offer in offers.items()})
    cost, _, end = min((cost + closing(top)[0], rank, top) for top, (cost, rank) in reached.items())
    path = []
    for entry in reversed(entries):
        path.append((entry[end], end))
        end = entry[end]
    return cost, path[::-1]


def _remembering(function: Callable, most: int = 20_000) -> Callable:
    """``function`` with its latest results kept; most conversations have one of few forms."""
    known: dict = {}

    def call(*values):
        if values not in known:
            if len(known) >= most:
                known.clear()
            known[values] = function(*values)
        return known[values]

    return call


def _conversation_path(blocks: list) -> dict:
    """The path through a conversation's blocks, its cost, and the illegal pairs of roles where blocks meet."""
    cost, path = cheapest_path([b["ways"] for b in blocks])
    meeting = sum(a["ending"] + b["opening"] not in LEGAL_PAIRS for a, b in zip(blocks, blocks[1:], strict=False))
    steps = [{"first": b["first"], "top": top, "end": end, "last": b is blocks[-1]} for b, (top, end) in zip(blocks, path, strict=True)]
    return {"cost": cost, "meeting": meeting, "steps": steps}


def _block_edits(first: int, turns: str, faults: str, top: int, end: int, last: bool) -> list[dict]:
    """The edits of one block in order, each with the place of the turn it changes or stands before."""
    _, edits, roles = block_repairs(turns, faults, top)[end]
    if last:
        _, more, added = closing(end)
        edits, roles = edits + more, roles + added
    listed, passed = [], 0
    for step, (edit, role) in enumerate(zip(edits, roles, strict=True)):
        place = first + min(passed, len(turns) - 1)
        listed.append({"place": place, "step": step, "edit": edit, "role": ROLE_NAMES.get(role)})
        passed += edit != "I"
    return listed


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the order of conversations and turns, stored."""
    filled = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = filled.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", F.xxhash64("text"))
    return stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _blocks(rows: DataFrame) -> DataFrame:
    """One row per conversation and block: the place of its ``first`` turn, the
    initials of its ``turns``, their ``faults`` and how many there are of each kind."""
    same = ["conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)]
    earliest = rows.groupBy(*same).agg(F.min("place").alias("earliest")).select("earliest")
    initial = F.left("role", F.lit(1))
    slim = rows.select(
        "conv_id",
        "place",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("ending"),
    )
    ending = F.col("ending")
    fault = F.when(ending == "", "b").when(F.col("earliest").isNull(), "d").when(ending.isin(".", "!", "?"), "-").otherwise("t")
    marked = slim.join(earliest, F.col("place") == F.col("earliest"), "left").withColumn("fault", fault)
    listed = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    turns, fault = F.col("turns"), F.col("fault")
    legal = "|".join(f"(?<={a}){b}" for a, b in LEGAL_PAIRS)
    return (
        marked.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
        .agg(
            F.min("place").alias("first"),
            listed.alias("listed"),
            *(F.count_if(fault == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")),
        )
        .withColumn("turns", F.array_join("listed.initial", ""))
        .withColumn("faults", F.array_join("listed.fault", ""))
        .withColumn("illegal", F.length(turns) - 1 - F.regexp_count(turns, F.lit(legal)))
        .drop("listed", "block")
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with one row per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read.  A conversation's turns are taken by ``turn``, nulls first, and in a
    fixed order where they share one.  A null role or text counts as empty, and
    null ids make up a conversation of their own.

    A turn is at fault if it is blank, else if its role and text came before, else
    if it doesn't end in a full stop, exclamation or question mark.  Keeping a
    turn is free, another role costs 1, deleting 2 (blank and repeated turns must
    go), inserting an empty turn 5, and a cut-off turn that stays 5.

    Repaired turns: ``conv_id``, ``place`` and ``step`` (their order), ``edit``
    (K kept, R new role, I inserted), ``turn`` (null if inserted), ``role``, ``text``.

    Report: ``gaps`` (numbers missing between the first and last ``turn``), the
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours
    whose roles can't follow each other), the ``cost`` of the repair and ``audit``,
    its edits as letters, with D for deleted turns.
    """
    ship_code()
    ways = F.udf(_remembering(block_ways), "array<int>", useArrow=True)
    path = F.udf(
        _conversation_path,
        "struct<cost: bigint, meeting: bigint, steps: array<struct<first: bigint, top: int, end: int, last: boolean>>>",
        useArrow=True,
    )
    edits = F.udf(_block_edits, "array<struct<place: bigint, step: int, edit: string, role: string>>", useArrow=True)

    rows = _in_order(turns)
    blocks = stored(_blocks(rows), "turn-blocks")
    ends = [F.left("turns", F.lit(1)).alias("opening"), F.right("turns", F.lit(1)).alias("ending")]
    found = blocks.select("conv_id", F.struct("first", ways("turns", "faults").alias("ways"), *ends).alias("block"))
    paths = stored(
        found.groupBy("conv_id").agg(F.sort_array(F.collect_list("block")).alias("blocks")).select("conv_id", path("blocks").alias("path")),
        "conversation-paths",
    )
    steps = paths.select(F.inline("path.steps"))
    edited = blocks.join(steps, "first").withColumn("edits", edits("first", "turns", "faults", "top", "end", "last"))
    edited = stored(edited.drop("turns", "faults", "top", "end", "last"), "turn-edits")

    changes = edited.select("conv_id", F.inline("edits")).where("edit != 'D'").withColumnRenamed("role", "new_role")
    inserted = F.col("edit") == "I"
    repaired = changes.join(rows.drop("conv_id"), "place").select(
        "conv_id",
        "place",
        "step",
        "edit",
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )

    sums = ["blank", "duplicate", "truncated", "illegal"]
    audit = F.array_join(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("first", "edits"))), lambda b: b["edits"]["edit"])), "")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    parts = [
        edited.groupBy("conv_id").agg(*(F.sum(name).alias(name) for name in sums), audit.alias("audit")),
        paths.select("conv_id", "path.cost", F.col("path.meeting").alias("illegal")),
        rows.groupBy("conv_id").agg(gaps.alias("gaps")),
    ]
    return repaired, _merged(parts, ["gaps", *sums, "cost"], {"audit": ""})


def _merged(parts: list[DataFrame], counts: list[str], texts: dict[str, str]) -> DataFrame:
    """One row per conversation that any of the tables has; missing figures are 0 or the given text."""
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    figures = [F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in counts]
    return together.groupBy("conv_id").agg(
        *figures, *(F.coalesce(F.max(name), F.lit(missing)).alias(name) for name, missing in texts.items())
    )


def conversation_digests(turns: DataFrame, line: Column) -> DataFrame:
    """The SHA-256 of each conversation's lines, joined by newlines in the order of ``place`` and ``step``.

    A digest can only be taken from front to back, so one task reads all of a
    conversation, but a batch at a time.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    id_type = turns.select("conv_id").limit(0).toArrow().schema.field(0).type

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(text)
                else:
                    digest.update(b"\n" + text)
            if done:
                yield finished(done)
        if digest is not None:
            yield finished([(current, digest.hexdigest())])

    def finished(done: list[tuple]) -> pa.RecordBatch:
        ids, digests = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests)], ["conv_id", "digest"])

    ship_code()
    lines = turns.select("conv_id", line.cast("binary").alias("line"), "place", "step")
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.mapInArrow(run, f"conv_id {kind}, digest string")


def summarize_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with ``repaired_sha256``, a digest of the repaired ``role:text`` lines.

    ``conversations`` names in ``conv_id`` those to report; of one without turns
    all figures are 0, and the edits and the text empty.
    """
    repaired, report = repair_conversations(turns)
    digests = conversation_digests(repaired, F.concat("role", F.lit(":"), "text"))
    parts = [report, digests.withColumnRenamed("digest", "repaired_sha256"), conversations.select("conv_id").distinct()]
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return _merged(parts, counts, {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
