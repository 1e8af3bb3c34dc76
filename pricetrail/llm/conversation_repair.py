"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty or made of user and assistant turns in pairs, after
an optional system turn.  A dynamic program over the turns finds the cheapest
edits that lead there, and of equally cheap ones the least in alphabetical order.

Edit sequences are kept as linked nodes that share their beginnings.  Each node
knows its ancestors at distances 1, 2, 4 and so on and a hash of its whole
sequence, so two sequences are compared by searching for the end of their common
beginning, however long they are.

A long conversation is worked on in segments.  For every state in which a segment
can begin and end, its cheapest edits are found apart from the others, and these
are then put together in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.settings import checkpoint_root

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for a truncated turn that stays

# States: what has been said so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (NOTHING, ASSISTANT)  # states in which a conversation may end
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)  # the state after a turn in the role that fits
ROLES = {USER: "user", ASSISTANT: "assistant"}

SEGMENT_TURNS = 4096
MODULUS, BASE = (1 << 61) - 1, 1_000_003
BLANK_CHARACTERS = r"[\x20\x09-\x0D]"


class Edits:
    """An edit after those of ``before``; together they are one sequence."""

    __slots__ = ("letter", "length", "hash", "above")

    def __init__(self, before: Edits | None = None, letter: str = "") -> None:
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * BASE + ord(letter)) % MODULUS if before else 0
        self.above = []  # the nodes 1, 2, 4, ... edits earlier
        node = before
        while node is not None:
            self.above.append(node)
            step = len(self.above) - 1
            node = node.above[step] if step < len(node.above) else None

    def first(self, length: int) -> Edits:
        """The node at which the sequence had ``length`` edits."""
        node, more = self, self.length - length
        while more:
            step = more.bit_length() - 1
            node, more = node.above[step], more - (1 << step)
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.above[0]
        return "".join(reversed(letters))

    def __lt__(self, other: Edits) -> bool:
        shorter = min(self.length, other.length)
        one, two = self.first(shorter), other.first(shorter)
        differ = _first_difference(one, two)
        return differ[0] < differ[1] if differ else self.length < other.length


def _first_difference(one: Edits, two: Edits) -> tuple[str, str] | None:
    """The first letters in which two sequences of one length differ, if any."""
    found = None
    if one.hash != two.hash:
        for step in reversed(range(len(one.above))):
            if step < len(one.above) and one.above[step].hash != two.above[step].hash:
                one, two = one.above[step], two.above[step]
        found = (one.letter, two.letter)
        one, two = one.above[0], two.above[0]
    # Equal hashes may stand for different sequences: look until the nodes are the same.
    while one is not two:
        if one.letter != two.letter:
            found = (one.letter, two.letter)
        one, two = one.above[0], two.above[0]
    return found


Ways = dict[int, tuple[int, Edits]]  # by state: the cost and the edits that lead there


def _offer(ways: Ways, state: int, cost: int, before: Edits, letter: str) -> None:
    known = ways.get(state)
    if known is None or cost < known[0]:
        ways[state] = (cost, Edits(before, letter))
    elif cost == known[0]:
        edits = Edits(before, letter)
        if edits < known[1]:
            ways[state] = (cost, edits)


def _with_inserts(ways: Ways) -> Ways:
    """``ways`` and those that insert one or two turns after them."""
    reached = dict(ways)
    for _ in range(2):
        for state, (cost, edits) in list(reached.items()):
            _offer(reached, NEXT[state], cost + COST[INSERT], edits, INSERT)
    return reached


def _after_turn(ways: Ways, initial: str, must_go: bool, truncated: bool) -> Ways:
    after: Ways = {}
    for state, (cost, edits) in (ways if must_go else _with_inserts(ways)).items():
        _offer(after, state, cost + COST[DELETE], edits, DELETE)
        if not must_go:
            stays = cost + TRUNCATED_COST * truncated
            kept = KEPT.get((state, initial))
            if kept is not None:
                _offer(after, kept, stays, edits, KEEP)
            if kept != NEXT[state]:
                _offer(after, NEXT[state], stays + COST[REROLE], edits, REROLE)
    return after


SEGMENT = pa.struct(
    [("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()), ("turns", pa.int64())]
    + [("first_turn", pa.int64()), ("last_turn", pa.int64()), ("first_initial", pa.string()), ("last_initial", pa.string())]
    + [("ways", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))]
)
SEGMENT_TYPE = (
    "struct<blank: long, duplicate: long, truncated: long, illegal: long, turns: long, first_turn: long, last_turn: long, "
    "first_initial: string, last_initial: string, ways: array<struct<begin: int, end: int, cost: long, audit: string>>>"
)


def _is_legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


class Segment:
    """Counts and cheapest edits over neighbouring turns of one conversation."""

    def __init__(self, begins: tuple[int, ...]) -> None:
        self.ways: dict[int, Ways] = {begin: {begin: (0, Edits())} for begin in begins}
        self.size = 0
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "turns"], 0)
        self.first_turn = self.last_turn = self.first_initial = self.last_initial = None

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if self.size:
            self.counts["illegal"] += not _is_legal(self.last_initial, initial)
        else:
            self.first_initial = initial
        if turn is not None and turn != self.last_turn:
            self.counts["turns"] += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if fault:
            self.counts[fault] += 1
        self.size, self.last_initial = self.size + 1, initial
        for begin, ways in self.ways.items():
            self.ways[begin] = _after_turn(ways, initial, fault in ("blank", "duplicate"), fault == "truncated")

    def result(self) -> dict:
        ways = [
            {"begin": begin, "end": end, "cost": cost, "audit": edits.text()}
            for begin, found in self.ways.items()
            for end, (cost, edits) in found.items()
        ]
        ends = {name: getattr(self, name) for name in ("first_turn", "last_turn", "first_initial", "last_initial")}
        return {**self.counts, **ends, "ways": ways}


def joined(segments: Iterator[dict]) -> dict:
    """Counts, cost and audit of a conversation from its segments in order."""
    total = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "turns"], 0)
    first_turn = last_turn = last_initial = None
    # No two equally cheap sequences over the same turns begin one another, so the
    # least whole is made of least parts.
    best = {NOTHING: (0, "")}
    for segment in segments:
        for name in total:
            total[name] += segment[name]
        if last_initial is not None:
            total["illegal"] += not _is_legal(last_initial, segment["first_initial"])
        last_initial = segment["last_initial"]
        if segment["first_turn"] is not None:
            total["turns"] -= segment["first_turn"] == last_turn
            first_turn = segment["first_turn"] if first_turn is None else first_turn
            last_turn = segment["last_turn"]
        after: dict[int, tuple[int, str]] = {}
        for way in segment["ways"]:
            if way["begin"] in best:
                cost, audit = best[way["begin"]]
                found = (cost + way["cost"], audit + way["audit"])
                after[way["end"]] = min(found, after.get(way["end"], found))
        best = after
    for _ in range(2):  # turns inserted at the end
        for state, (cost, audit) in list(best.items()):
            found = (cost + COST[INSERT], audit + INSERT)
            best[NEXT[state]] = min(found, best.get(NEXT[state], found))
    cost, audit = min(best[state] for state in SOUND if state in best)
    gaps = 0 if first_turn is None else last_turn - first_turn + 1 - total["turns"]
    return {"gaps": gaps, **{name: total[name] for name in ("blank", "duplicate", "truncated", "illegal")}, "cost": cost, "audit": audit}


def _batches(rows: Iterator[tuple], schema: pa.Schema, at_once: int = 2000) -> Iterator[pa.RecordBatch]:
    found: list[tuple] = []
    for row in rows:
        found.append(row)
        if len(found) == at_once:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _keyed(turns: DataFrame) -> DataFrame:
    """``turns`` with a 128-bit key of role and text; a null role is one space."""
    role = F.coalesce("role", F.lit(" "))
    keys = [F.xxhash64(F.lit(i), role, F.coalesce("text", F.lit(""))).alias(f"key{i}") for i in (0, 1)]
    return turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), "text", *keys)


def _faults(turns: DataFrame) -> DataFrame:
    """Each different turn once with its ``fault`` and number of ``copies``.

    The first copy has the fault given; the others are duplicates, or blank as well.
    """
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    text = F.coalesce(last, F.lit(""))
    narrow = _keyed(turns).select(
        "conv_id", "turn", "key0", "key1", F.substring("role", 1, 1).alias("initial"), (text == "").alias("is_blank"), (~text.isin(".", "!", "?")).alias("is_cut")
    )
    distinct = narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("copies"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "key0", "key1").orderBy("turn")) > 1
    fault = F.when(F.col("is_blank"), "blank").when(seen, "duplicate").when(F.col("is_cut"), "truncated")
    return distinct.select("conv_id", "turn", "key0", "key1", "initial", "copies", fault.alias("fault"))


def conversation_audits(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id,
    turn, role, text): gaps, blank, duplicate, truncated, illegal, cost and audit.

    Turns count in the order of ``turn`` (nulls first), those of one number in an
    order fixed by their contents.  A turn is blank without a character that is not
    white space, else a duplicate if an earlier one has its role and text, else
    truncated if its last such character is not one of ``.!?``.  ``gaps`` counts missing
    turn numbers, ``illegal`` neighbours whose roles may not follow each other.

    ``audit`` has a letter per edit: K keeps a turn (free), R gives it the role that
    fits (1), D deletes it (2), which blank and duplicate turns need, I inserts an
    empty turn (5).  A truncated turn that stays costs 5 more.  Rows without a
    ``conv_id`` are left out; an empty table gives no rows.
    """
    checkpoint_root(turns.sparkSession)
    order = ["conv_id", "turn", "key0", "key1"]
    faults = _faults(turns).checkpoint()
    placed = faults.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.monotonically_increasing_id().alias("place"), "conv_id", "turn", "initial", "fault", "copies"
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def rows(first: pa.RecordBatch) -> Iterator[tuple]:
            conversation, segment, place, begins = None, None, None, (NOTHING, SYSTEM, USER, ASSISTANT)
            for here, conv_id, turn, initial, fault, copies in _tuples(_again(first, batches)):
                if segment is not None and conv_id != conversation:
                    yield conversation, place, segment.result()
                    segment, begins = None, (NOTHING,)
                for copy in range(copies):
                    if segment is not None and segment.size >= segment_turns:
                        yield conversation, place, segment.result()
                        segment, begins = None, (NOTHING, SYSTEM, USER, ASSISTANT)
                    if segment is None:
                        # A partition's first conversation may go on from the partition before.
                        conversation, segment, place = conv_id, Segment(begins), (here, copy)
                    segment.add(turn, initial, fault if not copy or fault == "blank" else "duplicate")
            if segment is not None:
                yield conversation, place, segment.result()

        for first in batches:
            if first.num_rows:
                schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("place", PLACE), ("segment", SEGMENT)])
                made = ((conv_id, {"row": p[0], "copy": p[1]}, found) for conv_id, p, found in rows(first))
                yield from _batches(made, schema)

    parts = placed.mapInArrow(segments, f"conv_id {id_type}, place struct<row: long, copy: long>, segment {SEGMENT_TYPE}")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            if first.num_rows:
                schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *[(n, pa.int64()) for n in COUNTS], ("audit", pa.string())])
                every = groupby(_tuples(_again(first, batches)), key=lambda row: row[0])
                yield from _batches(((conv_id, *joined(row[2] for row in rows).values()) for conv_id, rows in every), schema)

    together = parts.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return together.mapInArrow(whole, f"conv_id {id_type}, {', '.join(f'{n} long' for n in COUNTS)}, audit string")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PLACE = pa.struct([("row", pa.int64()), ("copy", pa.int64())])


def _again(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """conv_id, position, role and text of what the audits leave.  ``rows`` has
    each conversation's audit (in place of a text) before its turns."""
    conversation, audit, at, state, position = None, "", 0, NOTHING, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, state, position
        while at < len(audit) and audit[at] == INSERT:
            at, state, position = at + 1, NEXT[state], position + 1
            yield conversation, position, ROLES[state], ""

    for conv_id, is_turn, role, text in rows:
        if not is_turn:
            yield from inserted()
            conversation, audit, at, state, position = conv_id, text, 0, NOTHING, 0
            continue
        yield from inserted()
        edit, at = audit[at], at + 1
        if edit != DELETE:
            state = KEPT[state, role[0]] if edit == KEEP else NEXT[state]
            position += 1
            yield conversation, position, role if edit == KEEP else ROLES[state], text
    yield from inserted()


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the ``audits`` of :func:`conversation_audits` leave or
    insert: conv_id, position (from 1), role and text.

    A conversation's turns lie in one partition in their order.  They are read one
    by one, so only its audit is held in memory.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    none = F.lit(None).cast("long")
    headers = audits.select("conv_id", F.lit(False).alias("is_turn"), none.alias("turn"), none.alias("key0"), none.alias("key1"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = headers.union(_keyed(turns).select("conv_id", F.lit(True), "turn", "key0", "key1", "role", "text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "key0", "key1")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            if first.num_rows:
                schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
                yield from _batches(_repaired(_tuples(_again(first, batches))), schema)

    return ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(repair, f"conv_id {id_type}, position long, role string, text string")


def turn_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for the rows of
    :func:`repaired_turns` as they lie."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, position, role, text in turns:
                digest.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode("utf-8", "replace"))
            yield conv_id, digest.hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            if first.num_rows:
                schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("repaired_sha256", pa.string())])
                yield from _batches(digests(_tuples(_again(first, batches))), schema)

    return repaired.mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")


def audited_conversations(turns: DataFrame, every: DataFrame | None = None, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """:func:`conversation_audits` with the digest of the repaired turns.

    ``every`` (conv_id) adds conversations that have no turns, with zeros, an empty
    audit and the digest of nothing.
    """
    audits = conversation_audits(turns, segment_turns).checkpoint()
    digests = turn_digests(repaired_turns(turns, audits))
    names = audits if every is None else every.select("conv_id").where("conv_id IS NOT NULL").distinct().join(audits, "conv_id", "left")
    found = names.join(digests, "conv_id", "left")
    counts = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in COUNTS]
    digest = F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest()))
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest.alias("repaired_sha256"))


def stored_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Audits of all ``conversations`` as they are stored."""
    return audited_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
