"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system message and then one exchange
after another, each a user's message and the assistant's answer; it can also
be empty.  The repair parses a conversation against this grammar with a
generalised LR parser: besides shifting a message as it is, it may delete it,
give it another role or insert an empty one, each at a price.  The stacks of
all ways to do so share their nodes; where two have the same top, only the one
with the lower (cost, edits) goes on.

The parser reads from the last message to the first.  Of two equally cheap
ways the one whose edits come first in the alphabet counts, and from this side
the newest edit decides it, so a conversation takes time in proportion to its
length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vidcat.sources.scratch import ScratchTable

KEEP, DELETE, REROLE, INSERT = "K", "D", "R", "I"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

# Faults of a message: the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = ".", "b", "d", "t"

# Stack tops while reading backwards: nothing yet, an answer that waits for its question, finished exchanges,
# finished exchanges below a system message.  Shifting a question reduces it with its answer to an exchange.
EMPTY, ANSWER, EXCHANGES, SYSTEM = range(4)
SHIFTS = {(EMPTY, "a"): ANSWER, (EXCHANGES, "a"): ANSWER, (ANSWER, "u"): EXCHANGES, (EXCHANGES, "s"): SYSTEM}
ACCEPTING = (EMPTY, EXCHANGES, SYSTEM)
SHORT = 64

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Node(NamedTuple):
    """A stack top: the cost and first edit of the cheapest way from here to the conversation's end."""

    cost: int
    edit: str
    below: int  # the top before this edit; the empty stack, whose edits are all deletions, wins ties
    after: _Node | None


def _with_insertions(tops: dict[int, _Node]) -> dict[int, _Node]:
    changed = True
    while changed:
        changed = False
        for top, role in SHIFTS:
            if role in ROLES and top in tops:
                node = _Node(tops[top].cost + INSERT_COST, INSERT, top, tops[top])
                if SHIFTS[top, role] not in tops or node[:3] < tops[SHIFTS[top, role]][:3]:
                    tops[SHIFTS[top, role]] = node
                    changed = True
    return tops


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits, in order, that make messages with these role initials and faults a sound conversation."""
    tops = _with_insertions({EMPTY: _Node(0, "", EMPTY, None)})
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        ways = [(top, _Node(node.cost + DELETE_COST, DELETE, top, node)) for top, node in tops.items()]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            for (top, role), following in SHIFTS.items():
                if top in tops:
                    node = tops[top]
                    if role == initial:
                        ways.append((following, _Node(node.cost + extra, KEEP, top, node)))
                    elif role in ROLES:
                        ways.append((following, _Node(node.cost + extra + REROLE_COST, REROLE, top, node)))
        merged: dict[int, _Node] = {}
        for top, node in ways:
            if top not in merged or node[:3] < merged[top][:3]:
                merged[top] = node
        tops = _with_insertions(merged)
    # All tops start with the same message, so their own first edits can be equal: compare in full.
    least = min(tops[top].cost for top in ACCEPTING if top in tops)
    return least, min(_edits(tops[top]) for top in ACCEPTING if top in tops and tops[top].cost == least)


def _edits(node: _Node | None) -> str:
    edits = []
    while node is not None:
        edits.append(node.edit)
        node = node.after
    return "".join(edits)


@lru_cache(100_000)
def _cached_edits(initials: str, faults: str) -> tuple[int, str]:
    """Short conversations mostly have one of a few forms."""
    return cheapest_edits(initials, faults)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.RecordBatch]]:
    """The rows of each conversation, in one piece or several, from rows sorted by conversation."""
    for batch in batches:
        ids = batch["conv_id"].to_pylist()
        start = 0
        for end in range(1, len(ids) + 1):
            if end == len(ids) or ids[end] != ids[start]:
                yield ids[start], batch.slice(start, end - start)
                start = end


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Each conversation with an iterator over its rows, which must be used up before the next one."""
    runs = _runs(batches)
    waiting = next(runs, None)

    def own(current: object) -> Iterator[pa.RecordBatch]:
        nonlocal waiting
        while waiting is not None and waiting[0] == current:
            yield waiting[1]
            waiting = next(runs, None)

    while waiting is not None:
        yield waiting[0], own(waiting[0])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)


def _plan(id_type: pa.DataType):
    """Edits of each conversation, from one initial and one fault per message."""
    schema = pa.schema([("conv_id", id_type), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, parts in _conversations(batches):
            initials, faults, first, last, distinct = "", "", None, None, 0
            for part in parts:
                initials += "".join(part["initial"].to_pylist())
                faults += "".join(part["fault"].to_pylist())
                for turn in part["turn"].to_pylist():
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
            gaps = 0 if last is None else last - first + 1 - distinct
            illegal = sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:], strict=False))
            cost, audit = (_cached_edits if len(initials) <= SHORT else cheapest_edits)(initials, faults)
            yield conversation, gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost, audit

    return lambda batches: _in_batches(plans(batches), schema)


def _repaired(audit: str, messages: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of the repaired conversation."""
    before = ""
    for edit in audit:
        role, text = next(messages) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES["a" if before == "u" else "u"]
        before = role[:1]
        yield role, text


def _messages(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for part in parts:
        yield from zip(part["role"].to_pylist(), part["text"].to_pylist(), strict=True)


def _apply(id_type: pa.DataType, digest: bool):
    """The repaired messages, or one SHA-256 of them all; a conversation's edits come before its messages."""
    columns = [("repaired_sha256", pa.string())] if digest else [("position", pa.int64()), ("role", pa.string()), ("text", pa.string())]
    schema = pa.schema([("conv_id", id_type), *columns])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, parts in _conversations(batches):
            messages = _messages(parts)
            audit = next(messages)[1]
            repaired = _repaired(audit, messages)
            if digest:
                whole = hashlib.sha256()
                for i, (role, text) in enumerate(repaired):
                    whole.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
                yield conversation, whole.hexdigest()
            else:
                for i, (role, text) in enumerate(repaired):
                    yield conversation, i, role, text
            for _ in messages:  # none is left, but only its end moves on to the next conversation
                pass

    return lambda batches: _in_batches(rows(batches), schema)


class ConversationRepair:
    """The repair of a table of messages: `conv_id`, `turn`, `role` and `text`; other columns are left out.

    Messages of a conversation follow each other by turn, null turns first,
    and those of one turn by a hash of role and text.  A null role or text
    counts as one space.  `report` has one row per conversation: the turn
    numbers missing between its first and last (`gaps`), its faults, the
    neighbours that may not follow each other (`illegal`), and the cost and the
    edits of the repair.  `messages()` gives the repaired conversations and
    `digests()` a SHA-256 of each.  Conversations with a
    null id are one conversation.  An empty table gives empty results.

    Which messages repeat an earlier one is found by joins on all of them.
    After that, one task reads a conversation in order and holds a few small
    values for each message, never the texts.
    """

    def __init__(self, conversations: DataFrame):
        role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
        end = F.substring(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), -1, 1)
        rows = conversations.select(
            "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
            F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("same"),
            F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"),
            F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("-").alias("initial"),
            F.monotonically_increasing_id().alias("row"),
        )
        self._rows = ScratchTable(rows, "messages").df
        id_type = conversations.schema["conv_id"].dataType
        self._id_type, self._id = to_arrow_type(id_type), f"conv_id {id_type.simpleString()}"
        self.report = ScratchTable(self._plans(), "conversation-edits").df

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "same", "row")

    def _plans(self) -> DataFrame:
        message = F.struct("turn", "row")
        repeated = self._rows.groupBy("conv_id", "same").agg(F.min(message).alias("first"), F.count("*").alias("n")).filter("n > 1")
        repeated = repeated.select(F.col("conv_id").alias("_conv"), F.col("same").alias("_same"), "first")
        small = self._rows.select("conv_id", "turn", "same", "row", "initial", "fault")
        marked = small.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("same") == F.col("_same")), "left")
        later = F.col("first").isNotNull() & (message != F.col("first"))
        marked = marked.withColumn("fault", F.when((F.col("fault") != BLANK) & later, DUPLICATE).otherwise(F.col("fault")))
        schema = ", ".join([self._id, *(f"{c} BIGINT" for c in COUNTS), "audit STRING"])
        ordered = self._in_order(marked.select("conv_id", "turn", "same", "row", "initial", "fault"))
        return ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(_plan(self._id_type), schema)

    def _applied(self, digest: bool) -> DataFrame:
        # The row -1 of a conversation holds its edits; its turn and hash sort before all others.
        edits = self.report.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("same"),
                                   F.lit(-1).cast("long").alias("row"), F.lit("").alias("role"), F.col("audit").alias("text"))
        messages = self._rows.select("conv_id", "turn", "same", "row", "role", "text")
        columns = "repaired_sha256 STRING" if digest else "position BIGINT, role STRING, text STRING"
        ordered = self._in_order(edits.unionByName(messages))
        return ordered.select("conv_id", "role", "text").mapInArrow(_apply(self._id_type, digest), f"{self._id}, {columns}")

    def messages(self) -> DataFrame:
        """(conv_id, position, role, text) of the repaired conversations."""
        return self._applied(digest=False)

    def digests(self) -> DataFrame:
        """(conv_id, repaired_sha256): the hash of a repaired conversation's `role:text` lines."""
        return self._applied(digest=True)
