"""Repairing damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs
of user and assistant messages.  The edits are, for each message, to keep it
(K, free), to give it the other role (R, 2) or to delete it (D, 3, forced for
blank and repeated messages), and to insert an empty message anywhere (I, 2).
Keeping a message that breaks off costs 1 more.  Among equally cheap repairs
the one whose letters come first in ASCII order wins.

The search is a Viterbi pass over the messages in order.  Its backpointers form
a tree.  As soon as all surviving paths share an ancestor, the edits up to it are
final and leave memory.  So a task holds only the messages whose fate is open,
however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from barwright.session import ensure_checkpoint_dir

# What a conversation can be in after some messages: nothing yet, a system message, an open question, an answer.
START, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
SOUND = (START, ANSWERED)
RESET, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"

# A path in the first state is never the best one if it costs more than a path in the second one by more than this:
# the second path can go on with the same edits after an insertion, or after deleting the system message instead.
_AHEAD = {(START, ANSWERED): DELETE, (SYSTEM, ANSWERED): 0, (START, ASKED): DELETE + INSERT, (SYSTEM, ASKED): INSERT,
          (ASKED, ANSWERED): INSERT, (ANSWERED, ASKED): INSERT}


def _fill(state: int) -> tuple[str, int]:
    """The role that a new or changed message takes after ``state``, and the state behind it."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


@lru_cache(maxsize=None)
def moves(initial: str, doomed: bool, broken_off: bool) -> tuple[tuple[int, int, int, str], ...]:
    """The cheapest (from, to, cost, letters) for one message: insertions before it, then its own edit."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state = start
        for inserted in range(3):
            ends = [(state, DELETE, "D")]
            if not doomed:
                if (state, initial) in NEXT:
                    ends.append((NEXT[state, initial], BROKEN_OFF * broken_off, "K"))
                ends.append((_fill(state)[1], RESET + BROKEN_OFF * broken_off, "R"))
            for end, cost, letter in ends:
                option = (cost + INSERT * inserted, "I" * inserted + letter)
                best[start, end] = min(best.get((start, end), option), option)
            state = _fill(state)[1]
    return tuple((a, b, cost, letters) for (a, b), (cost, letters) in best.items())


class Node:
    """A step of one or more surviving paths: the letters it adds and the message they are about.

    It stays for as long as later steps refer to it.
    """

    __slots__ = ("parent", "children", "letters", "message")

    def __init__(self, parent: Node | None, letters: str, message: tuple | None):
        self.parent, self.letters, self.message = parent, letters, message
        self.children: list[Node] = []
        if parent is not None:
            parent.children.append(self)


class Repair:
    """The cheapest repair of one conversation, message by message.

    ``add`` and ``finish`` return the edits that have become final, as (letter, role, message).
    """

    def __init__(self):
        self.root = Node(None, "", None)
        # By state: cost, rank and last step.  Ranks order the paths' letters.  No path's letters begin another's, as
        # all end with the same message, so ranks and new letters alone compare the whole paths.
        self.paths = {START: (0, 0, self.root)}
        self.cost = 0
        self._state = START

    def add(self, initial: str, message: tuple, doomed: bool, broken_off: bool) -> list[tuple[str, str | None, tuple | None]]:
        """Take the next message, whose role begins with ``initial``."""
        options: dict[int, tuple[int, int, str, int]] = {}
        for start, end, cost, letters in moves(initial if initial in ("s", "u", "a") else "", doomed, broken_off):
            if start in self.paths:
                before, rank, _ = self.paths[start]
                option = (before + cost, rank, letters, start)
                if end not in options or option < options[end]:
                    options[end] = option
        kept = {end: o for end, o in options.items()
                if not any((end, other) in _AHEAD and o[0] > p[0] + _AHEAD[end, other] for other, p in options.items())}
        old = self.paths
        self.paths = {}
        for rank, (end, (cost, _, letters, start)) in enumerate(sorted(kept.items(), key=lambda item: item[1][1:3])):
            self.paths[end] = (cost, rank, Node(old[start][2], letters, message))
        for _, _, node in old.values():
            self._release(node)
        return self._settle()

    def finish(self) -> list[tuple[str, str | None, tuple | None]]:
        """End the conversation; ``cost`` is then the cost of its repair."""
        endings = []
        for state, (cost, rank, node) in self.paths.items():
            for inserted in range(3):
                if state in SOUND:
                    endings.append((cost + INSERT * inserted, rank, "I" * inserted, node))
                    break
                state = _fill(state)[1]
        self.cost, _, letters, node = min(endings, key=lambda e: e[:3])
        old, self.paths = self.paths, {ANSWERED: (self.cost, 0, Node(node, letters, None))}
        for _, _, other in old.values():
            self._release(other)
        return self._settle()

    def _release(self, node: Node) -> None:
        """Forget a path's end, and all steps before it that no other path needs."""
        while not node.children and node.parent is not None:
            parent = node.parent
            parent.children.remove(node)
            node = parent

    def _settle(self) -> list[tuple[str, str | None, tuple | None]]:
        """The edits up to the last step that all paths share."""
        edits = []
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            for letter in self.root.letters:
                role = None
                if letter == "K":
                    role = self.root.message[0]
                    self._state = NEXT[self._state, role[:1]]
                elif letter != "D":
                    role, self._state = _fill(self._state)
                edits.append((letter, role, None if letter == "I" else self.root.message))
        return edits


class Conversation:
    """One conversation passing by; gives a row for each edit as soon as it is final."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.repair = Repair()
        self.steps = 0

    def add(self, turn: int | None, role: str, text: str, fault: str) -> list[tuple]:
        return self.took(self.repair.add(role[:1], (role, text, turn), fault in ("blank", "duplicate"), fault == "truncated"))

    def took(self, edits: list) -> list[tuple]:
        rows = []
        for letter, role, message in edits:
            _, text, turn = message or (None, "", None)
            rows.append((self.conv_id, self.steps, letter, turn, role, text))
            self.steps += 1
        return rows

    def end(self) -> list[tuple]:
        return self.took(self.repair.finish())


class Audit(Conversation):
    """One conversation passing by; gives one row at its end."""

    def __init__(self, conv_id):
        super().__init__(conv_id)
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.first_turn = self.last_turn = self.initial = None
        self.turns = 0
        self.letters: list[str] = []
        self.digest = hashlib.sha256()
        self.separator = ""

    def add(self, turn: int | None, role: str, text: str, fault: str) -> list[tuple]:
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = role[:1]
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.turns == 0 else self.first_turn
            self.last_turn = turn
            self.turns += 1
        return super().add(turn, role, text, fault)

    def took(self, edits: list) -> list[tuple]:
        for letter, role, message in edits:
            self.letters.append(letter)
            if role is not None:
                self.digest.update(f"{self.separator}{role}:{message[1] if message else ''}".encode())
                self.separator = "\n"
        return []

    def end(self) -> list[tuple]:
        super().end()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return [(self.conv_id, gaps, *self.counts.values(), self.repair.cost, "".join(self.letters), self.digest.hexdigest())]


def _in_order(messages: DataFrame) -> DataFrame:
    """Each conversation's messages in order within one task, with the first fault of each."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # Both windows and sorts work on the partitions of this one shuffle.
    spread = rows.repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(seen > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    return (spread.withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", F.col("fault") == "duplicate"))


def _each(messages: DataFrame, kind: type[Conversation], columns: str) -> DataFrame:
    """The rows that ``kind`` gives for all conversations: conv_id and ``columns``."""
    ensure_checkpoint_dir(messages.sparkSession)
    schema = StructType([StructField("conv_id", messages.schema["conv_id"].dataType), *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, held = None, [], 0

        def packed() -> pa.RecordBatch:
            values = zip(*rows) if rows else [[]] * len(arrow)
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, arrow)], schema=arrow)

        for batch in batches:
            fields = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]
            for conv_id, turn, role, text, fault in zip(*fields):
                if now is None or conv_id != now.conv_id:
                    rows += now.end() if now else []
                    now = kind(conv_id)
                rows += now.add(turn, role, text, fault)
                held += len(text)
                if len(rows) >= 10_000 or held > 1 << 24:
                    yield packed()
                    rows, held = [], 0
        if now:
            rows += now.end()
        yield packed()

    return _in_order(messages).mapInArrow(run, schema)


def repair(messages: DataFrame) -> DataFrame:
    """All messages of the repaired conversations, and the edits that led to them.

    ``messages`` has conv_id, turn, role and text.  Returns conv_id, step (from
    0), edit (K, R, D or I), turn, role and text, one row per edit; a deleted
    message has no role.  Messages are taken by turn, missing turns first; those of
    one turn by role and text.  A missing role or text counts as empty, an empty
    text as blank.  Rows without a conv_id form one conversation.  Texts may have
    any length, other columns are ignored, and an empty table gives an empty one.
    """
    return _each(messages, Conversation, "step long, edit string, turn long, role string, text string")


def audit(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    Returns conv_id; gaps (turn numbers missing between the first and the last);
    the number of messages that are blank, a duplicate (role and text occurred
    before) or truncated (no mark ends the last sentence), each counted once, by its first
    fault; illegal (neighbours whose roles may not follow each other); cost and
    audit (the letters of the edits); repaired_sha256 (of the repaired messages as
    ``role:text`` lines).  Odd rows are treated as by :func:`repair`.

    If ``conversations`` is given, each of its conv_ids gets a row, also those without messages.
    """
    found = _each(messages, Audit, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                   "audit string, repaired_sha256 string")
    if conversations is None:
        return found
    wanted = conversations.select("conv_id").distinct().alias("w")
    both = wanted.join(found.alias("f"), F.col("w.conv_id").eqNullSafe(F.col("f.conv_id")), "left")
    zeros = [F.coalesce(f"f.{c}", F.lit(0)).cast("long").alias(c) for c in found.columns[1:7]]
    return both.select("w.conv_id", *zeros, F.coalesce("f.audit", F.lit("")).alias("audit"),
                       F.coalesce("f.repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
