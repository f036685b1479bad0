"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong role.

The order of roles is a grammar over role initials, and the repair is the cheapest series of edits that makes a conversation a sentence
of it. The parser is a generalised LR parser: each turn may be kept, given another role or deleted, and turns may be inserted
before it, so it follows several stacks at once. The stacks share their lower parts, and of two equal ones only the
cheaper lives on, by (cost, edits). With a regular grammar such as ``ROLES`` there are never more than a handful.

Turns are read in order as a stream. A stack carries the edits' initials and a running checksum of the repaired text, so no
conversation's text has to fit into memory. ``repaired_turns`` applies the edits to the turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A conversation is nothing, or pairs of user and assistant turns after at most one system turn. "D" stands for dialogue.
ROLES = {"S": ("", "D"), "D": ("sua", "ua", "Dua")}
NAMES = {"u": "user", "a": "assistant"}  # roles that edits may give
#: Pairs of neighbouring initials that the grammar allows.
LEGAL = ("su", "ua", "au")
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

WHITE = " \t\n\v\f\r"

REPAIR = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
COLUMNS = [field.split()[0] for field in REPAIR.split(", ")]


class RoleParser:
    """Shifts and reductions of an LR(0) automaton for a grammar of single letters, capitals being rules and "S" the start."""

    def __init__(self, rules: dict[str, tuple[str, ...]]):
        self.rules = rules
        start = self._closed({("S", body, 0) for body in rules["S"]})
        self.start = (start, None)
        self.shift = lru_cache(maxsize=None)(self._shift)

    def _closed(self, items: set) -> frozenset:
        """The items and all that may begin where they stand."""
        found, new = set(), set(items)
        while new:
            found |= new
            new = {(head, body, 0) for _, text, at in new for head in text[at : at + 1] if head in self.rules for body in self.rules[head]} - found
        return frozenset(found)

    def _after(self, state: frozenset, symbol: str) -> frozenset:
        return self._closed({(head, body, at + 1) for head, body, at in state if body[at : at + 1] == symbol})

    def _shift(self, stack: tuple, initial: str) -> tuple | None:
        """The stack after one more turn, reduced as far as it goes; None if the turn may not follow."""
        state = self._after(stack[0], initial) if initial not in self.rules else None
        stack = (state, stack) if state else None
        while stack and (done := [(head, body) for head, body, at in stack[0] if head != "S" and at == len(body)]):
            (head, body), = done  # the grammar has no conflicts
            for _ in body:
                stack = stack[1]
            stack = (self._after(stack[0], head), stack)
        return stack

    def accepts(self, stack: tuple) -> bool:
        return any(head == "S" and at == len(body) for head, body, at in stack[0])


class Repair:
    """The stacks of one conversation, each with its cost, its edits so far and the checksum of its repaired turns."""

    def __init__(self, parser: RoleParser):
        self.parser, self.settled, self.settle_at = parser, [], 512
        self.tops = self._with_inserts({parser.start: (0, "", None)})

    @staticmethod
    def _offer(tops: dict, stack: tuple | None, cost: int, edits: str, *line) -> bool:
        """Keep the cheaper of equal stacks. ``line`` is what its checksum is made of, once it is known to stay."""
        if stack is None or (stack in tops and tops[stack][:2] <= (cost, edits)):
            return False
        tops[stack] = (cost, edits, line)
        return True

    @staticmethod
    def _sum(digest, *turn: str):
        """The checksum with one more turn, if any; None stands for no turns so far."""
        if not turn:
            return digest
        longer = digest.copy() if digest else hashlib.sha256()
        longer.update(("\n" if digest else "").encode() + ":".join(turn).encode())
        return longer

    def _with_inserts(self, tops: dict) -> dict:
        """Add the stacks that inserted turns lead to."""
        new = list(tops)
        while new:
            stack = new.pop()
            cost, edits, digest = tops[stack]
            for initial, role in NAMES.items():
                longer = self.parser.shift(stack, initial)
                if self._offer(tops, longer, cost + INSERT, edits + "I"):
                    tops[longer] = (*tops[longer][:2], self._sum(digest, role, ""))
                    new.append(longer)
        return tops

    def turn(self, role: str, text: str, must_go: bool, cut_off: bool) -> None:
        tops: dict = {}
        stays = CUT_OFF * cut_off
        for stack, (cost, edits, digest) in self.tops.items():
            self._offer(tops, stack, cost + DELETE, edits + "D", digest)
            if not must_go:
                self._offer(tops, self.parser.shift(stack, role[0]) if role else stack, cost + stays, edits + "K", digest, role, text)
                for initial, name in NAMES.items():
                    self._offer(tops, self.parser.shift(stack, initial), cost + REROLE + stays, edits + "R", digest, name, text)
        self.tops = self._with_inserts({stack: (cost, edits, self._sum(*line)) for stack, (cost, edits, line) in tops.items()})
        if len(edits) > self.settle_at:
            self._settle()

    def _settle(self) -> None:
        """Set aside the edits that all stacks share."""
        shared = commonprefix([edits for _, edits, _ in self.tops.values()])
        self.settled.append(shared)
        self.tops = {stack: (cost, edits[len(shared):], digest) for stack, (cost, edits, digest) in self.tops.items()}
        self.settle_at = 512 + 2 * max(len(edits) for _, edits, _ in self.tops.values())

    def best(self) -> tuple[int, str, str]:
        cost, edits, digest = min((top for stack, top in self.tops.items() if self.parser.accepts(stack)), key=lambda top: top[:2])
        return cost, "".join(self.settled) + edits, (digest or hashlib.sha256()).hexdigest()


class Conversation:
    """Counts and repair of one conversation, turn by turn."""

    def __init__(self, conv_id: int | None, parser: RoleParser):
        self.conv_id, self.repair = conv_id, Repair(parser)
        self.first = self.last = self.before = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        self.illegal += self.before is not None and self.before + role[:1] not in LEGAL
        self.before = role[:1]
        end = text.rstrip(WHITE)[-1:]
        cut_off = bool(end) and not repeated and end not in ".!?"
        self.blank += not end
        self.duplicate += repeated and bool(end)
        self.truncated += cut_off
        self.repair.turn(role, text, repeated or not end, cut_off)

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.best())


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def conversations() -> Iterator[tuple]:
        parser, current = RoleParser(ROLES), None
        for batch in batches:
            for conv_id, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        yield current.result()
                    current = Conversation(conv_id, parser)
                if role is not None:
                    current.add(turn, role, text, repeated)
        if current:
            yield current.result()

    found = conversations()
    while some := list(islice(found, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if isinstance(c[-1], str) else pa.int64()) for c in zip(*some)], COLUMNS)


def _turns(turns: DataFrame) -> DataFrame:
    space = F.lit(" ")
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))


ORDER = ("turn", "role", "text")  # nulls first


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not looked at. A conversation's turns are taken by
    turn number, null first, and those of one number by role and text. A null role or text counts as one space; turns with a null
    ``conv_id`` are one conversation. ``conversations`` may name further ones in ``conv_id``, which have no turns left: they get zeros, no
    edits and the checksum of an empty text.

    A turn has one fault at most: ``blank`` (nothing but white space), ``duplicate`` (role and text came earlier) or
    ``truncated`` (ends without a full stop, exclamation or question mark). ``gaps`` counts missing turn numbers, and ``illegal``
    neighbours whose roles may not follow each other. Keeping a turn is free, another role costs 2, deleting 3, which blank
    and duplicate turns need, and an inserted empty turn 2; a truncated turn that stays costs 1 more. ``audit`` has the initials of the
    edits, the least in ASCII order among the cheapest, and ``repaired_sha256`` is the checksum of the ``role:text`` lines.
    """
    # Dealt out by conversation once: the window and the order within it need no other shuffle.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = _turns(turns)
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    rows = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    return rows.sortWithinPartitions("conv_id", *ORDER).mapInArrow(_repaired, REPAIR)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 1), ``role``, ``text`` and the initial of the ``edit``."""
    numbered = _turns(turns).withColumn("nth", F.row_number().over(Window.partitionBy("conv_id").orderBy(*ORDER)))
    edits = repairs.select("conv_id", F.length(F.translate("audit", "D", "")).alias("length"), F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit <> ''")
    so_far = Window.partitionBy("conv_id").orderBy("at")
    edits = edits.withColumns({"of": F.count_if(F.col("edit") != "I").over(so_far), "place": F.count_if(F.col("edit") != "D").over(so_far)}).where("edit <> 'D'")
    same = edits["conv_id"].eqNullSafe(numbered["conv_id"]) & (edits["of"] == numbered["nth"]) & (edits["edit"] != "I")
    # Users and assistants take turns, and an assistant has the last word.
    turn_of = F.when((F.col("length") - F.col("place")) % 2 == 0, NAMES["a"]).otherwise(NAMES["u"])
    return edits.join(numbered, same, "left").select(
        edits["conv_id"], "place", F.when(F.col("edit") == "K", F.col("role")).otherwise(turn_of).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
