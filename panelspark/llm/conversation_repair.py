"""Find what is wrong with chat conversations and mend them with the cheapest edits.

A sound conversation is empty, or has an optional system turn followed by pairs of a user
and an assistant turn.  Rows are kept, given another role, deleted or inserted.  A dynamic
program over the rows holds, for each place in that pattern, the cheapest edits so far.

The edits so far form an audit, one letter each.  Audits share their beginnings as linked
nodes.  Every node has a rolling hash of its whole audit and a link to an ancestor far up,
so two audits of equal cost are compared by searching for the end of what they share, not
letter by letter.

A conversation streams through its task.  Its text is hashed as it passes, once for each
place that it can lead to, and never held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\v\f\r"
_MODULUS = (1 << 61) - 1
_LEGAL = {"su", "ua", "au"}
#: Costs of another role, a deletion, an insertion, and of a truncated row that stays.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Places in the pattern: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an edit can put at each place, and the place that follows.
_NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}


class Edit:
    """The last edit of an audit, linked to the edits before it."""

    __slots__ = ("parent", "letter", "depth", "hash", "jump")

    def __init__(self, parent: Edit | None = None, letter: str = ""):
        self.parent, self.letter = parent, letter
        if parent is None:
            self.depth, self.hash, self.jump = 0, 0, self
            return
        self.depth = parent.depth + 1
        self.hash = (parent.hash * 1_000_003 + ord(letter)) % _MODULUS
        far = parent.jump  # jumps double in length where two equal ones meet
        self.jump = far.jump if parent.depth - far.depth == far.depth - far.jump.depth else parent

    def up_to(self, depth: int) -> Edit:
        """The ancestor at a depth."""
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.parent
        return node

    def __lt__(self, other: Edit) -> bool:
        """Whether this audit comes first in ASCII order.

        An audit is built once, so equal beginnings are the same node.  That shows when
        equal hashes belong to different audits; then the nodes themselves are followed.
        """
        depth = min(self.depth, other.depth)
        a, b = ends = self.up_to(depth), other.up_to(depth)
        if a is b:
            return self.depth < other.depth
        while a.parent.hash != b.parent.hash:
            a, b = (a.jump, b.jump) if a.jump.hash != b.jump.hash else (a.parent, b.parent)
        if a.parent is not b.parent:
            a, b = ends
            while a.parent is not b.parent:
                a, b = a.parent, b.parent
        return a.letter < b.letter

    def audit(self) -> str:
        letters, node = [], self
        while node.parent is not None:
            letters.append(node.letter)
            node = node.parent
        return "".join(reversed(letters))


class Conversation:
    """One conversation, fed row by row in order."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.initial = None
        self.seen: set[bytes] = set()
        self.best = {START: (0, Edit(), hashlib.sha256())}
        self._insert()

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in _LEGAL
        self.initial = initial

        key = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        end, extra, stays = text.rstrip(_SPACE)[-1:], 0, False
        if not end:
            self.blank += 1
        elif key in self.seen:
            self.duplicate += 1
        else:
            stays = True
            if end not in ".!?":
                self.truncated += 1
                extra = TRUNCATED
        self.seen.add(key)

        options = []
        for place, (cost, edits, _) in self.best.items():
            options.append((place, cost + DELETE, Edit(edits, "D"), place, None))
            if stays:
                wanted, after = _NEXT[place]
                if initial == "s" and place == START:
                    options.append((SYSTEM, cost + extra, Edit(edits, "K"), place, role))
                if initial == wanted[0]:
                    options.append((after, cost + extra, Edit(edits, "K"), place, role))
                else:
                    options.append((after, cost + extra + REROLE, Edit(edits, "R"), place, wanted))
        self._choose(options, text)
        self._insert()

    def _choose(self, options: list[tuple], text: str) -> None:
        """Keep the best option for each place, and hash what it adds to the repaired text."""
        chosen: dict[int, tuple] = {}
        for option in options:
            held = chosen.get(option[0])
            if held is None or option[1:3] < held[1:3]:
                chosen[option[0]] = option
        before = self.best
        self.best = {
            place: (cost, edits, _extended(before[origin][2], origin, role, text))
            for place, cost, edits, origin, role in chosen.values()
        }

    def _insert(self) -> None:
        """Reach further places by inserted turns: first a user's, then an assistant's."""
        for places in ((START, SYSTEM, ASSISTANT), (USER,)):
            for place in places:
                if place in self.best:
                    cost, edits, text = self.best[place]
                    role, after = _NEXT[place]
                    held = self.best.get(after)
                    if held is None or cost + INSERT <= held[0]:
                        option = (cost + INSERT, Edit(edits, "I"))
                        if held is None or option < held[:2]:
                            self.best[after] = (*option, _extended(text, place, role, ""))

    def report(self) -> tuple:
        ends = [self.best[place] for place in (START, ASSISTANT) if place in self.best]
        cost, edits, text = min(ends, key=lambda end: end[:2])
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, edits.audit(), text.hexdigest())


def _extended(text: Any, place: int, role: str | None, added: str) -> Any:
    """The hash of a repaired text with one more turn, or as it is without a role."""
    if role is None:
        return text
    longer = text.copy()
    longer.update(f"{'' if place == START else chr(10)}{role}:{added}".encode())
    return longer


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation, one row each.

    Rows count in order of turn (nulls first), then role and text.  A null role or text
    counts as one space.  Returns `conv_id` and

    * `gaps`: turn numbers missing between the first and the last;
    * `blank`, `duplicate`, `truncated`: rows without text, rows seen before, and rows that
      do not end with a full stop, exclamation or question mark; the first fault counts;
    * `illegal`: neighbours that may not follow each other;
    * `cost` and `audit`: the cheapest edits, in order: K(eep), R(erole), D(elete), I(nsert),
      the first in ASCII order where several cost the same;
    * `repaired_sha256`: of the repaired `role:text` lines.

    Rows with a null id form one conversation.  An empty table gives no rows.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"),
    )
    kinds = [rows.schema["conv_id"].dataType.simpleString(), *["long"] * 6, "string", "string"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, id_type = None, None, None
        done: list[tuple] = []
        types = [*[pa.int64()] * 6, pa.string(), pa.string()]

        def reported() -> pa.RecordBatch:
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*done), [id_type, *types])]
            return pa.RecordBatch.from_arrays(arrays, ["conv_id", *REPORT])

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or conv_id != current:
                    if conversation is not None:
                        done.append((current, *conversation.report()))
                    current, conversation = conv_id, Conversation()
                conversation.add(*row)
            if done:
                yield reported()
                done.clear()
        if conversation is not None:
            done.append((current, *conversation.report()))
            yield reported()

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repair, ", ".join(f"{n} {k}" for n, k in zip(["conv_id", *REPORT], kinds)))
