"""Repairing the order of roles in conversations with the cheapest edits.

A conversation should be an optional system turn and then pairs of a user's and an
assistant's turn. Each turn is kept (K), deleted (D) or given another role (R), and
empty turns are inserted (I). A Viterbi search keeps the cheapest edits for each role
that could have come last. These survivors form a tree of backpointers: a branch that
no survivor needs is released, and edits on which all survivors agree leave memory at
once. Edits of equal cost are told apart by their letters. Since survivors stay in the
order of their letters, two open suffixes are compared whole by comparing their places.

A conversation is one sequence, so its turns pass through one task, but as a sorted
stream: memory holds the open edits alone, however long a conversation is.

A null role or text counts as empty. Turns without a number come first, and turns of
the same number are ordered by role and text. Columns not named here are ignored, and an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, LEFT_TRUNCATED = 4, 3, 3, 3
#: The role to give after each last role; "" stands for no turn yet.
_NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
_ROLES = {"u": "user", "a": "assistant"}
_PAIRS = {"su", "ua", "au"}
#: (this last role, that one): what it costs at most to go on from that one instead.
_CATCH_UP = {("", "a"): 4, ("", "u"): 7, ("s", "a"): 0, ("s", "u"): 3, ("u", "a"): 3, ("a", "u"): 3}
#: Inserted turns that complete a conversation after its last role.
_CLOSING = {"": "", "s": "II", "u": "I", "a": ""}

#: Edits, and characters of text, that one part of a repaired conversation holds at most.
PART_EDITS, PART_CHARS = 1000, 1 << 20

_REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           "cost bigint, sha256 string")


@cache
def _step(survivors: tuple, initial: str, fault: str) -> tuple[tuple, tuple, int]:
    """Survivors after one more turn, what each adds to which earlier one, and the cost of all.

    Survivors are ``(last role, cost above the cheapest)`` in the order of their letters.
    """
    best: dict[str, tuple[int, int, str]] = {}
    for place, (last, cost) in enumerate(survivors):
        for inserted in ("", "I", "II"):
            if inserted:
                last, cost = _NEXT[last], cost + INSERT
            moves = [(last, DELETE, "D")]
            if fault in ("", "truncated"):
                left = LEFT_TRUNCATED if fault else 0
                moves.append((_NEXT[last], REROLE + left, "R"))
                if initial == _NEXT[last] or (initial == "s" and not last):
                    moves.append((initial, left, "K"))
            for role, price, letter in moves:
                option = (cost + price, place, inserted + letter)
                best[role] = min(best.get(role, option), option)
    # One that stays dearer than another whatever follows can't win, nor tie.
    kept = {role: option for role, option in best.items()
            if not any(option[0] > other[0] + _CATCH_UP.get((role, instead), option[0])
                       for instead, other in best.items())}
    least = min(cost for cost, _, _ in kept.values())
    ordered = sorted(kept.items(), key=lambda item: item[1][1:])
    return (tuple((role, cost - least) for role, (cost, _, _) in ordered),
            tuple((place, letters) for _, (_, place, letters) in ordered), least)


class _Edit:
    """A node of the backpointer tree; it lives while edits after it need it."""

    __slots__ = ("before", "letters", "turn", "after")

    def __init__(self, before: _Edit | None, letters: str, turn: tuple[str, str] | None):
        self.before, self.letters, self.turn, self.after = before, letters, turn, []

    def release(self) -> None:
        node = self
        while node.before and not node.after:
            node.before.after.remove(node)
            node = node.before


def cheapest_edits(turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple[str, tuple | None, int]]:
    """Edits of one conversation as soon as they are certain: ``(letters, turn, cost)``.

    ``turns`` are ``(role, text, fault)``. The letters belong to the turn; those of the last
    item, without a turn, close the conversation, and it alone has the cost of all edits.
    """
    root = _Edit(None, "", None)
    survivors, nodes, total = (("", 0),), [root], 0
    for role, text, fault in turns:
        survivors, steps, least = _step(survivors, role[:1], fault)
        total += least
        grown = []
        for place, letters in steps:
            grown.append(_Edit(nodes[place], letters, (role, text)))
            nodes[place].after.append(grown[-1])
        for node in nodes:
            node.release()
        nodes = grown
        while len(root.after) == 1:
            root = root.after[0]
            root.before = None
            yield root.letters, root.turn, 0
    cost, place, closing = min((cost + INSERT * len(_CLOSING[last]), place, _CLOSING[last])
                               for place, (last, cost) in enumerate(survivors))
    node, path = nodes[place], []
    while node is not root:
        path.append(node)
        node = node.before
    for node in reversed(path):
        yield node.letters, node.turn, 0
    yield closing, None, total + cost


class _Numbers:
    """Counts over one conversation's turns as they pass."""

    def __init__(self):
        self.first = self.last = None
        self.different = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.initial = None

    def see(self, number: int | None, role: str, fault: str) -> None:
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last = number
            self.different += 1
        if fault:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in _PAIRS:
            self.illegal += 1
        self.initial = role[:1]

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.different if self.different else 0


def _parts(rows: Iterator[tuple]) -> Iterator[dict]:
    """Parts of repaired conversations from sorted ``(conv_id, number, role, text, fault)``."""
    row = next(rows, None)
    while row is not None:
        conversation, numbers = row[0], _Numbers()

        def turns() -> Iterator[tuple[str, str, str]]:
            nonlocal row
            while row is not None and row[0] == conversation:
                numbers.see(row[1], row[2], row[4])
                yield row[2:]
                row = next(rows, None)

        part = number = 0
        digest, edits, repaired, chars, last = sha256(), [], [], 0, ""
        for letters, turn, cost in cheapest_edits(turns()):
            edits.append(letters)
            for letter in letters:
                if letter == "D":
                    continue
                role, text = ("", "") if letter == "I" else turn
                if letter != "K":
                    role = _ROLES[_NEXT[last]]
                last = role[:1]
                digest.update(f"{chr(10) if number else ''}{role}:{text}".encode())
                number += 1
                repaired.append({"role": role, "text": text})
                chars += len(text)
            if turn is None or len(edits) >= PART_EDITS or chars >= PART_CHARS:
                report = None if turn else {
                    "gaps": numbers.gaps, **numbers.faults, "illegal": numbers.illegal,
                    "cost": cost, "sha256": digest.hexdigest()}
                yield {"conv_id": conversation, "part": part, "edits": "".join(edits),
                       "turns": repaired, "report": report}
                part, edits, repaired, chars = part + 1, [], [], 0


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Repaired conversations in parts: ``conv_id, part, edits, turns, report``.

    A conversation's parts, by number, list its edits and the turns they leave. Its last part
    has the report: the numbers missing between its turns; blank, repeated and truncated turns
    (the first that applies); neighbours whose roles can't follow each other; the cost of the
    edits; and the SHA-256 of the repaired ``role:text`` lines.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), words.alias("text"))
    # Copies are found by their own key, so one long conversation is spread over tasks here.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.row_number().over(earlier) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))
    ordered = (rows.select("conv_id", "turn", "role", "text", fault.alias("fault"))
               .repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text",
                                     F.col("fault") == "duplicate"))
    key = turns.schema[conv_id].dataType
    result = (f"conv_id {key.simpleString()}, part int, edits string, "
              f"turns array<struct<role: string, text: string>>, report struct<{_REPORT}>")
    schema = pa.schema([
        ("part", pa.int32()), ("edits", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("report", pa.struct([(name, pa.string() if name == "sha256" else pa.int64())
                              for name in (c.split()[0] for c in _REPORT.split(", "))]))])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def read() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0)
                yield from zip(*(column.to_pylist() for column in batch.columns))

        ready, size = [], 0
        for part in _parts(read()):
            ready.append(part)
            size += len(part["edits"]) + 1
            if size >= PART_EDITS:
                yield pa.RecordBatch.from_pylist(ready, pa.schema([kind, *schema]))
                ready, size = [], 0
        if ready:
            yield pa.RecordBatch.from_pylist(ready, pa.schema([kind, *schema]))

    return ordered.mapInArrow(repair, result)


def repair_reports(parts: DataFrame) -> DataFrame:
    """One row for each conversation: its report, and all its edits as ``audit``."""
    pieces = F.array_sort(F.collect_list(F.struct("part", "edits")))
    found = parts.groupBy("conv_id").agg(pieces.edits.alias("edits"),
                                         F.max("report").alias("report"))
    return found.select("conv_id", F.array_join("edits", "").alias("audit"), "report.*")
