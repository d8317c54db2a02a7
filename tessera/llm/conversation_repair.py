"""Cheapest repair of conversations whose turns were lost, repeated or mixed up.

A repaired conversation is empty, or starts with at most one system turn and
then alternates user and assistant, ending with the assistant.  Turns are
kept, given another role, deleted, or inserted without text.

What the rest of a conversation costs depends on the role that may come next,
so it is a vector of four costs, one per ``STATES`` entry.  Less its minimum,
that vector takes few values.  Tables hold, for each of them and each block of
``BLOCK`` turns, the vector before the block, so that a conversation is solved
from its end with one lookup a block.  Blocks are then opened from the start,
where the first letter in the alphabet decides between equal costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = frozenset(".!?")
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}  # delete, insert, keep, give another role
TRUNCATED = 3  # for each truncated turn that stays
BLOCK = 4

# What was written last: nothing, a system turn, a user turn, an assistant turn.
STATES = ("", "s", "u", "a")
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WRITTEN = (2, 2, 3, 2)  # the state after an inserted turn or one with a new role
_AT_END = (0, 6, 3, 0)
# Kinds of turns: one that must go, else its role's initial and whether it is truncated.
_KINDS = [None] + [(initial, late) for late in (0, TRUNCATED) for initial in ("s", "u", "a", "")]
_KIND = {kind: k for k, kind in enumerate(_KINDS)}

_EDIT_ROWS = pa.schema([
    ("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()),
    ("fault", pa.string()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_REPORT_ROWS = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("repaired_sha256", pa.string())])
_BATCH_CHARS = 8_000_000


def _choices(kind: int, state: int, after: tuple) -> Iterator[tuple[str, int, int]]:
    """(letter, cost to the end, next state) of what can be done with a turn."""
    yield "D", COSTS["D"] + after[state], state
    if kind:
        initial, late = _KINDS[kind]
        if (kept := _KEPT.get((state, initial))) is not None:
            yield "K", COSTS["K"] + late + after[kept], kept
        new = _WRITTEN[state]
        yield "R", COSTS["R"] + late + after[new], new


def _before(kind: int, after: tuple) -> tuple:
    """The cost from every state with one more turn ahead."""
    costs = [min(cost for _, cost, _ in _choices(kind, state, after)) for state in range(4)]
    for _ in range(2):  # more than two inserted turns in a row lead back to a state
        costs = [min(c, COSTS["I"] + costs[_WRITTEN[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@cache
def _tables() -> tuple[list[tuple], np.ndarray]:
    """The vectors that occur, less their minimum, and by vector and block of
    kinds the number of the vector before the block."""
    vectors, steps = [_AT_END], []
    for vector in vectors:  # grows while it is read
        steps.append([])
        for kind in range(len(_KINDS)):
            costs = _before(kind, vector)
            reduced = tuple(c - min(costs) for c in costs)
            if reduced not in vectors:
                vectors.append(reduced)
            steps[-1].append(vectors.index(reduced))
    one = before = np.array(steps)
    for _ in range(BLOCK - 1):  # put one more turn in front of each block
        before = one[before].transpose(0, 2, 1).reshape(len(one), -1)
    return vectors, before


@lru_cache(maxsize=1 << 16)
def _open(kinds: bytes, after: tuple, state: int) -> tuple[str, int]:
    """The least letters among the cheapest edits of a block that is entered
    in ``state``, and the state behind it."""
    vectors = [after]
    for kind in reversed(kinds):
        vectors.append(_before(kind, vectors[-1]))
    letters = []
    for kind in kinds:
        here, after = vectors.pop(), vectors[-1]
        while True:
            options = [*_choices(kind, state, after), ("I", COSTS["I"] + here[_WRITTEN[state]], _WRITTEN[state])]
            letter, _, new = min(o for o in options if o[1] == here[state])
            letters.append(letter)
            state = new
            if letter != "I":
                break
    return "".join(letters), state


def cheapest_edits(kinds: bytes) -> str:
    """The letters of the cheapest edits of a conversation, the first in the
    alphabet among equals, from the kinds of its turns."""
    vectors, before = _tables()
    lead = len(kinds) % BLOCK
    codes = np.frombuffer(kinds, np.uint8)[lead:].reshape(-1, BLOCK) @ len(_KINDS) ** np.arange(BLOCK)[::-1]
    borders = [0]
    for code in codes[::-1].tolist():
        borders.append(before[borders[-1], code])
    letters, state = _open(kinds[:lead], vectors[borders.pop()], 0)
    found = [letters]
    for at in range(lead, len(kinds), BLOCK):
        letters, state = _open(kinds[at:at + BLOCK], vectors[borders.pop()], state)
        found.append(letters)
    return "".join(found) + "I" * (_AT_END[state] // COSTS["I"])


def _fault(last: str, digest: bytes, seen: set[bytes]) -> str | None:
    if not last:
        return "blank"
    if digest in seen:
        return "duplicate"
    return None if last in SENTENCE_ENDS else "truncated"


def _record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1] or "")
        if size > _BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _edit_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of conversations whose turns come twice in order: first
    without their texts, to find the edits, then with them."""
    faults, kinds, solved = [], bytearray(), True
    for conv, with_text, turn, role, digest, last, text in rows:
        if not with_text:
            if solved:
                faults, kinds, seen, solved = [], bytearray(), set(), False
            fault = _fault(last, digest, seen)
            seen.add(digest)
            initial = role[:1] if role[:1] in STATES else ""
            faults.append(fault)
            kinds.append(0 if fault in ("blank", "duplicate") else _KIND[initial, TRUNCATED if fault else 0])
            continue
        if not solved:
            edits, solved, state, place, row = cheapest_edits(bytes(kinds)), True, 0, 0, 0
        while True:
            edit = edits[place]
            if edit in "IR":
                state = _WRITTEN[state]
                new_role = "assistant" if STATES[state] == "a" else "user"
            elif edit == "K":
                state, new_role = _KEPT[state, role[:1]], role
            if edit == "I":
                yield conv, place, None, None, None, edit, new_role, ""
            elif edit == "D":
                yield conv, place, turn, role, faults[row], edit, None, None
            else:
                yield conv, place, turn, role, faults[row], edit, new_role, text
            place += 1
            row += edit != "I"
            if edit != "I" and row < len(faults) or place == len(edits):
                break


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per edit: ``conv_id``, ``place`` (its number in the
    conversation), ``turn`` and ``old_role`` of the turn (NULL for an inserted
    one), ``fault`` (blank, duplicate, truncated or NULL), ``edit`` (K, R, D or
    I), and the resulting ``role`` and ``text`` (NULL for a deleted turn).

    Turns are taken by number, NULLs first, and those of one number by role.
    A NULL role or text counts as one space.  Blank turns and repetitions of a
    role and text always go.  Turns without a conversation are a conversation.
    No turns give no rows.

    A conversation is read in one task as a stream: of earlier turns it holds
    a few dozen bytes each, never their texts.  Its rows follow each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(" "))
    role = F.coalesce(F.col(role_col), F.lit(" "))
    rows = turns.select(F.col(conv_col).cast("bigint").alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"),
                        role.alias("role"), text.alias("text"))
    ends = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    twice = F.explode(F.array(F.struct(F.lit(False).alias("with_text"), F.lit(None).cast("string").alias("text")),
                              F.struct(F.lit(True).alias("with_text"), F.col("text").alias("text"))))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    ordered = (rows.select("conv_id", "turn", "role", digest.alias("digest"), ends.alias("last"), twice.alias("t"))
                   .select("conv_id", "t.with_text", "turn", "role", "digest", "last", "t.text")
                   .repartition("conv_id")
                   .sortWithinPartitions("conv_id", "with_text", "turn", "role", "digest"))
    return ordered.mapInArrow(
        lambda batches: _record_batches(_edit_rows(_rows(batches)), _EDIT_ROWS),
        "conv_id bigint, place bigint, turn bigint, old_role string, fault string, edit string, role string, text string")


def _report_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    report = None
    for conv, place, turn, old_role, fault, edit, role, text in rows:
        if place == 0:
            if report:
                yield report.row()
            report = _Report(conv)
        report.add(turn, old_role, fault, edit, role, text)
    if report:
        yield report.row()


class _Report:
    """Sums over the edits of one conversation, in order."""

    def __init__(self, conv: int | None):
        self.conv, self.faults, self.illegal, self.cost = conv, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.first = self.last = self.before = None
        self.numbers, self.letters, self.digest, self.empty = 0, [], hashlib.sha256(), True

    def add(self, turn, old_role, fault, edit, role, text) -> None:
        self.letters.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.numbers += 1
            if self.before is not None:
                self.illegal += self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters),
                self.digest.hexdigest())


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: what was wrong with its
    ``turns`` (``gaps`` in their numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` neighbours), the ``cost`` and letters
    (``audit``) of its repair, and the SHA-256 of the repaired ``role:text``
    lines.  A conversation without turns has zeros and nothing to repair."""
    report = repair_conversations(turns).mapInArrow(
        lambda batches: _record_batches(_report_rows(_rows(batches)), _REPORT_ROWS),
        "found_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
        "cost bigint, audit string, repaired_sha256 string")
    ids = conversations.select("conv_id").distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.join(report, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
