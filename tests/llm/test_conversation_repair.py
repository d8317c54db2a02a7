"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from tessera.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, fault string"


def _made_up_turns(seed=7):
    rng = random.Random(seed)
    rows = []
    for conv in [*range(120), None]:
        for turn in range(rng.choice([1, 2, 3, 5, 6, 9])):
            text = rng.choice(["Yes.", "No?", "cut off", "Well, ", "", " \t\n", None, f"Turn {turn}!", "é. \n"])
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            rows.append((conv, rng.choice([turn, turn + 3, None]), role, text, "clash", "clash"))
    return rows


def _expected(rows):
    """What the report says of one conversation's turns, by trying all edits."""
    seen, turns, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end[0] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, text, fault))
        if fault:
            counts[fault] += 1

    @cache
    def best(at, written):
        """(cost, letters, lines) from a turn on; at most two inserted turns in a row pay off."""
        options = []
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", written):
            return 0, "", ()
        if not re.fullmatch("s?(ua)*(ua?)?", written) or len(written) > 2 * len(turns) + 4:
            return 10**9, "", ()
        for role in ("user", "assistant"):
            cost, letters, lines = best(at, written + role[0])
            options.append((cost + 3, "I" + letters, (f"{role}:", *lines)))
        if at < len(turns):
            role, text, fault = turns[at]
            cost, letters, lines = best(at + 1, written)
            options.append((cost + 4, "D" + letters, lines))
            if fault not in ("blank", "duplicate"):
                for new, price, letter in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                    cost, letters, lines = best(at + 1, written + new[:1])
                    options.append((cost + price + 3 * (fault == "truncated"), letter + letters, (f"{new}:{text}", *lines)))
        return min(options)

    cost, letters, lines = best(0, "")
    numbers = {turn for turn, _, _ in rows if turn is not None}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts.values(),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _order(row):
    turn, role, text = row
    digest = hashlib.sha256(f"{len(role)}:{role}:{text}".encode()).digest()
    return turn is not None, turn or 0, role, digest


def test_report_equals_a_search_over_all_edits(spark):
    rows = _made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*range(121), None, None]], "conv_id bigint")
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert len(got) == 122
    for conv in got:
        mine = sorted(((t, " " if r is None else r, " " if x is None else x)
                       for c, t, r, x, *_ in rows if c == conv), key=_order)
        assert got[conv] == _expected(mine), (conv, mine)


def test_edits_keep_every_turn_in_place(spark):
    turns = spark.createDataFrame([(1, 2, "assistant", "Fine.", "", ""), (1, 1, "user", "How are you?", "", ""),
                                   (1, 3, "assistant", "Fine.", "", ""), (1, 4, "user", "And", "", "")], SCHEMA)
    assert [tuple(r) for r in repair_conversations(turns).orderBy("place").collect()] == [
        (1, 0, 1, "user", None, "K", "user", "How are you?"), (1, 1, 2, "assistant", None, "K", "assistant", "Fine."),
        (1, 2, 3, "assistant", "duplicate", "D", None, None), (1, 3, 4, "user", "truncated", "D", None, None)]


def test_a_very_long_conversation(spark):
    long = spark.range(0, 60_001).selectExpr(
        "5L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('Turn ', id, repeat(' word', if(id = 7, 200000, 1)), '.') AS text")
    row = repair_report(long, long).collect()[0]
    assert row.cost == 3 and len(row.audit) == 60_002 and row.illegal == 0


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "", "", "")]])
def test_nothing_to_keep(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    assert repair_conversations(turns).where("edit != 'D'").count() == 0
    report = repair_report(turns, spark.createDataFrame([(1,)], "conv_id bigint")).collect()
    assert [r.repaired_sha256 for r in report] == [hashlib.sha256(b"").hexdigest()]
    assert repair_report(turns, spark.createDataFrame([], "conv_id bigint")).count() == 0
