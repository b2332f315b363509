"""Conversation repair agrees with a search over all edits. The chat turns are made up and damaged on purpose."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from trendflow.llm import conversation_repair as CR

ROWS = "conv_id long, turn long, role string, text string"
WHOLE = re.compile(r"(s?(ua)+)?")


def _sorted(rows):
    return sorted(((t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def _search(rows, faults):
    """The cheapest edits by best-first search over (cost, initials), without the state machine under test."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, initials, out = heapq.heappop(queue)
        if at == len(rows) and WHOLE.fullmatch(initials):
            return cost, audit, "\n".join(out)
        if len(audit) > 2 * len(rows) + 2 or not re.fullmatch(r"s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, initials + role[0], (*out, role + ":")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, initials, out))
            if faults[at] in (None, "truncated"):
                extra = faults[at] == "truncated"
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, initials + role[0], (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, initials + new[0], (*out, f"{new}:{text}")))


def _expected(rows):
    rows = _sorted(rows)
    faults = _faults(rows)
    cost, audit, repaired = _search(rows, faults)
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(x) for x in CR.FAULTS), illegal, cost, audit, hashlib.sha256(repaired.encode()).hexdigest())


def _made_up(seed: int, conversations: int) -> list[tuple]:
    pick = random.Random(seed)
    return [(c, pick.choice([None, *range(6)]), pick.choice(["user", "assistant", "assistant", "user", "system", None]), pick.choice(["Yes.", "No!", "Why?\n", "and then", "", " \t", None, f"Item {pick.randrange(9)}."]))
            for c in range(conversations) for _ in range(pick.randrange(1, 8))]


def test_cheapest_edits(spark, monkeypatch):
    rows = _made_up(1, 150)
    df = spark.createDataFrame(rows, ROWS).selectExpr("*", "1 as cost", "'x' as edit")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")  # conversations span batches
    try:
        got = {r.conv_id: tuple(r)[1:] for r in CR.summarise_repairs(df).collect()}
        edits = CR.repair_conversations(df).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {c: _expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    for c, summary in got.items():
        own = sorted((e for e in edits if e.conv_id == c), key=lambda e: e.step)
        assert "".join(e.edit for e in own) == summary[-2]
        text = "\n".join(f"{e.role}:{e.text}" for e in own if e.role is not None)
        assert hashlib.sha256(text.encode()).hexdigest() == summary[-1]


def test_long_conversation_spills(spark):
    # Far more than stays in memory: 40,000 rows with four bytes of backpointers and 200 letters each.
    rows = spark.range(40_000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, repeat(' word', 40), '.') as text")
    kept = CR.summarise_repairs(rows).first()
    assert (kept.audit, kept.cost, kept.gaps) == ("K" * 40_000, 0, 0)
    broken = CR.summarise_repairs(rows.filter("turn not in (0, 20001)")).first()
    assert broken.gaps == 1 and broken.cost == 4 and len(broken.audit) == 40_000 and broken.audit.count("I") == 2


def test_no_rows_and_rows_without_id(spark):
    assert CR.summarise_repairs(spark.createDataFrame([], ROWS)).count() == 0
    assert CR.repair_conversations(spark.createDataFrame([], ROWS)).count() == 0
    got = CR.summarise_repairs(spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (1, None, "user", "")], ROWS)).collect()
    assert {r.conv_id: r.audit for r in got} == {None: "KK", 1: "D"}
