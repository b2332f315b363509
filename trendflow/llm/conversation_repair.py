"""Repair the turn structure of conversations with the fewest edits, in one pass over rows sorted by turn.

A whole conversation reads: at most one system turn first, then user and assistant in
turn, ending with the assistant; or it is empty. Rows may be kept, given the other role or
deleted, and empty turns inserted. A dynamic program finds the cheapest edits. Its state is
small and passes from one Arrow batch to the next, so a conversation may span any number of
batches; what must wait for the conversation's end goes to a spill file once it is large.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What the edits cost. A truncated row adds one more unless it is deleted.
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Memory for the backpointers, and for the rows, of a conversation in progress; more goes to disk.
SPILL_BYTES = 4 << 20
OUT_ROWS = 5_000

# What the repaired turns so far are: none, a system turn, or ending with user or assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# The state after one inserted or renamed turn.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Inserted turns that complete a conversation, by its last state.
MISSING = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

EDITS = "conv_id string, step long, edit string, turn string, old_role string, role string, text string, fault string"
FAULTS = ("blank", "duplicate", "truncated")
SUMMARY = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def with_faults(rows: DataFrame) -> DataFrame:
    """``rows`` (conv_id, turn, role, text) with the first fault of each: blank, duplicate, truncated or null.

    Blank texts have nothing but white space, duplicates an earlier row's role and text, and truncated
    texts end in another sign than ``.``, ``!`` or ``?``. Every conversation lies in one partition.
    """
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    whole = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return rows.repartition("conv_id").withColumn("fault", F.when(blank, "blank").when(earlier, "duplicate").when(~whole, "truncated"))


def turn_order() -> list[Column]:
    """Rows of a conversation by turn, those without one first; equal turns by role and text."""
    return [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]


class Repair:
    """The cheapest edits of one conversation, row by row; of equally cheap ones those whose initials come first in ASCII."""

    def __init__(self) -> None:
        # For each state its cost and the rank of its edits' initials among those of all states.
        self._states = {EMPTY: (0, 0)}
        self._back = SpooledTemporaryFile(max_size=SPILL_BYTES)
        self._rows = 0

    def add(self, role: str, fault: str | None) -> None:
        """Take the next row."""
        best: dict[int, tuple] = {}
        must_go, extra = fault in ("blank", "duplicate"), TRUNCATED * (fault == "truncated")
        for state, (cost, rank) in self._states.items():
            at = state
            for inserted in range(3):
                edits = [("D", at, DELETE)]
                if not must_go:
                    if (at, role[:1]) in KEPT:
                        edits.append(("K", KEPT[at, role[:1]], extra))
                    edits.append(("R", NEXT[at], RENAME + extra))
                for edit, to, price in edits:
                    found = (cost + INSERT * inserted + price, rank, "I" * inserted + edit, state)
                    if to not in best or found < best[to]:
                        best[to] = found
                at = NEXT[at]
        # No list of initials begins another, since each ends with a row's edit: ranks decide.
        ranks = {key: k for k, key in enumerate(sorted({x[1:3] for x in best.values()}))}
        self._states = {to: (x[0], ranks[x[1:3]]) for to, x in best.items()}
        self._back.write(bytes((best[to][3] << 4 | (len(best[to][2]) - 1) << 2 | "DKR".index(best[to][2][-1])) if to in best else 255 for to in range(4)))
        self._rows += 1

    def finish(self) -> tuple[int, Iterator[tuple[int, str]]]:
        """The cost of all edits, and for each row how many turns to insert before it and its edit; last, the turns to insert at the end."""
        cost, _, last = min((cost + INSERT * MISSING[state], rank, state) for state, (cost, rank) in self._states.items())
        return cost, self._path(last)

    def _path(self, state: int) -> Iterator[tuple[int, str]]:
        # The backpointers are read from the end, and each row's step is written over them.
        ends = MISSING[state]
        block = 1 << 16
        for first in reversed(range(0, self._rows, block)):
            self._back.seek(4 * first)
            steps = bytearray(self._back.read(4 * min(block, self._rows - first)))
            for at in range(len(steps) - 4, -1, -4):
                steps[at] = steps[at + state]
                state = steps[at] >> 4
            self._back.seek(4 * first)
            self._back.write(steps)
        for first in range(0, self._rows, block):
            self._back.seek(4 * first)
            for step in self._back.read(4 * min(block, self._rows - first))[::4]:
                yield step >> 2 & 3, "DKR"[step & 3]
        self._back.close()
        yield ends, ""


class _Rows:
    """The rows of a conversation in progress, in memory or, beyond ``SPILL_BYTES``, on disk."""

    def __init__(self) -> None:
        self._file = SpooledTemporaryFile(max_size=SPILL_BYTES)

    def add(self, row: tuple) -> None:
        pickle.dump(row, self._file)

    def __iter__(self) -> Iterator[tuple]:
        self._file.seek(0)
        while True:
            try:
                yield pickle.load(self._file)
            except EOFError:
                self._file.close()
                return


def _edits(rows: _Rows, path: Iterator[tuple[int, str]]) -> Iterator[tuple]:
    """Each edit of a conversation in order, as (edit, turn, old role, role, text, fault)."""
    state, rows = EMPTY, iter(rows)
    for inserted, edit in path:
        for _ in range(inserted):
            state = NEXT[state]
            yield "I", None, None, NAMES[state], "", None
        turn, role, text, fault = next(rows, (None,) * 4)
        if edit == "D":
            yield "D", turn, role, None, text, fault
        elif edit == "K":
            state = KEPT[state, role[:1]]
            yield "K", turn, role, role, text, fault
        elif edit == "R":
            state = NEXT[state]
            yield "R", turn, role, NAMES[state], text, fault


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, int, Iterator[tuple]]]:
    """Each conversation's id, cost and edits; batches come sorted, and may end anywhere in a conversation."""
    current, repair, rows = None, None, None
    for batch in batches:
        for conv_id, *row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
            if repair is None or conv_id != current:
                if repair is not None:
                    cost, path = repair.finish()
                    yield current, cost, _edits(rows, path)
                current, repair, rows = conv_id, Repair(), _Rows()
            repair.add(row[1], row[3])
            rows.add(tuple(row))
    if repair is not None:
        cost, path = repair.finish()
        yield current, cost, _edits(rows, path)


def _edit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in EDITS.split(", ")]
    out, size = [], 0
    for conv_id, _, edits in _conversations(batches):
        for step, edit in enumerate(edits):
            out.append((conv_id, step, *edit))
            size += 1 + len(edit[4]) // 1000
            if size >= OUT_ROWS:
                yield pd.DataFrame(out, columns=names)
                out, size = [], 0
    yield pd.DataFrame(out, columns=names)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in SUMMARY.split(", ")]
    out, size = [], 0
    for conv_id, cost, edits in _conversations(batches):
        faults, audit, digest = dict.fromkeys(FAULTS, 0), bytearray(), hashlib.sha256()
        illegal, turns, first, last, before, started = 0, 0, None, None, None, False
        for edit, turn, old_role, role, text, fault in edits:
            audit += edit.encode()
            if role is not None:
                digest.update(f"{chr(10) * started}{role}:{text}".encode())
                started = True
            if edit == "I":
                continue
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None and turn != last:
                turns, last = turns + 1, turn
                first = turn if first is None else first
        gaps = 0 if first is None else int(last) - int(first) + 1 - turns
        out.append((conv_id, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()))
        size += 1 + len(audit) // 1000
        if size >= OUT_ROWS:
            yield pd.DataFrame(out, columns=names)
            out, size = [], 0
    yield pd.DataFrame(out, columns=names)


def _sorted_rows(rows: DataFrame) -> DataFrame:
    known = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    ordered = with_faults(known).sortWithinPartitions(*turn_order())
    # As text, so that pandas does not turn whole numbers with nulls among them into fractions.
    return ordered.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("string").alias("turn"), "role", "text", "fault")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``rows`` (conv_id, turn, role, text), in order by ``step``.

    ``edit`` is K (kept), R (given the other role), D (deleted) or I (inserted); the rows with a
    ``role`` are the repaired conversation, those deleted have only an ``old_role``. ``fault`` names
    what was wrong with the row: blank, duplicate or truncated. Blank and duplicate rows are always deleted.

    A null role or text counts as one space. Rows without a turn come first, equal turns by role and text; rows
    without a conv_id are a conversation of their own. A conversation of which nothing stays has
    only deleted rows. Other columns are ignored.
    """
    made = _sorted_rows(rows).mapInPandas(_edit_rows, EDITS)
    return made.withColumns({"conv_id": F.col("conv_id").cast(rows.schema["conv_id"].dataType), "turn": F.col("turn").cast("long")})


def summarise_repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows``: its faults, the cost and initials of its edits, and a digest of what it becomes.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours whose
    roles may not follow one another. Rows are read as in ``repair_conversations``.
    """
    made = _sorted_rows(rows).mapInPandas(_summaries, SUMMARY)
    return made.withColumn("conv_id", F.col("conv_id").cast(rows.schema["conv_id"].dataType))
