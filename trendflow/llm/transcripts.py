"""Recover speakers from raw transcripts by a hidden Markov model, and render the turns in one form."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendflow.session import materialize

ROLES = ("system", "user", "assistant")
#: Names before a colon or similar sign that mark a speaker.
NAMES = {"system": ("system", "sys", "instructions"), "user": ("user", "human", "customer", "q", "me"), "assistant": ("assistant", "ai", "bot", "agent", "a")}
MARKER = r"^\s*[\[<(*#]*\s*([A-Za-z]{1,12})\s*[\])*]*\s*[:>\]|]+\**\s*"
#: Lines of a transcript that one task decodes at a time.
BLOCK_LINES = 1000
OBSERVATIONS = 5 * 4
#: What comes before a transcript's first line, next to the six states.
OUTSIDE = 6


def observation(line: str) -> Column:
    """A line's features as one number: its speaker marker, whether it ends in a question mark, whether it is long."""
    name = F.lower(F.regexp_extract(F.coalesce(line, F.lit("")), MARKER, 1))
    marker = F.when(name == "", 0)
    for k, role in enumerate(ROLES, 1):
        marker = marker.when(name.isin(*NAMES[role]), k)
    asks = F.coalesce(F.col(line).rlike(r"\?\s*$"), F.lit(False)).cast("int")
    return marker.otherwise(4) * 4 + asks * 2 + F.coalesce(F.length(line) > 120, F.lit(False)).cast("int")


@dataclass(frozen=True)
class SpeakerModel:
    """Log probabilities. State 2r begins a turn of role r, state 2r + 1 goes on with it."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def fit_speakers(lines: DataFrame) -> SpeakerModel:
    """Count on ``lines`` (conv_id, turn, line_in_turn, role, line) how roles follow each other and how their lines look; counts start at one."""
    seen = lines.filter(F.col("role").isin(*ROLES)).select("conv_id", "turn", "role", (F.col("line_in_turn") == 0).alias("begins"), observation("line").alias("seen"))
    emit, follow, start = np.ones((6, OBSERVATIONS)), np.ones((3, 3)), np.ones(3)
    for r in seen.groupBy("role", "begins", "seen").count().collect():
        emit[2 * ROLES.index(r.role) + (not r.begins), r.seen] += r["count"]
    firsts = seen.filter("begins").select("conv_id", "turn", "role")
    later = firsts.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("role").alias("next"))
    for r in firsts.join(later, ["conv_id", "turn"]).groupBy("role", "next").count().collect():
        follow[ROLES.index(r.role), ROLES.index(r.next)] += r["count"]
    for r in firsts.filter("turn = 0").groupBy("role").count().collect():
        start[ROLES.index(r.role)] += r["count"]
    begins, goes_on = emit[0::2].sum(1), emit[1::2].sum(1)
    stay = goes_on / (begins + goes_on)
    step = np.zeros((6, 6))
    for state in range(6):
        step[state, 0::2] = (1 - stay[state // 2]) * follow[state // 2] / follow[state // 2].sum()
        step[state, state // 2 * 2 + 1] = stay[state // 2]
    with np.errstate(divide="ignore"):
        return SpeakerModel(np.log(np.stack([start / start.sum(), np.zeros(3)], 1).ravel()), np.log(step), np.log(emit / emit.sum(1, keepdims=True)))


def _order(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequences from the longest to the shortest, where each starts, and how many have a line at each step."""
    order = np.argsort(-counts, kind="stable")
    running = np.cumsum(np.bincount(counts)[::-1])[::-1][1:]
    return order, (np.cumsum(counts) - counts)[order], running.tolist()


def _walk(model: SpeakerModel, seen: np.ndarray, counts: np.ndarray, ways_in: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best scores of ending in each state, and the states before each line, for many blocks of lines side by side.

    ``seen`` holds the blocks' lines one after another, ``counts`` how many each has, and
    ``ways_in`` a row of states before each block, ``OUTSIDE`` for a transcript's start.
    """
    enter, emit = np.vstack([model.step, model.start]), model.emit.T
    order, first, running = _order(counts)
    score = enter[ways_in[order]]
    back = np.zeros((len(seen), 6), np.int8) if ways_in.shape[1] == 1 else np.zeros(0, np.int8)
    for t, n in enumerate(running):
        at = first[:n] + t
        if t:
            ways = score[:n, :, :, None] + model.step
            if len(back):
                back[at] = ways[:, 0].argmax(1)
            score[:n] = ways.max(2)
        score[:n] += emit[seen[at]][:, None]
    scores = np.empty_like(score)
    scores[order] = score
    return scores, back


def _flat(sequences: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences.to_list()), sequences.map(len).to_numpy()


def speaker_lines(lines: DataFrame, model: SpeakerModel) -> DataFrame:
    """The most likely role of every line of ``lines`` (conv_id, line_no, line): adds role and begins (a turn).

    Viterbi's algorithm, exact for transcripts of any length: each block of lines is first
    reduced to the best score between any two states, a transcript's blocks are then chained by
    those scores, and each block is decoded between the states that the chain gives it. Tasks
    work on many blocks at once and get a small number for each line, not its text.
    """
    @F.pandas_udf("array<double>")
    def reduce(seen: pd.Series) -> pd.Series:
        values, counts = _flat(seen)
        scores, _ = _walk(model, values, counts, np.tile(np.arange(OUTSIDE + 1), (len(counts), 1)))
        return pd.Series(list(scores.reshape(len(counts), -1)))

    @F.pandas_udf("array<int>")
    def chain(scores: pd.Series) -> pd.Series:
        chained = []
        for blocks in scores:
            blocks = np.asarray(blocks).reshape(-1, OUTSIDE + 1, 6)
            score, ways = blocks[0, OUTSIDE], []
            for own in blocks[1:, :OUTSIDE]:
                through = score[:, None] + own
                ways.append(through.argmax(0))
                score = through.max(0)
            states = [int(score.argmax())]
            for way in reversed(ways):
                states.append(int(way[states[-1]]))
            chained.append([OUTSIDE, *reversed(states)])
        return pd.Series(chained)

    @F.pandas_udf("array<int>")
    def decode(seen: pd.Series, way_in: pd.Series, way_out: pd.Series) -> pd.Series:
        values, counts = _flat(seen)
        _, back = _walk(model, values, counts, way_in.to_numpy()[:, None])
        order, first, running = _order(counts)
        state, states = way_out.to_numpy()[order], np.zeros(len(values), np.int32)
        for t in range(len(running) - 1, -1, -1):
            at = first[:running[t]] + t
            states[at] = state[:len(at)]
            state[:len(at)] = back[at, state[:len(at)]]
        return pd.Series(np.split(states, np.cumsum(counts)[:-1]))

    numbered = lines.select("conv_id", "line_no", "line", observation("line").alias("seen"), F.floor(F.col("line_no") / BLOCK_LINES).alias("block"))
    # Both orders are by line_no, then seen, so that states meet their lines by place.
    blocks = numbered.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("line_no", "seen"))).alias("all")).select("conv_id", "block", F.col("all.seen").alias("seen"))
    scores = blocks.select("conv_id", F.struct("block", reduce("seen").alias("score")).alias("x")).groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("all"))
    chained = scores.select("conv_id", F.col("all.block").alias("blocks"), chain(F.flatten("all.score")).alias("ways"))
    ends = chained.select("conv_id", "ways", F.posexplode("blocks").alias("k", "block")).select("conv_id", "block", F.get("ways", F.col("k")).alias("way_in"), F.get("ways", F.col("k") + 1).alias("way_out"))
    states = materialize(blocks.join(ends, ["conv_id", "block"]).select("conv_id", "block", decode("seen", "way_in", "way_out").alias("states")))

    texts = numbered.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("line_no", "seen", "line"))).alias("all"))
    found = texts.join(states, ["conv_id", "block"]).select("conv_id", "block", F.inline(F.arrays_zip("all", "states")))
    role = F.get(F.array(*map(F.lit, ROLES)), F.floor(F.col("states") / 2).cast("int"))
    return found.select("conv_id", "all.line_no", "all.line", "block", role.alias("role"), (F.col("states") % 2 == 0).alias("begins"))


def chat_turns(lines: DataFrame, model: SpeakerModel) -> DataFrame:
    """The turns of raw transcripts ``lines`` (conv_id, line_no, line): conv_id, first_line, role, text and rendered.

    Speaker markers are taken off a turn's first line; rendered is the turn in one
    canonical form. Null lines count as blank; lines without a conv_id or line_no are left out.
    """
    found = speaker_lines(lines.select("conv_id", F.col("line_no").cast("long").alias("line_no"), F.coalesce("line", F.lit("")).alias("line")).dropna(), model)
    found = found.withColumn("began", F.when(F.col("begins"), F.col("line_no")))
    # A turn may go on in later blocks; which one is carried over by one row for each block.
    ends = found.groupBy("conv_id", "block").agg(F.max("began").alias("last"))
    carried = ends.select("conv_id", "block", F.max("last").over(Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    inside = Window.partitionBy("conv_id", "block").orderBy("line_no")
    placed = found.withColumn("began", F.max("began").over(inside)).join(carried, ["conv_id", "block"]).withColumn("first_line", F.coalesce("began", "before"))
    bare = F.when(F.col("begins"), F.regexp_replace("line", MARKER, "")).otherwise(F.col("line"))
    turns = placed.withColumn("line", bare).groupBy("conv_id", "first_line", "role").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("all"))
    text = F.trim(F.array_join(F.transform("all", lambda x: x["line"]), "\n"))
    return turns.select("conv_id", "first_line", "role", text.alias("text")).withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n")))
