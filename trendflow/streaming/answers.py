"""Streams that follow the answers of each RSVP: what an event's headcount becomes, and who changed their mind.

Spark keeps the state of every RSVP with the query's checkpoint, so a stopped stream takes up
where it was. What a newer answer replaces is taken back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendflow.functions import valid_mtime
from trendflow.operators import decode as D

VERSION = ["mtime_rank", "arrival", "partition", "offset"]
COUNTED = ["event_id", "yes", "no", "people"]

#: How far apart two answers may be to count as a change, and how long after it an answer may arrive.
CHANGE_MS, LATE_MS = 3_600_000, 300_000
DAY_MS = 86_400_000


def rsvp_versions(messages: DataFrame) -> DataFrame:
    """The decoded RSVPs that have an id, with what they answer and their order among versions of the same RSVP.

    The greatest mtime is the newest (unusable ones are older than all others), then the latest arrival, then the stream position.
    """
    rec = F.col("rec")
    yes = F.coalesce(rec["response"] == "yes", F.lit(False))
    return D.decode_lenient(messages, keep=["partition", "offset", "timestamp"]).filter(rec["rsvp_id"].isNotNull()).select(
        rec["rsvp_id"].alias("rsvp_id"), F.when(valid_mtime(rec["mtime"]), rec["mtime"]).otherwise(F.lit(-1)).alias("mtime_rank"),
        F.unix_micros("timestamp").alias("arrival"), "partition", "offset", rec["event"]["event_id"].alias("event_id"),
        yes.cast("long").alias("yes"), F.coalesce(rec["response"] == "no", F.lit(False)).cast("long").alias("no"),
        F.when(yes, 1 + F.coalesce(rec["guests"], F.lit(0))).otherwise(F.lit(0)).alias("people"))


def versions_so_far(messages: DataFrame) -> DataFrame:
    """A stream of each changed RSVP's ``versions`` up to now, as Spark keeps them in its state."""
    arrived = rsvp_versions(messages).withColumn("batch", F.current_timestamp())
    return arrived.groupBy("rsvp_id").agg(F.collect_list(F.struct(*VERSION, *COUNTED, "batch")).alias("versions"))


def headcount_changes(changed: DataFrame) -> DataFrame:
    """What one micro-batch of ``versions_so_far`` changes in each event's RSVPs, yes and no answers and people.

    An RSVP's newest version is added to its event, and what was its newest before this micro-batch is taken back.
    """
    before = F.filter("versions", lambda v: v["batch"] < F.array_max("versions.batch"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.array_max("versions").alias("v")), F.struct(F.lit(-1).alias("sign"), F.array_max(before).alias("v")))
    rows = changed.select(F.inline(signed)).where(F.col("v.event_id").isNotNull())
    return rows.groupBy("v.event_id").agg(F.sum("sign").alias("rsvps"), *(F.sum(F.col("sign") * F.col(f"v.{c}")).alias(c) for c in ("yes", "no", "people")))


def headcounts(changes: DataFrame) -> DataFrame:
    """The present figures of each event that some RSVP names, from the ``headcount_changes`` of all micro-batches."""
    totals = changes.groupBy("event_id").agg(*(F.sum(c).alias(c) for c in ("rsvps", "yes", "no", "people")))
    return totals.where("rsvps > 0").drop("rsvps")


def timely_answers(messages: DataFrame) -> DataFrame:
    """Yes and no answers with an id and a usable mtime that arrived within ``LATE_MS`` of it."""
    rec = F.col("rec")
    rows = D.decode_lenient(messages, keep=["partition", "offset", "timestamp"]).select(
        "partition", "offset", "timestamp", rec["rsvp_id"].alias("rsvp_id"), rec["mtime"].alias("mtime"),
        rec["response"].alias("response"), rec["event"]["event_id"].alias("event_id"))
    in_time = F.unix_micros("timestamp") <= (F.col("mtime") + LATE_MS) * 1000
    # The range is checked first, since far greater numbers would overflow.
    return rows.filter(F.col("rsvp_id").isNotNull() & F.col("response").isin("yes", "no") & F.when(valid_mtime("mtime"), in_time).otherwise(F.lit(False)))


def _changes(answers: Column) -> Column:
    """Each of one RSVP's ``answers`` that differs from the one before it, with that one's mtime and response. Of equal mtimes the last to arrive counts."""
    def with_next(rows: Column, make: Callable[[Column, Column], Column]) -> Column:
        return F.zip_with(rows, F.slice(rows, 2, F.size(rows)), make)

    newest = F.filter(with_next(F.array_sort(answers), lambda a, b: F.struct(a.alias("a"), (b.isNull() | (a["mtime"] != b["mtime"])).alias("last"))), lambda x: x["last"])
    pairs = with_next(F.transform(newest, lambda x: x["a"]), lambda a, b: F.struct(
        b["mtime"].alias("mtime"), b["event_id"].alias("event_id"), b["response"].alias("response"), a["mtime"].alias("previous_mtime"), a["response"].alias("previous_response")))
    return F.filter(pairs, lambda x: (x["response"] != x["previous_response"]) & (x["mtime"] - x["previous_mtime"] <= CHANGE_MS))


def answer_changes(messages: DataFrame, disorder: str = "1 day") -> DataFrame:
    """A stream of answers that differ from the same RSVP's answer just before, at most ``CHANGE_MS`` earlier.

    Answers are compared by mtime, in whatever order they arrive. An answer that comes in between two others may
    replace a change already given: the newest row of an (rsvp_id, mtime) holds, and one without a response
    takes the change back. No message is dropped that is at most ``disorder`` behind the latest arrival of earlier
    micro-batches.

    Spark keeps each RSVP's answers by day, each day with the ``CHANGE_MS`` before it, so that every
    answer is in one day together with all that it may differ from. The watermark ends a day when no answer of it can still arrive.
    """
    answers = timely_answers(messages).select("*", F.timestamp_millis("mtime").alias("answered"), F.current_timestamp().alias("batch")).withWatermark("answered", "0 seconds")
    # An mtime from the future would end every day at once. The stream's watermark is the least of its parts', so this part, which adds no rows, holds it to arrivals.
    arrivals = messages.select(F.col("timestamp").alias("answered")).withWatermark("answered", f"{disorder} {LATE_MS} milliseconds").where("answered is null")
    answers = answers.unionByName(arrivals, allowMissingColumns=True)
    answer = F.struct("mtime", F.unix_micros("timestamp").alias("arrival"), "partition", "offset", "response", "event_id", "batch")
    day = F.window("answered", f"{DAY_MS + CHANGE_MS} milliseconds", f"{DAY_MS} milliseconds")
    days = answers.groupBy("rsvp_id", day.alias("day")).agg(F.collect_list(answer).alias("answers")).where(F.size("answers") > 1)

    before = F.filter("answers", lambda x: x["batch"] < F.array_max(F.transform("answers", lambda y: y["batch"])))
    both = days.select("rsvp_id", F.unix_millis("day.start").alias("start"), _changes(F.col("answers")).alias("now"), _changes(before).alias("before"))
    gone = F.filter("before", lambda x: ~F.exists("now", lambda y: y["mtime"] == x["mtime"]))
    no_text, no_time = F.lit(None).cast("string"), F.lit(None).cast("long")
    gone = F.transform(gone, lambda x: F.struct(x["mtime"].alias("mtime"), no_text.alias("event_id"), no_text.alias("response"), no_time.alias("previous_mtime"), no_text.alias("previous_response")))
    rows = both.select("rsvp_id", "start", F.inline(F.concat(F.array_except("now", "before"), gone)))
    return rows.where(F.col("mtime") >= F.col("start") + CHANGE_MS).drop("start")
