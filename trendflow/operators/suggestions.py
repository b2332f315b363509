"""Suggest coming events to members by what they said yes to before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendflow.operators.trends import top_k_per_window
from trendflow.session import store

#: The best attended events of a place that members are held against first: as many as a long has bits.
FIRST_EVENTS = 64


def event_rows(rsvps: DataFrame) -> DataFrame:
    """Stored RSVPs that name an event: ``event_id, member_id, yes, start_ms, place, topics``.

    A place is a group's country, state and city as one struct, null where the city is null or blank.
    """
    group = F.col("group")
    place = F.struct(group["group_country"].alias("country"), group["group_state"].alias("state"), group["group_city"].alias("city"))
    rows = rsvps.select(F.col("event.event_id").alias("event_id"), F.col("member.member_id").alias("member_id"), F.coalesce(F.col("response") == "yes", F.lit(False)).alias("yes"),
                        F.col("event.time").alias("start_ms"), F.when(F.trim(group["group_city"]) != "", F.to_json(place)).alias("place"), group["group_topics"]["urlkey"].alias("topics"))
    return rows.where(F.col("event_id").isNotNull())


def suggest_events(rows: DataFrame, after_ms: int, k: int = 10) -> DataFrame:
    """Up to ``k`` events for each member: ``member_id, position, event_id, yes_members``, the best attended first.

    An event fits if it starts after ``after_ms``, shares a place and a topic with events that the member said
    yes to, and the member has not answered it. ``rows`` come from ``event_rows``.

    The best attended events of a place are bits of one number, so that a member and place take one
    row however many topics and events they share. Most find their ``k`` events there; only
    the others meet all events of their places, topic by topic.
    """
    places = store(rows.select("event_id", "place").dropna().distinct(), "event-places")
    topics = store(rows.select("event_id", F.explode("topics").alias("topic")).dropna().distinct(), "event-topics")
    answered = store(rows.select("member_id", "event_id", "yes").dropna().groupBy("member_id", "event_id").agg(F.max("yes").alias("yes")), "answered-events")
    popular = answered.where("yes").groupBy("event_id").agg(F.count(F.lit(1)).alias("yes_members"))
    coming = rows.where(F.col("start_ms") > after_ms).select("event_id").distinct().join(popular, "event_id", "left").na.fill(0, ["yes_members"])
    coming = store(coming.join(places, "event_id"), "coming-events")
    best = [F.desc("yes_members"), F.asc("event_id")]

    first = store(top_k_per_window(coming, FIRST_EVENTS, "place", best).withColumn("bit", F.col("position") - 1).drop("position"), "first-events")
    bits = F.bit_or(F.expr("shiftleft(1L, bit)"))
    on_topic = store(first.join(topics, "event_id").groupBy("place", "topic").agg(bits.alias("_fit")), "first-events-by-topic")
    liked = answered.where("yes").select("member_id", "event_id")
    own_places = liked.join(places, "event_id").select("member_id", "place").repartition("member_id").distinct()
    own_topics = liked.join(topics, "event_id").select("member_id", "topic").repartition("member_id").distinct()
    fit = own_places.join(own_topics, "member_id").join(on_topic, ["place", "topic"], "left").groupBy("member_id", "place").agg(F.coalesce(F.bit_or("_fit"), F.lit(0)).alias("_fit"))
    known = answered.join(first, "event_id").groupBy("member_id", "place").agg(bits.alias("_known"))
    new = F.col("_fit").bitwiseAND(F.bitwise_not(F.coalesce("_known", F.lit(0))))
    more = coming.groupBy("place").count().where(F.col("count") > FIRST_EVENTS).select("place", F.lit(True).alias("_more"))
    found = fit.join(known, ["member_id", "place"], "left").join(more, "place", "left")
    found = store(found.select("member_id", "place", new.alias("_new"), (F.col("_more").isNotNull() & (F.bit_count(new) < k)).alias("_open")), "first-fits")

    chosen = F.slice(F.filter(F.sequence(F.lit(0), F.lit(FIRST_EVENTS - 1)), lambda bit: F.getbit("_new", bit) == 1), 1, k)
    early = found.where("not _open").select("member_id", "place", F.explode(chosen).alias("bit")).join(first, ["place", "bit"]).select("member_id", "event_id", "yes_members")
    late = _by_topic(found.where("_open").select("member_id", "place"), own_topics, coming, places, topics, answered, k)
    fits = early.unionByName(late).repartition("member_id").distinct()
    return top_k_per_window(fits, k, "member_id", best).select("member_id", "position", "event_id", "yes_members")


def _by_topic(pairs: DataFrame, own_topics: DataFrame, coming: DataFrame, places: DataFrame, topics: DataFrame, answered: DataFrame, k: int) -> DataFrame:
    """New events for ``pairs`` of member and place, with all that can be among a member's first ``k``.

    Of the events of a place and topic these are the best attended: as many as ``k`` and the member's answered events there.
    """
    known = answered.join(places, "event_id").join(pairs, ["member_id", "place"], "left_semi").groupBy("member_id", "place").agg(F.count(F.lit(1)).alias("_known"))
    pairs = store(pairs.join(known, ["member_id", "place"], "left").na.fill(0, ["_known"]), "open-fits")
    most = pairs.agg(F.max("_known")).first()[0] or 0
    offers = top_k_per_window(coming.join(topics, "event_id"), k + most, ["place", "topic"], [F.desc("yes_members"), F.asc("event_id")])
    fits = pairs.join(own_topics, "member_id").join(offers, ["place", "topic"]).where(F.col("position") <= k + F.col("_known"))
    return fits.select("member_id", "event_id", "yes_members").distinct().join(answered, ["member_id", "event_id"], "left_anti")
