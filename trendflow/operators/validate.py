"""Strict validation of RSVP payloads, as a bean-binding JSON decoder sees them.

A strict decoder binds each payload to the RSVP record and stops on the
first bad message. Here every message is judged at once and gets the first
problem found as ``reason`` (null when the message is accepted). Rejected:

* a null value, empty text, or text that is not one JSON object (a leading
  byte-order mark included; text after the object is ignored);
* a key, compared case-sensitively, that the record does not declare at its
  level; inside ``member`` extra keys are allowed;
* an integer field holding anything but a number in the 64-bit range or
  integer text (fractions are accepted and truncated), a double field
  holding non-numeric text, a text field holding an object or array, or a
  struct field holding a non-object;
* a missing or null ``group``, ``group.group_topics`` or topic element, or a
  missing ``group_country`` while there is at least one topic.

The checks are Spark built-ins: top-level and nested objects are read as
``map<string,string>`` (key set and raw text of each value) and through one
numeric probe that tells JSON numbers from text. A text field whose content
reads as an object or array is looked up again by its JSON type, so text such
as ``[2026] New Year party`` or ``{}`` is accepted and a real object is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendflow.functions import payload_text
from trendflow.schemas import EVENT_TYPE, GROUP_TYPE, RSVP_SCHEMA, TOPIC_TYPE, VENUE_TYPE

_OPTS = {"allowSingleQuotes": "false"}
_RAW = "map<string,string>"
_LONG_EDGE = 9.223372036854775807e18

TOP_INTEGERS = ("guests", "mtime", "rsvp_id")
TOP_TEXTS = ("response", "visibility")
NESTED = {
    # struct: (declared keys or None for any, integer fields, double fields, text fields)
    "event": ([f.name for f in EVENT_TYPE.fields], ("time",), (), ("event_id", "event_name", "event_url")),
    "group": ([f.name for f in GROUP_TYPE.fields], ("group_id",), ("group_lat", "group_lon"),
              ("group_city", "group_country", "group_name", "group_state", "group_urlname")),
    "member": (None, ("member_id",), (), ("member_name", "photo")),
    "venue": ([f.name for f in VENUE_TYPE.fields], ("venue_id",), ("lat", "lon"), ("venue_name",)),
}
TOPIC_KEYS = [f.name for f in TOPIC_TYPE.fields]


def _raw(text: Column) -> Column:
    return F.from_json(text, _RAW, _OPTS)


def _number_probe() -> str:
    """One schema probing every numeric field as double: non-null only where a JSON number is."""
    nested = []
    for name, (_, ints, dbls, _) in NESTED.items():
        inner = ", ".join(f"`{f}`: double" for f in ints + dbls)
        nested.append(f"`{name}`: struct<{inner}>")
    top = ", ".join(f"`{f}`: double" for f in TOP_INTEGERS)
    return f"struct<{top}, {', '.join(nested)}>"


def _pin(df: DataFrame, cols: list[Column]) -> DataFrame:
    """Evaluate ``cols`` once (through a generator), whatever reads them later."""
    return df.select(F.inline(F.array(F.struct(*cols))))


def bad_integer(raw: Column, num: Column) -> Column:
    integer_text = raw.rlike(r"^[+-]?[0-9]+$") & raw.try_cast("bigint").isNotNull()
    number = num.isNotNull() & ~F.isnan(num) & (F.abs(num) <= F.lit(_LONG_EDGE))
    return raw.isNotNull() & ~(integer_text | number)


def bad_double(raw: Column, num: Column) -> Column:
    return raw.isNotNull() & num.isNull() & raw.try_cast("double").isNull()


def _looks_nested(raw: Column) -> Column:
    return F.coalesce(raw.startswith("{") | raw.startswith("["), F.lit(False))


def _is_nested(value: Column) -> Column:
    """Whether a variant is an object or array."""
    return F.coalesce(F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), F.lit(False))


def bad_text(parent: Column, raw: Column, field: str) -> Column:
    """Whether text field ``field`` of the object text ``parent`` holds an object or array.

    ``raw`` is the field's content; only content that looks nested costs another parse. An
    object that has no JSON types, as it repeats a key further down, counts by its look.
    """
    typed = F.from_json(parent, "map<string,variant>", _OPTS)
    return F.when(_looks_nested(raw), typed.isNull() | _is_nested(typed[field])).otherwise(F.lit(False))


def bad_topic_text(topics_raw: Column, topics: Column) -> Column:
    """Whether a text field of some topic holds an object or array."""
    typed = F.from_json(topics_raw, "array<map<string,variant>>", _OPTS)
    looks = F.exists(topics, lambda t: _looks_nested(t["topic_name"]) | _looks_nested(t["urlkey"]))
    nested = F.exists(typed, lambda t: _is_nested(t["topic_name"]) | _is_nested(t["urlkey"]))
    return F.when(looks, typed.isNull() | nested).otherwise(F.lit(False))


def _first_unknown(keys: Column, allowed: list[str]) -> Column:
    return F.try_element_at(F.array_except(keys, F.array(*[F.lit(k) for k in allowed])), F.lit(1))


def _when(cond: Column, reason: Column | str) -> Column:
    return F.when(cond, reason if isinstance(reason, Column) else F.lit(reason))


def strict_check(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Judge every message; returns ``keep``, ``payload``, ``reason``, ``country`` and ``urlkeys``.

    ``reason`` is null for accepted messages; ``country`` and ``urlkeys``
    (one element per topic, as text) are what an accepted message mentions.
    The payload is parsed twice (raw values of every key, and one numeric
    probe); nested objects are parsed from their raw text.
    """
    keep_cols = [F.col(k) for k in keep]
    text = _pin(messages, [*keep_cols, F.col("value").isNull().alias("_null"),
                           payload_text("value").alias("payload")])
    top = _pin(text, [*keep_cols, F.col("_null"), F.col("payload"),
                      _raw(F.col("payload")).alias("_m"),
                      F.from_json(F.col("payload"), _number_probe(), _OPTS).alias("_d")])
    m = F.col("_m")
    nested = _pin(top, [*keep_cols, F.col("_null"), F.col("payload"), m.alias("_m"), F.col("_d"),
                        *[_raw(m[name]).alias(f"_{name}") for name in NESTED]])
    g = F.col("_group")
    topics = F.from_json(g["group_topics"], f"array<{_RAW}>", _OPTS)
    stage = _pin(nested, [F.col(c) for c in nested.columns] + [topics.alias("_tm")])

    tm = F.col("_tm")
    topics_raw = g["group_topics"]
    checks: list[Column] = [
        _when(F.col("_null"), "null value"),
        _when(F.col("payload") == "", "empty payload"),
        _when(m.isNull(), "not one JSON object"),
        _when(_first_unknown(F.map_keys(m), RSVP_SCHEMA.fieldNames()).isNotNull(),
              F.concat(F.lit("unknown key: "), _first_unknown(F.map_keys(m), RSVP_SCHEMA.fieldNames()))),
        _when(m["group"].isNull(), "missing group"),
    ]
    for name in NESTED:
        checks.append(_when(m[name].isNotNull() & F.col(f"_{name}").isNull(), f"{name} is not an object"))
    for name, (allowed, _, _, _) in NESTED.items():
        if allowed is None:
            continue
        keys = F.map_keys(F.col(f"_{name}"))
        checks.append(_when(_first_unknown(keys, allowed).isNotNull(),
                            F.concat(F.lit(f"unknown key in {name}: "), _first_unknown(keys, allowed))))
    checks += [
        _when(topics_raw.isNull(), "missing group_topics"),
        _when(tm.isNull() | ~topics_raw.startswith("["), "group_topics is not a list of objects"),
        _when(F.exists(tm, lambda t: t.isNull()), "null or non-object topic element"),
        _when(F.exists(tm, lambda t: F.size(F.array_except(
            F.map_keys(t), F.array(*[F.lit(k) for k in TOPIC_KEYS]))) > 0), "unknown key in topic"),
        _when(g["group_country"].isNull() & (F.size(tm) > 0), "missing group_country"),
    ]
    d = F.col("_d")
    for f in TOP_INTEGERS:
        checks.append(_when(bad_integer(m[f], d[f]), f"bad integer: {f}"))
    for f in TOP_TEXTS:
        checks.append(_when(bad_text(F.col("payload"), m[f], f), f"bad text: {f}"))
    for name, (_, ints, dbls, texts) in NESTED.items():
        raw, num = F.col(f"_{name}"), d[name]
        for f in ints:
            checks.append(_when(bad_integer(raw[f], num[f]), f"bad integer: {name}.{f}"))
        for f in dbls:
            checks.append(_when(bad_double(raw[f], num[f]), f"bad double: {name}.{f}"))
        for f in texts:
            checks.append(_when(bad_text(m[name], raw[f], f), f"bad text: {name}.{f}"))
    checks.append(_when(bad_topic_text(topics_raw, tm), "bad text in topic"))

    return stage.select(
        *keep, "payload",
        F.coalesce(*checks).alias("reason"),
        g["group_country"].alias("country"),
        F.transform(tm, lambda t: t["urlkey"]).alias("urlkeys"))


def strict_mentions(checked: DataFrame, keep: list[str]) -> DataFrame:
    """One row per topic of each accepted message: ``keep``, ``country``, ``urlkey``."""
    return (checked.where(F.col("reason").isNull())
            .select(*keep, "country", F.explode("urlkeys").alias("urlkey")))
