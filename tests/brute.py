"""Plain-Python versions of the decoders, used to check the Spark jobs row by row."""

from __future__ import annotations

import json

from trendflow.schemas import RSVP_SCHEMA
from pyspark.sql import types as T

_WS = " \t\n\r"
_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def first_object(text):
    """The first JSON value of ``text`` if it is an object (trailing text ignored), else None."""
    try:
        value, _ = json.JSONDecoder(object_pairs_hook=_pairs).raw_decode(text.lstrip(_WS))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, _Obj) else None


class _Obj(list):
    """An object as its list of (key, value) pairs, duplicates kept."""

    def get(self, key, default=None):
        found = default
        for k, v in self:
            if k == key:
                found = v
        return found

    def keys(self):
        return [k for k, _ in self]


def _pairs(pairs):
    return _Obj(pairs)


def _lenient_ok(value, dtype) -> bool:
    if value is None:
        return True
    if isinstance(dtype, T.StructType):
        if not isinstance(value, _Obj):
            return False
        return all(_lenient_ok(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and not isinstance(value, _Obj) and all(
            _lenient_ok(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.LongType):
        return isinstance(value, int) and not isinstance(value, bool) and _LONG_MIN <= value <= _LONG_MAX
    if isinstance(dtype, T.DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    return True


def lenient_keeps(payload) -> bool:
    if payload is None or payload == "":
        return False
    obj = first_object(payload)
    return obj is not None and _lenient_ok(obj, RSVP_SCHEMA)


def _int_ok(v) -> bool:
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return _LONG_MIN <= v <= _LONG_MAX
    if isinstance(v, float):
        return abs(v) <= 2.0 ** 63
    if isinstance(v, str):
        s = v
        if s[:1] in "+-":
            s = s[1:]
        return s.isdigit() and s.isascii() and _LONG_MIN <= int(v) <= _LONG_MAX
    return False


def _dbl_ok(v) -> bool:
    if v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)):
        return True
    if isinstance(v, str):
        try:
            float(v.strip())
            return True
        except ValueError:
            return False
    return False


def _txt_ok(v) -> bool:
    return not isinstance(v, (list, _Obj))


def strict_rejects(payload) -> bool:
    """True where a bean-binding strict decoder rejects the payload."""
    if payload is None or payload == "":
        return True
    obj = first_object(payload)
    if obj is None:
        return True
    top = [f.name for f in RSVP_SCHEMA.fields]
    if any(k not in top for k in obj.keys()):
        return True
    specs = {"event": (["event_id", "event_name", "event_url", "time"], ["time"], [], ["event_id", "event_name", "event_url"]),
             "group": ([f.name for f in RSVP_SCHEMA["group"].dataType.fields], ["group_id"], ["group_lat", "group_lon"],
                       ["group_city", "group_country", "group_name", "group_state", "group_urlname"]),
             "member": (None, ["member_id"], [], ["member_name", "photo"]),
             "venue": (["lat", "lon", "venue_id", "venue_name"], ["venue_id"], ["lat", "lon"], ["venue_name"])}
    for name, (allowed, ints, dbls, texts) in specs.items():
        sub = obj.get(name)
        if sub is None:
            continue
        if not isinstance(sub, _Obj):
            return True
        if allowed is not None and any(k not in allowed for k in sub.keys()):
            return True
        if not all(_int_ok(sub.get(f)) for f in ints) or not all(_dbl_ok(sub.get(f)) for f in dbls):
            return True
        if not all(_txt_ok(sub.get(f)) for f in texts):
            return True
    if not all(_int_ok(obj.get(f)) for f in ("guests", "mtime", "rsvp_id")):
        return True
    if not all(_txt_ok(obj.get(f)) for f in ("response", "visibility")):
        return True
    group = obj.get("group")
    if group is None:
        return True
    topics = group.get("group_topics")
    if topics is None or not isinstance(topics, list) or isinstance(topics, _Obj):
        return True
    for t in topics:
        if t is None or not isinstance(t, _Obj):
            return True
        if any(k not in ("topic_name", "urlkey") for k in t.keys()):
            return True
        if not (_txt_ok(t.get("topic_name")) and _txt_ok(t.get("urlkey"))):
            return True
    if topics and group.get("group_country") is None:
        return True
    return False


def utf8(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")
