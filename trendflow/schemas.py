"""Declared record types and schema helpers.

The RSVP record is the nested JSON object each feed message carries; every
field, nested ones included, is nullable. The envelope is the shape a message
stream source (such as Kafka) delivers. The segment rule type is the nesting
of a rule document: a list of org wrappers, each holding a list of param
wrappers, each holding a list of value wrappers that map a value key to a
leaf object with a ``segmentId``.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_TYPE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_url", T.StringType()),
    T.StructField("time", T.LongType()),
])

TOPIC_TYPE = T.StructType([
    T.StructField("topic_name", T.StringType()),
    T.StructField("urlkey", T.StringType()),
])

GROUP_TYPE = T.StructType([
    T.StructField("group_city", T.StringType()),
    T.StructField("group_country", T.StringType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("group_lat", T.DoubleType()),
    T.StructField("group_lon", T.DoubleType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_state", T.StringType()),
    T.StructField("group_topics", T.ArrayType(TOPIC_TYPE)),
    T.StructField("group_urlname", T.StringType()),
])

MEMBER_TYPE = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("photo", T.StringType()),
])

VENUE_TYPE = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("venue_name", T.StringType()),
])

RSVP_SCHEMA = T.StructType([
    T.StructField("event", EVENT_TYPE),
    T.StructField("group", GROUP_TYPE),
    T.StructField("guests", T.LongType()),
    T.StructField("member", MEMBER_TYPE),
    T.StructField("mtime", T.LongType()),
    T.StructField("response", T.StringType()),
    T.StructField("rsvp_id", T.LongType()),
    T.StructField("venue", VENUE_TYPE),
    T.StructField("visibility", T.StringType()),
])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

PROBE_SCHEMA = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("org", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("param_value", T.StringType()),
])

SEGMENT_LEAF_TYPE = T.StructType([T.StructField("segmentId", T.StringType())])

SEGMENT_RULES_TYPE = T.ArrayType(T.MapType(T.StringType(), T.ArrayType(
    T.MapType(T.StringType(), T.ArrayType(
        T.MapType(T.StringType(), SEGMENT_LEAF_TYPE)))))
)

# The columns of a flattened RSVP record: (output name, path in the record).
# Leaves keep their own names except the four that would be ambiguous.
FLAT_RSVP_COLUMNS: list[tuple[str, str]] = [
    ("event_id", "event.event_id"),
    ("event_name", "event.event_name"),
    ("event_url", "event.event_url"),
    ("event_time", "event.time"),
    ("group_city", "group.group_city"),
    ("group_country", "group.group_country"),
    ("group_id", "group.group_id"),
    ("group_lat", "group.group_lat"),
    ("group_lon", "group.group_lon"),
    ("group_name", "group.group_name"),
    ("group_state", "group.group_state"),
    ("group_topics", "group.group_topics"),
    ("group_urlname", "group.group_urlname"),
    ("guests", "guests"),
    ("member_id", "member.member_id"),
    ("member_name", "member.member_name"),
    ("member_photo", "member.photo"),
    ("mtime", "mtime"),
    ("response", "response"),
    ("rsvp_id", "rsvp_id"),
    ("venue_lat", "venue.lat"),
    ("venue_lon", "venue.lon"),
    ("venue_id", "venue.venue_id"),
    ("venue_name", "venue.venue_name"),
    ("visibility", "visibility"),
]


def field_paths(schema: T.DataType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Every field path of a type, dot-joined, parents before children.

    Array elements use the path segment ``element``.
    """
    out: list[tuple[str, T.DataType]] = []
    if isinstance(schema, T.StructType):
        for f in schema.fields:
            path = f"{prefix}{f.name}"
            out.append((path, f.dataType))
            out.extend(field_paths(f.dataType, path + "."))
    elif isinstance(schema, T.ArrayType):
        path = f"{prefix}element"
        out.append((path, schema.elementType))
        out.extend(field_paths(schema.elementType, path + "."))
    return out


def tree_lines(schema: T.StructType) -> list[str]:
    """The field tree Spark prints for a schema, one string per line."""
    return describe_schema(schema).rstrip("\n").split("\n")



def describe_schema(schema: T.StructType) -> str:
    """The printed field tree of a schema: types, nesting and nullability."""
    return schema.treeString()
