"""Decoding message payloads into RSVP records.

The lenient decoder parses each payload once with ``from_json`` in
PERMISSIVE mode with a corrupt-record column, and keeps only payloads that are
one JSON object whose fields all fit the declared types. Passing explicit
options also stops the optimizer from pruning the parse schema to the
fields a query reads, which would hide type errors in the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendflow.functions import payload_text
from trendflow.schemas import FLAT_RSVP_COLUMNS, RSVP_SCHEMA

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                "allowSingleQuotes": "false"}


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    """``schema`` plus a trailing string field that receives unparsable text."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_json(text: Column, schema: T.StructType = RSVP_SCHEMA) -> Column:
    """Parse JSON text against ``schema``; bad input fills ``_corrupt_record``.

    Where the text is not valid for the schema, the corrupt field holds the
    whole text and the other fields hold whatever parsed with its type.
    """
    return F.from_json(text, with_corrupt_field(schema), JSON_OPTIONS)


def with_payload(messages: DataFrame, value: str = "value", name: str = "payload") -> DataFrame:
    """Add the message value as UTF-8 text (invalid bytes as U+FFFD)."""
    return messages.withColumn(name, payload_text(value))


def parsed_once(df: DataFrame, text: str, keep: list[str], schema: T.StructType = RSVP_SCHEMA,
                name: str = "rec") -> DataFrame:
    """Parse ``text`` into one struct column ``name`` through a generator.

    Going through ``inline`` keeps a single parse in the plan even when later
    filters and projections read the struct several times.
    """
    return df.select(*keep, F.inline(F.array(F.struct(parse_json(F.col(text), schema).alias(name)))))


def is_clean_record(rec: Column) -> Column:
    """True where the parse produced a record with no corrupt text."""
    return rec.isNotNull() & rec.getField(CORRUPT).isNull()


def decode_lenient(messages: DataFrame, keep: list[str] | None = None,
                   schema: T.StructType = RSVP_SCHEMA, name: str = "rec") -> DataFrame:
    """Decode message values into a struct column ``name``, dropping what does not decode.

    Dropped: null values, empty text, text that is not one JSON object, and
    objects with a field of the wrong JSON type. Unknown keys, keys in
    another case and text after the object are ignored; a number or boolean
    where text belongs is kept as its text.
    """
    keep = list(keep or [])
    with_text = with_payload(messages).where(F.col("payload").isNotNull() & (F.col("payload") != ""))
    parsed = parsed_once(with_text, "payload", keep, schema, name)
    return parsed.where(is_clean_record(F.col(name)))


def flat_rsvp_columns(rec: str | None = None) -> list[Column]:
    """The flattened RSVP columns, from a struct column ``rec`` or from top-level columns."""
    prefix = f"{rec}." if rec else ""
    return [F.col(f"{prefix}{path}").alias(name) for name, path in FLAT_RSVP_COLUMNS]


def lenient_ok(payload: Column) -> Column:
    """True where the lenient decoder keeps a payload (computed with one parse)."""
    rec = parse_json(payload)
    return payload.isNotNull() & (payload != "") & is_clean_record(rec)
