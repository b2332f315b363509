"""Checking a table against the declared RSVP record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trendflow.schemas import RSVP_SCHEMA

# Narrower types a declared type accepts without loss.
_WIDENS = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
}


class SchemaMismatch(ValueError):
    """A declared field is missing or has a type that does not fit."""


def check_fits(actual: T.DataType, declared: T.DataType, path: str = "") -> None:
    """Raise ``SchemaMismatch`` naming the first declared field that is missing or does not fit."""
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            raise SchemaMismatch(f"field {path or '<root>'}: expected struct, found {actual.simpleString()}")
        by_name = {f.name: f for f in actual.fields}
        for f in declared.fields:
            sub = f"{path}.{f.name}" if path else f.name
            if f.name not in by_name:
                raise SchemaMismatch(f"field {sub}: missing")
            check_fits(by_name[f.name].dataType, f.dataType, sub)
    elif isinstance(declared, T.ArrayType):
        if not isinstance(actual, T.ArrayType):
            raise SchemaMismatch(f"field {path}: expected array, found {actual.simpleString()}")
        check_fits(actual.elementType, declared.elementType, f"{path}.element")
    else:
        allowed = _WIDENS.get(type(declared), (type(declared),))
        if not isinstance(actual, allowed):
            raise SchemaMismatch(
                f"field {path}: expected {declared.simpleString()}, found {actual.simpleString()}")


def conform(df: DataFrame, schema: T.StructType = RSVP_SCHEMA) -> DataFrame:
    """Require every declared field with a fitting type, then cast to exactly ``schema``.

    Missing fields are an error rather than nulls; extra columns are dropped.
    """
    check_fits(df.schema, schema)
    return df.to(schema)
