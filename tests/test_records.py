"""The field tree of the typed RSVP table, against the schema that its file states."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import sf_dir
from trendflow.plans.records import describe_rsvp_schema

NAMES = {pa.string(): "string", pa.int64(): "long", pa.int32(): "integer", pa.float64(): "double"}


def expected_lines(name: str, kind: pa.DataType, depth: int, ending: str = "(nullable = true)") -> list[str]:
    """A field's line and those of all that it holds."""
    word = "struct" if pa.types.is_struct(kind) else "array" if pa.types.is_list(kind) else NAMES[kind]
    lines = [f"{' |   ' * depth} |-- {name}: {word} {ending}"]
    if pa.types.is_struct(kind):
        for field in kind:
            lines += expected_lines(field.name, field.type, depth + 1)
    elif pa.types.is_list(kind):
        lines += expected_lines("element", kind.value_type, depth + 1, "(containsNull = true)")
    return lines


def test_field_tree_names_every_field(spark, data_root):
    folder = sf_dir(data_root, "sf0.001")
    want = ["root"]
    for field in pq.read_schema(f"{folder}/rsvps.parquet"):
        want += expected_lines(field.name, field.type, 0)
    rows = sorted(describe_rsvp_schema(spark, folder).collect())
    assert [r.line_no for r in rows] == list(range(len(want)))
    assert [r.line for r in rows] == want
