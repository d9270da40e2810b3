"""Top-level fields of JSON payloads. The payloads are made up, many of them broken on purpose."""

import pytest

from eventstrata.operators.payloads import fields_by_type, top_fields


@pytest.mark.parametrize(
    "text, fields",
    [
        ('{"a": 1, "b": "x", "c": null, "d": true, "e": {"f": 1}, "g": [1]}', {("a", "number"), ("b", "string"), ("c", "null"), ("d", "boolean"), ("e", "object"), ("g", "array")}),
        (' \n{"K": 1, "k": -1.5e3, "": false}\t', {("K", "number"), ("k", "number"), ("", "boolean")}),
        ('{"\\u0061": 1, "a": 2, "a": "x"}', {("a", "number"), ("a", "string")}),
        ('{"long": ' + "9" * 10000 + "}", {("long", "number")}),
        ('{"\\ud800": 1}', {("?", "number")}),
        ("{}", set()),
        *[(broken, None) for broken in (None, "", "NULL", "[{}]", "1", "{'a': 1}", '{"a": 1} x', '{"a": 1}{}', '{"a": "line\nbreak"}', '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{a: 1}', '﻿{"a": 1}', '{"a": "\\x"}', '{"a": -Infinity}')],
    ],
)
def test_fields_of_one_payload(text, fields):
    assert top_fields(text) == fields


def test_events_are_counted_by_type(spark):
    rows = [("a", '{"x": 1, "x": 2}'), ("a", '{"x":3}'), ("a", "no"), (None, None), (None, '{"x": "s"}'), ("", "{}")]
    found = fields_by_type(spark.createDataFrame(rows, "event_type string, payload string").repartition(3)).collect()
    assert {tuple(r) for r in found} == {("a", "x", "number", 2), ("a", None, None, 1), (None, None, None, 1), (None, "x", "string", 1)}
