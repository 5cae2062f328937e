"""Telemetry attributes parse strictly."""

import pytest

from loanlens.functions.attributes import parse_attributes


@pytest.mark.parametrize("text, expected", [
    ('{"a.b": "x", "n": 5, "deep": {"k": [1, 2]}}', {"a.b": "x", "n": "5", "deep": '{"k":[1,2]}'}),
    ("{}", {}),
    (' {"a": null} ', {"a": None}),
    ('{"a": "x"} and more', None),
    ('{"a": "x"}}', None),
    ("{'a': 'x'}", None),
    ('{"a": "x', None),
    ('["a"]', None),
    ("", None),
    (None, None),
])
def test_only_whole_json_objects_parse(spark, text, expected):
    rows = spark.createDataFrame([(text,)], "c string")
    assert rows.select(parse_attributes("c").alias("m")).first()["m"] == expected
