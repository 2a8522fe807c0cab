"""Telemetry payloads that are one JSON object, and texts that only look like one. All are made up."""

import pytest

from revload.functions.telemetry import parse_priority, strict_priority_problem

TEXTS = [
    # text, lenient priority, strict problem
    ('{"priority":"High"}', "High", None),
    ("{'priority':'High'}", "High", "unparseable"),
    (' {"priority":"High","tags":["a",["]"]]} ', "High", None),
    ('{"priority":"High","note":"] }"}', "High", None),
    ('{"priority":"High"}] }', None, "unparseable"),
    ('{"priority":"High"}],[{"x":1}', None, "unparseable"),
    ("{'priority':'High'}],[{}", None, "unparseable"),
    ('{"priority":"High"}], "w":[{"x":1}', None, "unparseable"),
    ('{"priority":"High"}, "w":{"x":1}', None, "unparseable"),
    ('{"priority":"High"}}', None, "unparseable"),
    ('{"priority":"High"} {"priority":"Low"}', None, "unparseable"),
    ('[{"priority":"High"}]', None, "unparseable"),
]


@pytest.mark.parametrize("text, lenient, strict", TEXTS)
def test_only_whole_objects_count(spark, text, lenient, strict):
    row = spark.createDataFrame([(text,)], "t string").select(parse_priority("t"), strict_priority_problem("t")).first()
    assert tuple(row) == (lenient, strict)
