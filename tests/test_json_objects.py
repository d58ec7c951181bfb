"""A message counts only if its text is exactly one JSON object."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.parsing import parse_json_object

# Deliberately malformed texts among the samples are made up for the test.
ACCEPTED = {'{"a": "x", "n": 1.5}': ("x", 1.5), '{"a": "x"}\n': ("x", None), ' {"a": "x", "n": "y"} ': ("x", None),
            "{}": (None, None), '{"a": "]", "other": [1, {}]}': ("]", None)}
REJECTED = ['{"a": "x"} {"a": "y"}', '{"a": "x"}}', "{'a': 'x'}", '{"a": V4}', '{"a": "x"', '{"a": "x"}, {"a": "y"}', "[]",
            '[{"a": "x"}]', "null", "", "7", '{"a": "x"}]', '{"a": "x"}] {}', None]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = spark.createDataFrame([(t,) for t in [*ACCEPTED, *REJECTED]], "text string")
    return {r.text: r.m for r in rows.select("text", parse_json_object(F.col("text"), "a string, n double").alias("m"))
            .collect()}


@pytest.mark.parametrize("text", ACCEPTED)
def test_one_object_is_read(parsed, text):
    assert tuple(parsed[text]) == ACCEPTED[text]


@pytest.mark.parametrize("text", REJECTED)
def test_anything_else_is_malformed(parsed, text):
    assert parsed[text] is None
