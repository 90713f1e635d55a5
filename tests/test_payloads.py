"""Reading message bodies: JSON and Python-literal posts accepted, everything else rejected."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from spikewatch.functions.payload import is_json_object, normalize_body
from spikewatch.functions.timekeys import epoch_date, event_time
from spikewatch.operators.posts import parse_posts, read_payloads

# Made-up message bodies for the test, including deliberately broken ones.
CASES = [
    (b'{"itemInfos": {"id": "1", "isActivityItem": true}}', True, {"itemInfos": {"id": "1", "isActivityItem": True}}),
    (b"{'itemInfos': {'id': '2', 'isActivityItem': True, 'text': None}}", True,
     {"itemInfos": {"id": "2", "isActivityItem": True, "text": None}}),
    (b"{'itemInfos': {'id': '3', 'text': \"it's True, None left\"}}", True,
     {"itemInfos": {"id": "3", "text": "it's True, None left"}}),
    (b"{'itemInfos': {'id': '4', 'text': 'a\\xa0b'}}", True, {"itemInfos": {"id": "4", "text": "a\xa0b"}}),
    (b"{'itemInfos': {'id': str(5)}}", False, None),
    (b"{'itemInfos': {'id': '6', 'text': 'cut", False, None),
    (b"", False, None),
    (None, False, None),
    (b"\xff\xfe{'a': 1}", False, None),
    (b"[1, 2, 3]", False, None),
    (b"'just a string'", False, None),
    (b"__import__('os').system('true')", False, None),
    (b"{'a': (1, 2), 'b': -3.5, 'c': False}", True, {"a": [1, 2], "b": -3.5, "c": False}),
]


@pytest.mark.parametrize("body,accepted,expected", CASES)
def test_normalize_body(body, accepted, expected):
    ok, text, error = normalize_body(body)
    assert ok is accepted
    if accepted:
        assert error is None
        assert json.loads(text) == expected
    else:
        assert text is None and error


def test_payloads_in_spark(spark):
    rows = [(0, i, body) for i, (body, _, _) in enumerate(CASES)]
    log = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value binary")
    out = {r["kafka_offset"]: r for r in read_payloads(log).collect()}
    for i, (_, accepted, expected) in enumerate(CASES):
        assert out[i]["accepted"] is accepted
        assert (out[i]["error"] is None) == accepted
        if accepted:
            assert json.loads(out[i]["json"]) == expected


def test_parse_keeps_text_and_tolerates_missing_fields(spark):
    rows = [(0, i, body) for i, (body, _, _) in enumerate(CASES)]
    log = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value binary")
    posts = {r["kafka_offset"]: r["value"] for r in parse_posts(read_payloads(log)).collect()}
    assert posts[0]["itemInfos"]["id"] == "1" and posts[0]["itemInfos"]["text"] is None
    assert posts[2]["itemInfos"]["text"] == "it's True, None left"
    assert posts[3]["itemInfos"]["text"] == "a\xa0b"
    assert 4 not in posts


def test_deep_bodies_are_rejected_with_a_reason():
    # Made-up bodies, nested deeper than any parser goes.
    for opening, closing in ((b'{"a":', b"}"), (b"[", b"]")):
        accepted, text, error = normalize_body(opening * 200_000 + b"1" + closing * 200_000)
        assert not accepted and text is None and error


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(0.5,), (1.7e15,), (1.7e18,), (-1e12,), (float("nan"),), (None,)], "t double")
    found = rows.select(event_time("t").isNull().alias("time"), epoch_date("t").isNull().alias("date")).collect()
    assert [tuple(r) for r in found] == [(False, False)] + [(True, True)] * 5


def test_one_json_object_and_nothing_else(spark):
    # Made-up bodies: repeated keys are fine, text after the object is not.
    good = ['{"a":1}', '{"a":1,"a":2}', ' {} \n', '{"a":{"b":[1]}}']
    bad = ['{"a":1} junk', '{"a":1} {"b":2}', '{"a":1},{"b":2}', "[1]", "1", "", '{"a":', None]
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "text string, good boolean")
    assert rows.where(is_json_object(F.col("text")) != F.col("good")).collect() == []


_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
_scalar = st.one_of(st.none(), st.booleans(), st.integers(), st.floats(allow_nan=False, allow_infinity=False), _text)
_value = st.recursive(
    _scalar, lambda inner: st.one_of(st.lists(inner, max_size=4), st.dictionaries(_text, inner, max_size=4)), max_leaves=12
)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(_text, _value, max_size=6))
def test_python_literal_and_json_bodies_read_back(post):
    for body in (repr(post).encode("utf-8"), json.dumps(post).encode("utf-8")):
        ok, text, error = normalize_body(body)
        assert ok and error is None
        assert json.loads(text) == post


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_arbitrary_text_never_fails_the_reader(text):
    ok, out, error = normalize_body(text.encode("utf-8", "surrogatepass"))
    assert ok == (out is not None) and ok == (error is None)


def test_bodies_reach_the_parser_few_at_a_time(spark):
    """Arrow hands over thousands of bodies at once, whatever memory they take."""
    from spikewatch.operators.posts import read_payloads

    log = spark.createDataFrame([(bytearray(b"{}"),)], "value binary")
    plan = read_payloads(log)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
