"""Tests for parsing JSON records and key=value tokens into tables. All malformed payloads are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkwrangle import functions as fn
from sparkwrangle import operators as ops
from sparkwrangle.plans import runs
from tests.support import (
    assert_results,
    assert_rows,
    evaluate_column_function,
    frame,
    run_sql,
    to_tuples,
)

JSON_TYPE_NAMES = {
    list: "array",
    bool: "boolean",
    int: "number",
    float: "number",
    dict: "object",
    str: "string",
}
TEXTS = st.text('aAE1.-"\\/ :,{}[]\nuDя🏠', max_size=6) | st.sampled_from(
    ["true", "1.0E7", "\\uD83C\\uDFE0"]
)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.integers(-(10**12), 10**12).map(lambda n: n / 8)
    | TEXTS
)
JSON_VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(TEXTS, inner, max_size=3),
)
MIXED_SCHEMA_ROWS = [
    (1, '{"id":1,"tags":["a","b"],"geo":{"city":"Омск"}}'),
    (2, '{"id":2,"tags":["a"],"ok":true}'),
    (3, '{"id":3,"tags":[],"geo":null}'),
    (4, "{}"),
]


def stringify_value(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, ensure_ascii=False, separators=",:")
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.tuples(TEXTS, JSON_VALUES), max_size=5), min_size=10, max_size=30
    ),
    st.booleans(),
)
def test_record_parsing_matches_python_json(spark, records, escaped):
    payloads = [
        "{"
        + " , ".join(
            f"{json.dumps(k)}: {json.dumps(v, ensure_ascii=escaped, indent=1)}"
            for k, v in pairs
        )
        + "}"
        for pairs in records
    ]
    parsed = zip(
        records,
        evaluate_column_function(spark, fn.parse_record, payloads),
        evaluate_column_function(spark, fn.record_fields, payloads),
    )
    for pairs, entries, fields in parsed:
        expected = sorted(
            (key, stringify_value(value), JSON_TYPE_NAMES.get(type(value)))
            for key, value in dict(pairs).items()
        )
        assert sorted(entries) == [field[:2] for field in expected]
        assert sorted(tuple(field.values()) for field in fields) == expected


def test_fuzzed_payload_validity_matches_python_json(spark):
    rng = random.Random(4)
    valid_json = '{"a": {"b": [1, "x\\"y"]}, "c": true, "d": "я", "e": null}'
    spans = [sorted(rng.choices(range(len(valid_json) + 1), k=2)) for _ in range(5000)]
    payloads = [
        valid_json[:i]
        + rng.choice(["", "", '"', "}", "]", ",", "\\", "\n", "0", "'"])
        + valid_json[j:]
        for i, j in spans
    ]
    payloads += [
        valid_json + suffix for suffix in (" ", "x", "]", ",{}", ",{}]", valid_json)
    ] + [f"[{valid_json}]", '{"a":NaN}']

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload, parse_constant=int), dict)
        except ValueError:
            return False

    expected = {payload: is_json_object(payload) for payload in payloads}
    assert_results(
        spark, lambda payload: fn.parse_record(payload).isNotNull(), expected
    )
    assert_results(
        spark, lambda payload: fn.record_fields(payload).isNotNull(), expected
    )


def test_floats_are_formatted_without_scientific_notation(spark):
    expected = {
        '{"x":1.50}': "1.5",
        '{"x":12345678.5}': "12345678.5",
        '{"x":1e-7}': "0.0000001",
        '{"x":"1E7"}': "1E7",
    }
    expected['{"x":[-12345678.5,"\\"1.0E7",{"1E1":1e-7},true]}'] = (
        '[-12345678.5,"\\"1.0E7",{"1E1":0.0000001},true]'
    )
    assert_results(
        spark, lambda payload: fn.first_stated(fn.parse_record(payload), "x"), expected
    )


def test_key_value_column_types_are_inferred_from_all_values(spark):
    rows = [
        (["seed=42", "debug=TRUE", "title=A = B", "n=1"],),
        (["n=x", "bare"],),
        (None,),
    ]
    tokens_df = frame(spark, "args array<string>", rows)
    assert_rows(
        ops.parse_key_values(tokens_df, "args"),
        [(None, True, "1", 42.0, "A = B"), (None, None, "x", None, None), (None,) * 5],
    )
    untyped_df = ops.parse_key_values(
        tokens_df, "args", keys=["seed"], convert_types=False
    )
    assert_rows(untyped_df, [("42",), (None,), (None,)])


def test_argument_columns_match_logged_values(spark, data_dir):
    parsed_df = runs.parse_key_values(spark, data_dir)
    keys = [field.metadata.get("key") for field in parsed_df.schema]
    args_by_run = {row.run_id: dict(zip(keys, row)) for row in parsed_df.collect()}
    logged_runs = to_tuples(run_sql("SELECT run_id, args FROM job_runs", data_dir))
    assert len(args_by_run) == len(logged_runs)
    for run_id, tokens in logged_runs:
        parts = [token.partition("=") for token in tokens or [] if token]
        expected_args = {
            key: value if separator else None for key, separator, value in parts if key
        }
        assert expected_args.keys() <= args_by_run[run_id].keys()
        for key, value in list(args_by_run[run_id].items())[1:]:
            parse_value = {bool: "TRUE".__eq__, float: float}.get(
                type(value), lambda text: text
            )
            assert value == parse_value(expected_args.get(key))
