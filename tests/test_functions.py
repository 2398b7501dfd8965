"""Tests comparing column functions with plain Python. The malformed inputs are synthetic."""

import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.datasets import APPROACHES
from skyledger.functions import geo, json_text, measures, numbers, times
from skyledger.transforms.conforming import fits
from tests.awkward import to_utc_datetime
from tests.comparing import to_tuples
from tests.rows import create_df, staged_approaches

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return [value for (value,) in to_tuples(df.select(function(F.col("x"))))]


def assert_function_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid_inputs = [
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1e400",
        "3.5d",
        "0x1p4",
        "12,75",
        "1\n",
        "\t1",
        "١",
        None,
    ]
    valid_cases = {" -1.5 ": -1.5, ".5": 0.5, "5.": 5.0, "+2E3": 2000.0, "007": 7.0}
    assert_function_results(
        spark, numbers.parse_number, dict.fromkeys(invalid_inputs) | valid_cases
    )


def test_parse_count_requires_one_to_nine_digits(spark):
    invalid_inputs = ["", " 1", "1.0", "-1", "1234567890", "1\n"]
    assert_function_results(
        spark,
        numbers.parse_count,
        dict.fromkeys(invalid_inputs) | {"007": 7, "999999999": 999999999},
    )


@few_examples
@given(st.lists(st.floats(-1e18, 1e18), min_size=200, max_size=200))
@example(
    [
        0.0005,
        -0.0005,
        0.5005,
        10.4995,
        99999.9994,
        99999.9995,
        5.000000000000001e16,
        1e17,
    ]
)
def test_doubles_round_from_shortest_repr_before_overflow_check(spark, values):
    for name in ("distance_km", "magnitude"):
        target_type: DecimalType = APPROACHES.field(name).stored_type
        rounded = [
            Decimal(repr(v)).quantize(Decimal("0.001"), ROUND_HALF_UP) for v in values
        ]
        limit = 10 ** (target_type.precision - target_type.scale)
        df = staged_approaches(spark, *({name: value} for value in values))
        actual = to_tuples(
            df.select(numbers.to_decimal(F.col(name), target_type), fits(APPROACHES))
        )
        assert actual == [
            (r, True) if abs(r) < limit else (None, False) for r in rounded
        ]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        (["0.5"], 1),
        (["-0.5"], -1),
        (["0.499"] + ["0.5"] * 99_999, 0),
        (["3", None], 3),
        ([None], None),
    ],
    ids=["half", "negative half", "just under half", "some null", "all null"],
)
def test_rounded_mean_avoids_double_rounding(spark, values, mean):
    decimals = [value and Decimal(value) for value in values]
    assert apply_column_function(
        spark, lambda x: numbers.rounded_mean(x, 0), decimals, "decimal(20,3)"
    ) == [mean]


def test_whole_second_truncates_and_rejects_out_of_range_values(spark):
    cases = {
        0.9: 0,
        8999999999.9: 8999999999,
        9e9: None,
        -0.5: None,
        float("inf"): None,
    }
    assert_function_results(spark, times.whole_second, cases, "double")


def test_date_and_time_parsing_is_strict(spark):
    invalid_inputs = ["2026-02-29", "2026-6-01", "2026-06-01 ", "0000-01-01"]
    assert_function_results(
        spark,
        times.parse_date,
        dict.fromkeys(invalid_inputs) | {"2024-02-29": date(2024, 2, 29)},
    )
    invalid_inputs = [
        "2026-jun-01 00:00",
        "2026-Jun-31 00:00",
        "2026-Jun-01 24:00",
        "2026-06-01",
    ]
    assert_function_results(
        spark,
        times.parse_approach_second,
        dict.fromkeys(invalid_inputs) | {"2026-Jun-01 00:01": 1780272060},
    )


def test_ingestion_text_is_utc_and_round_trips(spark):
    # The second timestamp's UTC wall-clock time falls in a DST gap in the session time zone.
    timestamps = [
        to_utc_datetime(1780272000),
        to_utc_datetime(1772937000.5),
        to_utc_datetime(-0.000001),
    ]
    texts = [timestamp.replace(tzinfo=None).isoformat() for timestamp in timestamps]
    assert (
        apply_column_function(spark, times.ingestion_text, timestamps, "timestamp")
        == texts
    )
    assert [
        t.isoformat()
        for t in apply_column_function(spark, times.parse_ingestion_time, texts)
    ] == texts
    assert apply_column_function(spark, times.batch_stamp, timestamps, "timestamp") == [
        f"{t:%Y%m%d_%H%M%S}" for t in timestamps
    ]


def test_quadrant_maps_zero_to_northeast_and_null_to_southwest(spark):
    assert_function_results(
        spark,
        lambda x: geo.quadrant(x, x),
        {-0.0: "NE", -1e-9: "SW", None: "SW"},
        "double",
    )


def test_mean_diameter_is_null_for_zero_or_null_bound(spark):
    cases = {0.0: None, None: None, 1.0: 2.0}
    assert_function_results(
        spark, lambda x: measures.mean_diameter(x, F.lit(3.0)), cases, "double"
    )


def test_hazard_flag_is_set_only_for_true_string(spark):
    cases = {" TRUE ": True, "false": False, "1": False, "yes": False, None: False}
    assert_function_results(spark, measures.hazard_flag, cases)


def test_json_validation_follows_spec(spark):
    objects = [
        "{}",
        ' \n{"a": [1, {"b": null}]}\r\n',
        '{"a": 1, "a": 2}',
        '{"end": {}}',
        '{"a": 1e400}',
    ]
    non_objects = ["null", "[]", "[{}]", '"{}"', "-1.5", "true"]
    malformed = [
        None,
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += [
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        '{"a": [1}',
        "\ufeff{}",
    ]
    texts = objects + non_objects + malformed
    assert_function_results(
        spark, json_text.is_json_object, {text: text in objects for text in texts}
    )
    assert_function_results(
        spark, json_text.is_json, {text: text not in malformed for text in texts}
    )


def test_member_types_uses_last_value_of_duplicate_key(spark):
    text = '{"a": 1, "b": "[1]", "c": {"x": 1, "x": 2}, "a": null, "d": "\\\\", "e": false, "": []}'
    (members,) = apply_column_function(spark, json_text.member_types, [text])
    assert sorted(tuple(member.values()) for member in members) == [
        ("", "array"),
        ("a", "null"),
        ("b", "string"),
        ("c", "object"),
        ("d", "string"),
        ("e", "boolean"),
    ]


def test_is_object_member_checks_last_value_of_key(spark):
    matching = ['{"p": {}}', '{"p": 1, "p": {"p": 2}}', '{"\\u0070": {}}']
    non_matching = [
        "{}",
        '{"P": {}}',
        '{"p": "{}"}',
        '{"p": [{}]}',
        '{"p": {}, "p": 1}',
        '{"a": {"p": {}}}',
    ]
    cases = {text: text in matching for text in matching + non_matching}
    assert_function_results(spark, lambda x: json_text.is_object_member(x, "p"), cases)


def test_member_types_handles_very_long_strings(spark):
    text = json.dumps({"a": '"\\\n' * 300_000, "b": 1})
    (members,) = apply_column_function(spark, json_text.member_types, [text])
    assert [member["json_type"] for member in members] == ["string", "number"]


finite_floats = st.floats(allow_nan=False, allow_infinity=False)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | finite_floats | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=4,
)


@few_examples
@given(
    st.lists(
        st.dictionaries(st.text() | st.just("stamp"), json_values, max_size=4),
        min_size=10,
    )
)
@example(
    [
        {},
        {"stamp": 1},
        {"z": "}", "stamp": {}, "a": {"stamp": "[", "b": "1"}, "n": None},
    ]
)
def test_upsert_members_replaces_matching_keys_and_preserves_others(spark, documents):
    texts = [json.dumps(document, indent=2) for document in documents]
    updated_texts = apply_column_function(
        spark, lambda x: json_text.upsert_members(x, {"stamp": F.lit("new")}), texts
    )
    for document, text in zip(documents, updated_texts):
        expected = {name: value for name, value in document.items() if name != "stamp"}
        assert "\n" not in text
        assert json.loads(text) == expected | {"stamp": "new"}
        names = [name for name, _ in json.loads(text, object_pairs_hook=list)]
        assert names == [*expected, "stamp"]
