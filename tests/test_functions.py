from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwire.functions import clock, text
from tillwire.functions.json_text import parse_object


def applied(spark, column_fn, inputs: list[str]) -> list:
    df = spark.range(1).select(F.posexplode(F.lit(inputs)))
    return [
        row[1]
        for row in df.select("pos", column_fn(F.col("col"))).sort("pos").collect()
    ]


def test_parse_integer(spark):
    cases = {"7": 7, " -007  ": -7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(["", "+7", "7.0", "7\n", "\t7", "٧", "2147483648", "- 7"])
    assert applied(spark, text.parse_integer, list(cases)) == list(cases.values())


def test_parse_decimal_never_rounds(spark):
    cases = {
        "5": Decimal(5),
        "-0.5": Decimal("-0.5"),
        "9999999999.99": Decimal("9999999999.99"),
    }
    cases |= dict.fromkeys(["4.995", "12,50", ".5", "5.", "1e2", " 5", "10000000000"])
    assert applied(spark, text.parse_decimal, list(cases)) == list(cases.values())


def test_timestamp_functions_ignore_session_timezone_dst(spark, as_on_a_cluster):
    def apply_to_timestamps(column_fn):
        return applied(
            spark,
            lambda column: column_fn(text.parse_timestamp(column)),
            ["2024-03-31 02:30:00.0129", "2023-02-29 10:00:00"],
        )

    assert apply_to_timestamps(text.format_time) == ["2024-03-31 02:30:00.012", None]
    assert apply_to_timestamps(clock.hour_start) == [datetime(2024, 3, 31, 2), None]
    assert apply_to_timestamps(
        lambda ts: clock.seconds_between(
            ts, clock.timestamp_ntz_literal(datetime(2024, 3, 31, 4))
        )
    ) == [
        Decimal("5399.9871"),
        None,
    ]


def test_message_signature_normalizes_numbers_case_and_whitespace(spark):
    messages = ["  Lock  WAIT\tover 15ms\r\n", "İ \N{KELVIN SIGN} row#7,x", " "]
    assert applied(spark, text.message_signature, messages) == [
        "lock wait over #",
        "İ \N{KELVIN SIGN} #",
        "",
    ]


def test_parse_object_accepts_only_a_single_valid_json_object(spark):
    # Synthetic inputs, each deliberately malformed in a way that a lenient parser would accept.
    malformed = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
        '{"a":1}]}',
        '{"a":1}],"b":[{}',
        '{"a":1},{"tillwire_end":""}',
        '{"a":1},{"tillwire_end":""}]}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":1,2:3}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\\q","b":1}',
    ]
    non_objects = ["", "null", "[{}]", "1"]
    assert applied(spark, parse_object, malformed + non_objects) == [None] * len(
        malformed + non_objects
    )
    assert applied(spark, parse_object, [' {"a": [1, {"b": true}], "c": 2}\n']) == [
        {"a": '[1,{"b":true}]', "c": "2"}
    ]


def test_parse_object_preserves_raw_text_of_unquoted_numbers(spark):
    json_template = r'{"a":12345678.5, "b" : 1e2 ,"c":{"d":[2],"e":3},"f":"x\":4,","g":-0.50,"h":"%s","i":-0}'
    [parsed] = applied(spark, parse_object, [json_template % ("\\n" * 50_000)])
    assert [parsed[key] for key in "abcfgi"] == [
        "12345678.5",
        "1e2",
        '{"d":[2],"e":3}',
        'x":4,',
        "-0.50",
        "-0",
    ]


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(st.text(), st.none() | st.text(), max_size=4),
        min_size=20,
        max_size=20,
    )
)
def test_row_images_round_trip_through_json(spark, images):
    assert (
        applied(spark, parse_object, [json.dumps(image) for image in images]) == images
    )
