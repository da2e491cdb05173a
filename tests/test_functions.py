"""Tests comparing column functions with Python's standard parsers. The malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, repeat
from pyspark.sql.types import ArrayType

from ratebook.functions import amounts, dates, json_text, names
from ratebook.schemas import PROVIDER_REFERENCE, STRING, STRING_ARRAY, struct

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, texts):
        result_df = spark.createDataFrame(
            [(text,) for text in texts], "text string"
        ).select("text", expression)
        return dict(result_df.collect())

    return evaluate_expression


def test_to_rate_rounds_half_away_from_zero_and_nulls_invalid_input(evaluate):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " 88.50 ": "88.5",
        "+.5": "0.5",
        "5.": "5",
        "1.25E2": "125",
    }
    valid |= {
        "99999999.994": "99999999.99",
        "0e999": "0",
        "1e-999999999": "0",
        "5e-3": "0.01",
        "0" * 50 + "7": "7",
    }
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1,250.00",
        "$5",
        "1e",
        ".",
        "5\n",
        "\t5",
        "٥",
        "5d",
        "0x10",
    ]
    out_of_range = ["99999999.995", "-100000000", "1e8", "1e999999999"]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid + out_of_range
    )
    assert evaluate(amounts.to_rate(col("text")), expected) == expected


@few_examples
@given(st.lists(st.decimals(-(10**9), 10**9, places=4), min_size=30, max_size=60))
def test_to_rate_matches_decimal_arithmetic(evaluate, values):
    rounded = {
        format(value, spec): value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
        for spec in "fE"
    }
    expected = {
        text: value if abs(value) < 10**8 else None for text, value in rounded.items()
    }
    assert evaluate(amounts.to_rate(col("text")), expected) == expected


def test_doubles_are_finite_and_unrounded(evaluate):
    expected = {"1.005": 1.005, " 1e2 ": 100.0, "1e999": None, "NaN": None, "5d": None}
    assert evaluate(amounts.to_double(col("text")), expected) == expected


def test_equivalent_fractions_give_same_mean(spark):
    totals_df = spark.createDataFrame(
        [(Decimal("0.10") * n, n) for n in range(1, 50)], "total decimal(20,2), n long"
    )
    assert {
        mean
        for (mean,) in totals_df.select(
            amounts.mean_from_total(col("total"), col("n"))
        ).collect()
    } == {0.1}


def test_only_valid_iso_dates_are_parsed(evaluate):
    expected = dict.fromkeys(
        [
            "2026",
            "2026-02-30",
            "2026-1-5",
            "2026-01-05 ",
            "2026-01-05T00",
            "0000-01-01",
            None,
        ]
    )
    expected |= {"2028-02-29": date(2028, 2, 29), "9999-12-31": date.max}
    assert evaluate(dates.iso_date("text"), expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_independent_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    dst_gap_ts = dates.time_sql(datetime(2025, 3, 9, 2, 59, 59))
    later_ts = dates.time_sql(
        datetime(2025, 3, 9, 4, 0, 1, tzinfo=timezone(timedelta(hours=1)))
    )
    forward_sql = dates.minutes_between_sql(dst_gap_ts, later_ts)
    reverse_sql = dates.minutes_between_sql(later_ts, dst_gap_ts)
    *minutes, now = session.sql(
        f"SELECT {forward_sql}, {reverse_sql}, {dates.UTC_NOW_SQL}"
    ).first()
    assert minutes == [1, -1]
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_json_list_preserves_numeric_literals(evaluate):
    expected = {
        "[305.770,305.77]": ["305.770", "305.77"],
        ' [ "305.770" ,\n1E+2,-0, null ] ': ["305.770", "1E+2", "-0", None],
        '["a 1, 2\\" 3\\\\", 4.50, ""]': ['a 1, 2" 3\\', "4.50", ""],
        "[]": [],
    }
    expected |= dict.fromkeys(["[1,", "[1,]", "[01]", "[1.]", "[NaN]", "['a']"])
    expected |= dict.fromkeys(["[1] x", "[1]]", "[1],[2]", "1", "", None])
    assert evaluate(json_text.json_list("text"), expected) == expected


@few_examples
@given(
    st.lists(
        st.lists(st.none() | st.integers() | st.text(max_size=6), max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_json_list_matches_json_module(evaluate, lists):
    texts = [
        json.dumps(values, ensure_ascii=escaped)
        for values in lists
        for escaped in (True, False)
    ]
    assert evaluate(json_text.json_list("text"), texts) == {
        text: json.loads(text, parse_int=str) for text in texts
    }


def test_json_list_does_not_truncate_large_arrays(evaluate):
    values = [f"{number}.10" for number in range(50_000)]
    no_null = f"[{','.join(values)}]"
    with_null = f"[null,{','.join(values)}]"
    assert evaluate(json_text.json_list("text"), [no_null, with_null]) == {
        no_null: values,
        with_null: [None, *values],
    }


def test_service_codes_are_parsed_and_classified(evaluate):
    expected = {
        '["02", 11, null]': (["02", "11", None], "array"),
        '"11"': (["11"], "scalar"),
        " 22 ": (["22"], "scalar"),
        **dict.fromkeys([None, "", "  ", "null"], (None, "missing")),
        **dict.fromkeys(
            ["11;22", '["11",', "true", "{}", "02", "\t"], (None, "invalid")
        ),
    }
    result_col = F.struct(
        json_text.service_codes("text"), json_text.classify_service_code("text")
    )
    assert evaluate(result_col, expected) == expected


def test_json_fields_are_case_sensitive_and_top_level(evaluate):
    expected = {'{"a": 1.50}': "1.50", '{"a": true}': "true"}
    expected |= dict.fromkeys(
        [
            '{"A": 1}',
            '{"b": {"a": 1}}',
            '{"a": null}',
            '{"a": 1',
            '{"a": 1} x',
            '{1: 2, "a": 3}',
        ]
    )
    assert evaluate(json_text.json_field("text", "a"), expected) == expected


def test_base_names(evaluate):
    result_col = F.struct(names.base_name("text"), names.cleansed_base_name("text"))
    expected = {
        "Région-Est o'b+(2).v2.json.gz": ("Région_Est_o'b+(2)", "Région_Est_o_b__2_"),
        ".json": ("", ""),
    }
    assert evaluate(result_col, expected) == expected


def test_relative_path_strips_root_and_decodes_uri(evaluate):
    uris = [
        "file:/a/b%20c/d+%C3%A9%25/e",
        "file:///a/b/d+é%25/e",
        "s3a://bucket/a/b/d+%C3%A9%25/e",
    ]
    assert set(evaluate(names.relative_path("text", 2), uris).values()) == {"d+é%/e"}


def test_parse_valid_json_nulls_only_type_mismatches(evaluate):
    expected = {
        '[{"ids": [1.10]}, 7, {"ids": "x"}, {"ids": [2]}]': [
            (["1.10"],),
            None,
            (None,),
            (["2"],),
        ],
        '[{"ids": [1], "ids": [2.50], "IDS": [3]}]': [(["2.50"],)],
        json.dumps([{"text": 'é"\\ 1' * 100_000, "ids": [1]}]): [(["1"],)],
        "{}": None,
    }
    assert (
        evaluate(
            json_text.parse_valid_json("text", ArrayType(struct(ids=STRING_ARRAY))),
            expected,
        )
        == expected
    )


@pytest.mark.parametrize("allowed", ["false", "true"])
def test_duplicate_key_parsing_is_independent_of_session_config(spark, allowed):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", allowed)
    expected = {
        '{"text": "boom", "a": 1, "a": 1}': ("boom", None),
        '{"text": 1, "text": 2.50, "lists": [{"ids": [1.10, null]}, 7, {"ids": 3}]}': (
            "2.50",
            [(["1.10", None],), None, (None,)],
        ),
        '[{"a": 1, "a": 1}]': None,
    }
    for suffix in ("", " x", ',"b":1', '],"b":[1', "}"):
        expected['{"text": "a", "text": "b"' + "}" * bool(suffix) + suffix] = None
    parsed_col = json_text.parse_json(
        "text", struct(text=STRING, lists=ArrayType(struct(ids=STRING_ARRAY)))
    )
    assert (
        dict(
            session.createDataFrame([*zip(expected)], "text string")
            .select("text", parsed_col)
            .collect()
        )
        == expected
    )


def test_parse_json_handles_input_above_variant_size_limit(spark):
    padding = repeat(lit(f'"{"x" * 100_000}",'), (200 * col("id")).cast("int"))
    reference = concat(
        lit('{"notes": ['),
        padding,
        lit('0], "provider_groups": [{"npi": ['),
        "id",
        lit("]}]}"),
    )
    parsed_df = (
        spark.range(7, 8)
        .withColumn("text", reference)
        .select(json_text.parse_json("text", PROVIDER_REFERENCE))
    )
    assert parsed_df.first()[0].provider_groups == [(["7"], None)]
