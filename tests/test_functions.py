"""Test column expressions against explicit cases and Python's built-in parsers.

All test data, including the malformed input, is synthetic.
"""

import csv
import json
import math
import random
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, transform, transform_values

from duebook.functions.amortization import annuity_factor, level_payment, principal_part
from duebook.functions.csv_text import unquote_field, split_fields
from duebook.functions.dates import (
    detect_date_format,
    date_key,
    parse_date,
    whole_months,
)
from duebook.functions.json_text import (
    is_json,
    infer_json_type,
    object_members,
    repair_object,
    skeleton,
)
from duebook.functions.money import money_sum, percentage, to_whole_cents
from duebook.functions.numbers import parse_integer, parse_money, parse_number
from duebook.functions.text import normalize_text, is_blank
from duebook.functions.timestamps import (
    offset_minutes,
    parse_timestamp,
    detect_timezone_format,
)
from tests.books import JSON_TYPES, make_df, generate_mutations


@pytest.fixture
def evaluate(spark) -> Callable:
    def run(
        function: Callable[[Column], Column], values: Iterable, dtype: str = "STRING"
    ) -> dict:
        df = make_df(spark, f"given {dtype}", [(value,) for value in values])
        table = df.withColumn("result", function(col("given"))).toArrow()
        return dict(zip(table["given"].to_pylist(), table["result"].to_pylist()))

    return run


def parse_or_none(parse: Callable, text: str) -> object:
    try:
        return parse(text)
    except ValueError:
        return None


def test_parse_money_accepts_dollar_signs_and_commas(evaluate):
    cases = {
        "7027.77": 7027.77,
        "8000": 8000.0,
        "$45,200.00": 45200.0,
        "$2,304,118.09": 2304118.09,
        "-$5": -5.0,
        "$ 12 ": 12.0,
        **dict.fromkeys([None, "", "$", "12 500", "n/a", "NaN", "1200d", "１２"]),
    }
    assert evaluate(parse_money, cases) == cases


def test_number_parsing_matches_python(evaluate):
    seeds = [
        "12.5",
        "-1e3",
        "1_000",
        ".5",
        "036",
        "0x1p3",
        "1e308",
        "2147483647",
        "Infinity",
    ]
    texts = generate_mutations(seeds, "0159._+-eEdfxp \t\xa0\x00", 6000)
    floats = {text: parse_or_none(float, text) for text in texts}
    integers = {text: parse_or_none(int, text) for text in texts}
    assert evaluate(parse_number, texts) == {
        text: value if math.isfinite(value or 0) else None
        for text, value in floats.items()
    }
    assert evaluate(parse_integer, texts) == {
        text: value if -(2**31) <= (value or 0) < 2**31 else None
        for text, value in integers.items()
    }


def test_detects_and_parses_supported_date_formats(evaluate):
    formats = {"2024-04-01": "iso", " 1-aPR-2024\xa0": "month_name", "4/01/2024": "us"}
    assert evaluate(detect_date_format, formats) == formats
    assert set(evaluate(parse_date, formats).values()) == {date(2024, 4, 1)}


def test_parse_date_accepts_only_valid_gregorian_dates(evaluate):
    cases = {
        "29-Feb-2024": date(2024, 2, 29),
        "0001-1-1": date.min,
        "12/31/9999": date.max,
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["29-Feb-2023", "0000-01-01", "27/03/2022", "2022/07/14", "4-Sept-2024"]
        ),
        **dict.fromkeys(
            [None, "", "22-11-08", "1-Foo-2024", "2024-04-01 10:00", "2024-00-10"]
        ),
    }
    assert evaluate(parse_date, cases) == cases


def test_date_key_and_whole_months(evaluate):
    assert evaluate(date_key, [date(2024, 2, 9)], "DATE") == {
        date(2024, 2, 9): 20240209
    }
    months = {date(2024, 1, 30): -1, date(2024, 2, 28): 0, date(2024, 2, 29): 1}
    start = lit(date(2024, 1, 31))
    assert evaluate(lambda end: whole_months(start, end), months, "DATE") == months


def test_timestamps_are_normalized_to_utc(evaluate):
    cases = {
        "2024-03-01T00:15:00Z": ("zulu", 0),
        "2024-03-01 00:15": ("naive", 0),
        "2024-02-29T18:45-05:30": ("offset", -330),
        "2024-03-01T06:00:00.0+0545": ("offset", 345),
        "2024-03-01T18:15:00+18": ("offset", 1080),
    }
    assert set(evaluate(parse_timestamp, cases).values()) == {
        datetime(2024, 3, 1, 0, 15)
    }
    assert evaluate(detect_timezone_format, cases) == {
        text: fmt for text, (fmt, _) in cases.items()
    }
    assert evaluate(offset_minutes, cases) == {
        text: offset for text, (_, offset) in cases.items()
    }


def test_parse_timestamp_handles_boundary_and_invalid_values(evaluate):
    cases = {
        "2024-03-01T00:00:00.123456789": datetime(2024, 3, 1, 0, 0, 0, 123456),
        "0001-01-01T00:00Z": datetime.min,
        "9999-12-31T23:59:59.999999": datetime.max,
        **dict.fromkeys(
            ["0001-01-01T00:00+01", "9999-12-31T23:59-00:01", "2023-02-29T10:00"]
        ),
        **dict.fromkeys([None, "", "2024-03-01", "T10:00:00Z", " 2024-03-01T10:00"]),
        **dict.fromkeys(
            f"2024-03-01T{time}" for time in ["24:00", "10:00:60", "10:00z", "10:00\n"]
        ),
        **dict.fromkeys(
            f"2024-03-01T10:00{zone}" for zone in ["-0500", "-05", "+18:01", " UTC"]
        ),
    }
    assert evaluate(parse_timestamp, cases) == cases


def test_fuzzed_timestamps_are_rejected_or_match_python(evaluate):
    seeds = [
        "2024-02-29T23:59:59.123-05:30",
        "2023-12-31 10:00+0100",
        "2021-10-01T00:10:20+13",
    ]
    seeds += ["2025-01-31T12:30:45Z", "2022-11-30 01:02:03.5", "2020-01-01T00:00-12:00"]
    parsed = evaluate(
        parse_timestamp, generate_mutations(seeds, "0123459:+-.TZ ", 20_000)
    )
    valid = {text: timestamp for text, timestamp in parsed.items() if timestamp}
    assert 500 < len(valid) < len(parsed)
    for text, timestamp in valid.items():
        reference = datetime.fromisoformat(text)
        assert timestamp == reference.replace(tzinfo=None) - (
            reference.utcoffset() or timedelta()
        )


def test_normalize_text_and_is_blank_handle_unicode(evaluate):
    cases = {
        "AUTO": "auto",
        "\xa0Boat Loan\t": "boat loan",
        "ÉPARGNE": "épargne",
        None: None,
    }
    assert evaluate(normalize_text, cases) == cases
    blank_cases = {"": True, " \u2003\t": True, " x ": False, None: None}
    assert evaluate(is_blank, blank_cases) == blank_cases


def test_repair_object_fixes_malformed_json_from_csv_fields(evaluate):
    cases = {
        '{"a": 1}': '{"a": 1}',
        '{"a": 1, }': '{"a": 1}',
        ' {"a": 1': '{"a": 1}',
        '""a"": ""b"",': '{"a": "b"}',
        '{"a": ""}': '{"a": "}',
        '{"a": 1,,}': '{"a": 1,}',
        "\t": "{}",
        None: None,
    }
    assert evaluate(repair_object, cases) == cases


def test_json_validation_and_type_inference_match_python(evaluate):
    seeds = [
        '{"a": "x\\"y", "bb": {"c": [10, null]}, "ddd": -20.5e1}',
        '{"a": true}',
        "[1]",
        '"s"',
    ]
    texts = generate_mutations(seeds, "{}[],:\"'\\ 0u\t", 6000) | {
        "{}{}",
        "{}],[{}",
        "{},{}",
        "null",
        "",
    }
    parsed = {
        text: parse_or_none(lambda raw: [json.loads(raw)], text) for text in texts
    }
    assert evaluate(is_json, texts) == {
        text: bool(value) for text, value in parsed.items()
    }

    def infer_member_types(text: Column) -> Column:
        return transform_values(
            object_members(skeleton(text)), lambda _, value: infer_json_type(value)
        )

    assert evaluate(infer_member_types, texts) == {
        text: (
            [(key, JSON_TYPES[type(member)]) for key, member in value[0].items()]
            if value and isinstance(value[0], dict)
            else None
        )
        for text, value in parsed.items()
    }


def test_is_json_rejects_nonstandard_numbers(evaluate):
    assert not any(
        evaluate(is_json, ['{"a": NaN}', '{"a": Infinity}', '{"a": 01}']).values()
    )


def test_split_fields_matches_strict_csv_reader(evaluate):
    def parse_strict_csv(line: str) -> list | None:
        try:
            return [
                field or None for field in next(csv.reader([line], strict=True)) or [""]
            ]
        except csv.Error:
            return None

    lines = generate_mutations(
        ['a,"b,""c""",,"",d\\', '"x"', 'a"b, "c"'], '",a\\ ', 3000
    )
    fields = evaluate(lambda line: transform(split_fields(line), unquote_field), lines)
    assert fields == {line: parse_strict_csv(line) for line in lines}


def test_long_strings_are_parsed_without_truncation(evaluate):
    note = 'say "hi", \\ ' * 50_000
    line = '"' + note.replace('"', '""') + '"'
    document = json.dumps({"note": note})
    assert (
        evaluate(lambda text: unquote_field(split_fields(text)[0]), [line])[line]
        == note
    )
    assert (
        evaluate(lambda text: object_members(text)["note"], [document])[document]
        == note
    )
    assert evaluate(skeleton, [document])[document] == '{"note": ""}'


def test_half_cents_round_away_from_zero(evaluate):
    cases = {1.005: 101, -1.005: -101, 0.285: 29, 2.674999: 267, 1e12: 1e14, None: None}
    assert evaluate(to_whole_cents, cases, "DOUBLE") == cases


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**9), 10**9)) / 1000 for _ in range(5000)]
    expected = float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))
    df = make_df(spark, "amount DOUBLE", [(float(amount),) for amount in amounts])
    for num_partitions in (1, 7):
        assert (
            df.repartition(num_partitions).agg(money_sum(col("amount"))).first()[0]
            == expected
        )


def test_percentage_rounds_binary_floating_point_value(evaluate):
    actual = evaluate(lambda part: percentage(part, lit(20_000)), range(2000), "INT")
    assert actual == {
        part: math.floor(part / 20_000 * 100 * 100 + 0.5) / 100 for part in actual
    }


@pytest.mark.parametrize("rate", [0.0, 1e-15, 0.005, 1 / 12])
def test_closed_form_amortization_matches_iterative_schedule(spark, rate):
    payment = level_payment(lit(9000.0), lit(rate), lit(48))
    payment_amount, principal_paid, remaining_balance = (
        spark.range(1)
        .select(
            payment,
            principal_part(payment, lit(rate), lit(39)),
            payment * annuity_factor(lit(rate), lit(38)),
        )
        .first()
    )
    balances = [9000.0]
    for _ in range(48):
        balances.append(balances[-1] * (1 + rate) - payment_amount)
    expected = (balances[9] - balances[10], balances[10], 0)
    assert (principal_paid, remaining_balance, balances[48]) == pytest.approx(
        expected, abs=1e-7
    )
