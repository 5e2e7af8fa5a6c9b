"""Tests comparing the feed's schema checks with Python's JSON parser on fuzzed synthetic events."""

import json
from collections import Counter
from collections.abc import Iterator

from duebook.catalog import JOBS
from duebook.quality.structure import (
    PAYMENT_EVENT_SCHEMA,
    build_key_inventory,
    find_schema_violations,
)
from duebook.sources.files import parse_payment_lines
from tests.books import (
    JSON_TYPES,
    to_json_line,
    make_loan,
    generate_mutations,
    make_payment,
    make_source_df,
    write_dataset,
)
from tests.compare import collect_columns

INVALID_JSON = object()

LINES = sorted(
    generate_mutations(
        [
            to_json_line(make_payment("P", "L", "2025-01-01")),
            to_json_line(
                make_payment(
                    "P", "L", "", amount=-10.5, payment_method='{"type": "a\\u00fc"}'
                )
            ),
            to_json_line(
                make_payment(
                    "P", None, None, amount=True, metadata='{"a": {"b": [1, {}]}}'
                )
            ),
            to_json_line(
                make_payment(
                    "P", "L", "", payment_method='"{}"', metadata='{"a":1,"source":2}'
                )
            ),
            '{"loan_id": [10, "x"], "payment_method": {"details": {"bank": 0, "last_four": null}}}',
            "[10]",
            '{"amount": -1.00000000000000001e400, "a": [0, "1 \\" 2", 10.5], "loan_id": 1}',
        ],
        "{}[],:\"'\\ 01.\t",
        20_000,
    )
)


def parsed(text: str) -> object:
    """Parse JSON, keeping the first value of a duplicate key. Return ``INVALID_JSON`` on failure."""
    try:
        return json.loads(text, object_pairs_hook=lambda pairs: dict(reversed(pairs)))
    except ValueError:
        return INVALID_JSON


def iter_json_types(
    obj: dict, *parent_keys: str
) -> Iterator[tuple[tuple[str, ...], str]]:
    for key, value in obj.items():
        yield (*parent_keys, key), JSON_TYPES[type(value)]
        if isinstance(value, dict):
            yield from iter_json_types(value, *parent_keys, key)


def violations(event: dict) -> Iterator[tuple[str, str]]:
    types_by_path = {(): "object", **dict(iter_json_types(event))}
    for name, field in PAYMENT_EVENT_SCHEMA.items():
        path = tuple(name.split("."))
        actual_type = types_by_path.get(path, "absent")
        is_unset_optional = not field.required and actual_type in ("absent", "null")
        if (
            types_by_path.get(path[:-1]) == "object"
            and actual_type not in field.kinds
            and not is_unset_optional
        ):
            yield name, actual_type


EVENTS = {line: value for line in LINES if isinstance(value := parsed(line), dict)}


def test_rejects_lines_that_are_not_json_objects(spark):
    lines = make_source_df(
        spark, "payment_json_lines", [{"line_text": line} for line in LINES]
    )
    assert collect_columns(
        parse_payment_lines(lines).rejected, "line_text", "reason"
    ) == [
        (line, "not_json" if parsed(line) is INVALID_JSON else "not_object")
        for line in LINES
        if line.strip() and line not in EVENTS
    ]


def test_regex_fast_path_misses_no_schema_violations(spark):
    lines = make_source_df(
        spark, "payment_json_lines", [{"line_text": line} for line in LINES]
    )
    assert collect_columns(
        find_schema_violations(lines), "line_text", "field_path", "found"
    ) == sorted(
        (line, *violation)
        for line, event in EVENTS.items()
        for violation in violations(event)
    )


def test_every_key_is_counted_once_per_row(spark):
    events = [
        make_payment("P", "L", None, payment_method=None, metadata=line)
        for line in LINES
    ]
    expected = Counter()
    for event in EVENTS.values():
        expected.update(
            {
                (".".join(path), json_type)
                for path, json_type in iter_json_types(event, "metadata")
            }
        )
    inventory = build_key_inventory(make_source_df(spark, "raw_payments", events))
    assert collect_columns(inventory, "key_path", "value_kind", "row_count") == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_parser_wrapper_rejects_json_injection(spark, tmp_path):
    injection = '{"a":1}],"items":[{"payment_id":"X","amount":true,"credit_score":700,"source":"web"}'
    payloads = [
        injection,
        injection.replace('"items":[', '"items":[{},'),
        '{"a":1},{"b":2}',
    ]
    data_dir = write_dataset(
        tmp_path,
        payment_json_lines=[{"line_text": text} for text in payloads],
        raw_loans=[make_loan("L1", borrower_info=text) for text in payloads],
        raw_payments=[
            make_payment("P", "L", "", payment_method=None, metadata=text)
            for text in payloads
        ],
    )
    for job in ("ingest_payments_jsonl", "payment_schema_validation", "json_key_drift"):
        assert JOBS[job](spark, data_dir).isEmpty()
    assert (
        collect_columns(JOBS["malformed_file_lines"](spark, data_dir), "reason")
        == [("not_json",)] * 3
    )
    assert (
        collect_columns(JOBS["repair_borrower_json"](spark, data_dir), "outcome")
        == [("bad_json",)] * 3
    )
    assert (
        collect_columns(JOBS["flatten_payment_json"](spark, data_dir), "source")
        == [(None,)] * 3
    )


def test_preserves_numbers_beyond_double_range_and_precision(spark):
    numbers = [
        "12345678901234567890.12",
        "1e400",
        "-1E-400",
        "0.10000000000000000001",
        "9" * 1200,
    ]
    metadata_template = '{{"a":[{0},1],"b":"{0}"}}'
    payloads = [
        f'{{"amount": {number}, "metadata": {metadata_template.format(number)}}}'
        for number in numbers
    ]
    lines = make_source_df(
        spark, "payment_json_lines", [{"line_text": text} for text in payloads]
    )
    actual = collect_columns(parse_payment_lines(lines).accepted, "amount", "metadata")
    assert actual == [
        (number, metadata_template.format(number)) for number in sorted(numbers)
    ]
