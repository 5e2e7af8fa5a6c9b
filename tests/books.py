"""Small loan datasets for tests. All records, including the corrupted ones, are synthetic."""

import csv
import io
import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duebook.sources.schemas import LOAN_FIELDS, SOURCE_SCHEMAS

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_orderdate DATE",
    "lineitem": "l_orderkey BIGINT, l_linenumber BIGINT, l_discount DOUBLE",
}
ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
LOAN_CSV_HEADER = ",".join(LOAN_FIELDS)


def make_arrow_table(schema: str, rows: Sequence[dict | tuple]) -> pa.Table:
    fields = {
        name: ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_line_numbers(records: Sequence[dict]) -> list[dict]:
    """Add an increasing, non-consecutive ``line_no`` to each record that lacks one."""
    return [{"line_no": 3 * i, **record} for i, record in enumerate(records, 1)]


def make_source_df(
    spark: SparkSession, name: str, records: Sequence[dict]
) -> DataFrame:
    return make_df(spark, SCHEMAS[name], add_line_numbers(records))


def write_source(path: Path, name: str, records: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[name], add_line_numbers(records)), path)


def write_dataset(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every source table to the folder; omitted tables are written empty."""
    for name in SCHEMAS:
        write_source(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def make_borrower_json(**changes: object) -> str:
    defaults = {"credit_score": 700, "employment": "salaried", "annual_income": 50000}
    return json.dumps({**defaults, "years_employed": 4, **changes})


def make_loan(loan_id: str | None, **changes: object) -> dict:
    """Build a valid record for an interest-free loan with twelve installments of 100 dollars."""
    return {
        "loan_id": loan_id,
        "customer_id": "C1",
        "product_type": "auto",
        "principal_amount": "1200",
        "interest_rate": "0",
        "term_months": "12",
        "origination_date": "2025-01-15",
        "origination_channel": "online",
        "status": "active",
        "borrower_info": make_borrower_json(),
        **changes,
    }


def update(update_id: int, day: int, loan_id: str | None, **changes: object) -> dict:
    return make_loan(
        loan_id, update_id=update_id, changed_at=datetime(2026, 1, day), **changes
    )


def make_card_json(last_four: str = "0042", bank: str = "Elm Bank") -> str:
    return json.dumps(
        {"type": "card", "details": {"last_four": last_four, "bank": bank}}
    )


def make_payment(
    payment_id: str | None, loan_id: str | None, time: str | None, **changes
) -> dict:
    """Build a payment record for 100 dollars. A date-only ``time`` defaults to noon UTC."""
    return {
        "payment_id": payment_id,
        "loan_id": loan_id,
        "amount": "100",
        "timestamp_raw": f"{time}T12:00:00Z" if time and len(time) == 10 else time,
        "payment_method": make_card_json(),
        "metadata": '{"source": "web", "user_agent": null}',
        "received_at": datetime(2026, 1, 1),
        **changes,
    }


def to_csv_line(record: dict) -> str:
    line = io.StringIO()
    csv.writer(line, lineterminator="").writerow(record[name] for name in LOAN_FIELDS)
    return line.getvalue()


def to_json_line(record: dict) -> str:
    fields = {
        name: json.dumps(record[name]) for name in ("payment_id", "loan_id", "amount")
    }
    fields["timestamp"] = json.dumps(record["timestamp_raw"])
    fields |= {
        name: record[name] for name in ("payment_method", "metadata") if record[name]
    }
    return "{" + ", ".join(f'"{key}": {value}' for key, value in fields.items()) + "}"


def generate_mutations(seeds: Sequence[str], alphabet: str, count: int) -> set[str]:
    """Return the seed strings plus variants with a few characters inserted, replaced or deleted."""
    rng, texts = random.Random(0), set(seeds)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice([*alphabet, "", ""])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return texts


EDGE_CASE_LOAN_VALUES = {
    "loan_id": [None, "", " ", "l7", "L7\xa0", "L\U0001f600", "L\uffee"],
    "customer_id": [None, "", " C1", "c1"],
    "product_type": [
        None,
        "",
        " AUTO\t",
        "\xa0Student",
        "ÉPARGNE",
        "boat loan",
        "null",
    ],
    "principal_amount": [
        None,
        "0",
        "-5",
        "$1,2,3.4",
        "0.001",
        "1_000",
        "2 500",
        "9e5",
        "1000.005",
    ],
    "interest_rate": [None, "0", "100", "100.5", "-1", "7.5%", " 3\t", "0.001", "NaN"],
    "term_months": [
        None,
        "0",
        "1",
        "-3",
        "601",
        "036",
        "36.0",
        "2147483647",
        "2147483648",
    ],
    "origination_date": [
        None,
        "29-FEB-2024",
        "1/31/2023",
        "2025-12-31",
        "2026-2-1",
        "02/30/2023",
    ],
    "origination_channel": [None, "", "ONLINE"],
    "status": [None, "Active", "active ", "frozen"],
    "borrower_info": [
        None,
        " ",
        make_borrower_json()[:-1] + ", ",
        make_borrower_json()[1:],
        make_borrower_json().replace('"', '""'),
        make_borrower_json().replace('"', "'"),
        make_borrower_json() + make_borrower_json(),
        make_borrower_json(employment=""),
        make_borrower_json(employment=5),
        make_borrower_json(employment="5"),
        make_borrower_json(credit_score="640.5"),
        make_borrower_json(credit_score=None, annual_income=-1),
        make_borrower_json(years_employed=True),
        make_borrower_json(credit_score=1e12),
        make_borrower_json()[:-1] + ', "credit_score": 555}',
    ],
}
EDGE_CASE_PAYMENT_VALUES = {
    "payment_id": [None, "", ".", "p1", "P1 ", "P\U0001f600", "P\uffee"],
    "loan_id": [None, "", " ", "l3", "\tL4", "L900", "L901", "L\uffee"],
    "amount": [
        None,
        "",
        "0",
        "-0.0",
        "-100",
        "0.125",
        " 7.5\xa0",
        "1_0",
        "$5",
        "12d",
        "1e999",
    ],
    "timestamp_raw": [
        None,
        "",
        "2025-06-30T23:30:00-01:00",
        "2025-07-01T00:30:00+0100",
        "2025-04-01 00:00+18",
        "2025-03-31T23:59:59.9999999",
        "2025-12-31T23:59:59Z",
        "2026-01-01T00:00:00Z",
        "2025-09-28T02:50:00",
        "2022-01-01T00:00Z",
        "2025-05-05",
        "2025-02-30T10:00:00Z",
        "2025-05-05T10:00:00-0500",
    ],
    "payment_method": [
        None,
        "null",
        '"card"',
        make_card_json()[:-2],
        make_card_json() + " x",
        make_card_json(bank='Ökö "Trust"'),
        make_card_json(last_four=""),
        '{"type": "ACH", "type": "wire", "details": null}',
        '{"Type": "card", "details": {"last_four": 17, "bank": true}}',
        '{"type": "Check", "details": "{\\"bank\\": \\"Elm Bank\\"}"}',
    ],
    "metadata": [
        None,
        "{}",
        "[1]",
        '{"source": "WEB", "user_agent": "", "source": "again"}',
        '{"user_agent": "Kite/1", "a.b": 1, "a": {"b": 2, "c": {"d": {"e": {"f": [{"g": 1}]}}}}}',
        '{"source": "app", "user_agent": null, "device": {"source": "inner", "trusted": true}}',
    ],
}


def _make_edge_case_records(
    rng: random.Random, records: list[dict], edge_values: dict, key: str
) -> list[dict]:
    """Build two records per edge-case value: one with a new key and one conflicting duplicate."""
    cases = [{name: value} for name, values in edge_values.items() for value in values]
    new_records = [
        {**rng.choice(records), key: f"X{i}", **case} for i, case in enumerate(cases)
    ]
    duplicates = [
        {**rng.choice(records), **case, **rng.choice(cases)} for case in cases
    ]
    return new_records + duplicates


def _make_random_loan(rng: random.Random, loan_number: int) -> dict:
    return make_loan(
        f"L{loan_number}",
        customer_id=rng.choice(["C1", f"C{loan_number}", f"C{loan_number // 2}"]),
        product_type=rng.choice(["auto", "Personal", "MORTGAGE"]),
        interest_rate=rng.choice(["0", "6.5", "24"]),
        origination_date=str(
            date(2023, 10, 31) + timedelta(days=rng.randrange(0, 780, 30))
        ),
        origination_channel=rng.choice(["online", "branch"]),
        status=rng.choice(["active", "active", "closed", "default", "charged_off"]),
        borrower_info=make_borrower_json(
            credit_score=rng.choice([579, 580, 669, 670, 739, 740])
        ),
    )


def _make_random_payments(rng: random.Random, loans: list[dict]) -> list[dict]:
    """Generate monthly payments with gaps and reversals, plus 2/3 as many on one hot-key loan."""
    events = []
    for loan in loans:
        paid_at = datetime.fromisoformat(loan["origination_date"])
        for _ in range(rng.randrange(14)):
            paid_at += timedelta(days=rng.choice([0, 7, 30, 30, 31, 60, 61]))
            paid_at += timedelta(minutes=rng.choice([0, 10, 30, 700]))
            events.append((loan["loan_id"], paid_at, f"{rng.randrange(2000):04d}"))
    paid_at = datetime(2025, 6, 29)
    for _ in range(len(events) * 2 // 3):
        paid_at += timedelta(
            seconds=rng.choice([0, 0, 0.5, 600, 601, 1800, 1801, 9000])
        )
        events.append(("L0", paid_at, "pool"))
    return [
        make_payment(
            f"P{i}",
            loan_id,
            paid_at.isoformat() + rng.choice(["Z", "", "+00:00", "Z", "", "-05:00"]),
            amount=rng.choice(
                ["100", "100.0", "100", "103.56", "89.99", "110", "-100", "900"]
            ),
            payment_method=make_card_json(last_four),
            received_at=paid_at + timedelta(days=rng.choice([0, 0, 0, 1, -2, 45])),
        )
        for i, (loan_id, paid_at, last_four) in enumerate(events)
    ]


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    """Write an edge-case dataset with skewed loan and customer keys and heavily duplicated ids."""
    rng = random.Random(seed)
    loans = [_make_random_loan(rng, loan_number) for loan_number in range(1, 60)]
    payments = _make_random_payments(rng, loans)
    changes = [_make_random_loan(rng, rng.choice([1, 1, 900, i])) for i in range(80)]
    changes += _make_edge_case_records(rng, changes, EDGE_CASE_LOAN_VALUES, "loan_id")
    rng.shuffle(changes)
    updates = [
        update(i, rng.randint(1, 9), **record) for i, record in enumerate(changes)
    ]

    loans += _make_edge_case_records(rng, loans, EDGE_CASE_LOAN_VALUES, "loan_id")
    loans += [{**rng.choice(loans), "loan_id": "L2"} for _ in range(90)]
    payments += [
        {
            **rng.choice(payments),
            "loan_id": rng.choice(loans)["loan_id"],
            "payment_id": f"S{i}",
        }
        for i in range(300)
    ]
    payments += _make_edge_case_records(
        rng, payments, EDGE_CASE_PAYMENT_VALUES, "payment_id"
    )
    duplicate_ids = [None, "P9"] * 150 + [
        event["payment_id"] for event in rng.sample(payments, 120)
    ]
    payments += [
        {**rng.choice(payments), "payment_id": payment_id}
        for payment_id in duplicate_ids
    ]
    rng.shuffle(loans)
    rng.shuffle(payments)
    loans.insert(0, make_loan("L0"))

    csv_lines = [
        LOAN_CSV_HEADER,
        *map(to_csv_line, loans),
        "",
        " \t",
        LOAN_CSV_HEADER,
        "L1,C1",
        'L1,"C1',
        'L1,"C"1',
    ]
    json_lines = [
        *map(to_json_line, payments),
        "",
        "\t",
        "null",
        "[{}]",
        "{}{}",
        "{'a': 1}",
        "{}",
    ]
    return write_dataset(
        folder,
        raw_loans=loans,
        raw_payments=payments,
        loan_updates=updates + updates[::7],
        loan_csv_lines=[{"line_text": text} for text in csv_lines],
        payment_json_lines=[{"line_text": text} for text in json_lines],
        orders=[
            {"o_orderkey": 1, "o_custkey": 1, "o_orderstatus": "F"},
            {"o_orderkey": 2, "o_orderstatus": "f", "o_orderdate": date(2020, 1, 2)},
            {"o_orderkey": 3},
        ],
        lineitem=[
            {"l_orderkey": order, "l_linenumber": line, "l_discount": discount}
            for order, line in [(1, 1), (1, 1), (1, None), (9, 1)]
            for discount in (None, 0.0, 1.5, float("nan"))
        ],
    )
