"""Small input tables covering edge cases. All data is synthetic, and the malformed records are intentional."""

import json
import random
from datetime import timedelta
from pathlib import Path

from caudal.sources.declarations import MERCHANTS, TRANSACTIONS, USERS
from tests.tables import (
    utc_timestamp,
    landing_file,
    merchant,
    reversal,
    transaction,
    transaction_id,
    user,
    write_tables,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    " n/a ",
    "No Disponible",
    "\tn/a",
    "x\u00a0",
    'say "hi" \\ 🙂\x01\x1f\n',
    "e\u0301",
    "é",
]
EDGE_CASE_VALUES = {
    "transaction_id": [
        " TXN-20240000-00001 ",
        "txn-20240000-00001",
        "TXN-20240000-00001\n",
        "TXN-2024000-00001",
    ],
    "user_id": ["USR-00000001", "USR-٠٠٠٠٠١", "𝒜", "\uffed"],
    "merchant_id": ["MCH-1", "MCH-00001\n"],
    "channel": [" APP ", "kiosk"],
    "transaction_type": ["Reversa", "otro"],
    "amount": [
        "$ 2,740",
        "2740,5",
        "2e3",
        "2.740,50",
        "-2,740",
        "0.004",
        "0.005",
        ".5",
        "5.",
        ".",
        "-",
        "1.2.3",
    ]
    + [
        "9999999999999999.99",
        "9999999999999999.995",
        "9" * 50,
        "0" * 50 + "1",
        "1." + "4" * 50,
    ],
    "currency": ["usd", "EUR"],
    "transaction_date": ["29/02/2024", "2023-02-29", "2024/12/30", "31-12-2099"]
    + ["2024-1-5", "2024-01/05", "0000-01-01"],
    "status": ["ACTIVE", "suspended", "inactive", "Pendiente"],
    "reference_id": ["TXN-" + "9" * 3000],
    "category": ["Educación", " MODA"],
    "country": [
        "perú",
        "Peru\u0301",
        "Panamá",
        "a/b=c%",
        "007",
        "__HIVE_DEFAULT_PARTITION__",
        "Z" * 400,
    ],
    "risk_level": ["Sin Clasificar", "extremo"],
    "email": ["A@B@C.example", "noat", "@", "x@"],
    "phone": ["abc", "+", "123", "1234", "512345678", "+1 (555) 010", "\t+51987"],
    "segment": ["VIP", "Estándar", "oro"],
}


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        folder,
        raw_transactions=_make_transactions(rng),
        raw_merchants=_merchants(rng),
        raw_users=_users(rng),
        landing_files=_make_landing_files(),
        flow_event_log=_make_events(rng),
    )


def _random_timestamp(rng: random.Random):
    """Return one of a few timestamps around the year boundary, so that versions tie and fall on UTC midnight."""
    days = rng.choice([-200, -31, -30, -1, 0, 1, 29, 30, 89])
    return utc_timestamp("2025-01-01") + timedelta(days=days, hours=rng.choice([0, 3]))


def _make_edge_case_records(build, columns, start_id):
    cases = [
        (column, value)
        for column in columns
        for value in EDGE_CASE_TEXTS + EDGE_CASE_VALUES.get(column, [])
    ]
    records = [
        build(start_id + n, "2025-03-31", **{column: value})
        for n, (column, value) in enumerate(cases)
    ]
    return [*records, build(0, **dict.fromkeys(columns))]


def _make_transactions(rng: random.Random) -> list[dict]:
    def make_version(record_id):
        fields = {
            "user": rng.choice([1, 1, 1, *range(2, 12), 900]),
            "merchant": rng.choice([1, 1, 1, *range(2, 9), 900]),
            "status": rng.choice(
                ["aprobado", "aprobado", "rechazado", "pendiente", "???"]
            ),
            "channel": rng.choice(["web", "app", "pos"]),
            "amount": rng.choice(["10", "10,00", "25.50"]),
            "currency": rng.choice(["PEN", "PEN", "USD"]),
            "source_file": rng.choice(
                ["transactions/a.csv", "transactions/é.csv", "transactions/Z.csv"]
            ),
        }
        if rng.random() < 0.3:
            return reversal(
                record_id,
                rng.choice([1, 1, rng.randrange(1, 170)]),
                _random_timestamp(rng),
                **fields,
            )
        return transaction(record_id, _random_timestamp(rng), **fields)

    rows = [
        make_version(1 if rng.random() < 0.35 else rng.randrange(2, 150))
        for _ in range(600)
    ]
    reversal_chain = [transaction(200), *[reversal(n, n - 1) for n in range(201, 212)]]
    cycles_and_orphans = [
        reversal(220, 220),
        reversal(221, 222),
        reversal(222, 221),
        reversal(223, 221),
        reversal(224, 999),
    ]
    refunds = [
        transaction(230),
        reversal(231, 230),
        reversal(232, 230),
        reversal(233, 230, "2024-05-01"),
    ]
    return (
        rows
        + rng.choices(rows, k=40)
        + reversal_chain
        + cycles_and_orphans
        + refunds
        + _make_edge_case_records(transaction, TRANSACTIONS.columns, 1000)
    )


def _merchants(rng: random.Random) -> list[dict]:
    rows = [
        merchant(
            rng.choice([1, 1, 1, 1, *range(2, 9)]),
            _random_timestamp(rng),
            status=rng.choice(["activo", "suspendido", "inactivo", "baja"]),
            risk_level=rng.choice(["bajo", "medio", "alto", None]),
            country=rng.choice(["PE", "Chile", None]),
            source_file=rng.choice(["merchants/a.json", "merchants/b.json"]),
        )
        for _ in range(120)
    ]
    return rows + rows[:10] + _make_edge_case_records(merchant, MERCHANTS.columns, 1000)


def _users(rng: random.Random) -> list[dict]:
    segments = ["vip", "new", None]
    phones = ["1", None]
    rows = [
        user(
            rng.randrange(1, 14),
            _random_timestamp(rng),
            segment=rng.choice(segments),
            phone=rng.choice(phones),
        )
        for _ in range(50)
    ]
    shuffled_ids = rng.sample(range(100, 112), 12)
    linked_users = [
        user(n, document_id=f"D{index // 2}", email=f"{(index + 1) // 2}@e.example")
        for index, n in enumerate(shuffled_ids)
    ]
    placeholder_phone_users = [user(n, phone="999999999") for n in range(200, 300)]
    cross_column_collisions = [user(400, document_id="same"), user(401, email="same")]
    return (
        rows
        + rows[:5]
        + linked_users
        + placeholder_phone_users
        + cross_column_collisions
        + _make_edge_case_records(user, USERS.columns, 1000)
    )


def _make_landing_files() -> list[dict]:
    header = ",".join(TRANSACTIONS.columns)

    def make_csv_line(record_id, amount="10.00"):
        return f"{transaction_id(record_id)},USR-000001,MCH-00001,web,pago,{amount},PEN,2024-06-01,aprobado,"

    def make_merchant_record(record_id, **overrides):
        return {
            column: merchant(record_id)[column] for column in MERCHANTS.columns
        } | overrides

    ragged_lines = [
        header,
        make_csv_line(4) + ",x,y",
        make_csv_line(5) + ",",
        make_csv_line(6)[:40],
        header,
        "TOTAL,3",
        ",,,,,,,,,",
    ]
    mixed_type_record = make_merchant_record(
        2, status=True, merchant_name=7, country=""
    )
    content_by_path = {
        "transactions/plain.csv": f"{header}\n{make_csv_line(1)}\n{make_csv_line(1)}\n{make_csv_line(2, 'gratis')}",
        "transactions/again.csv": f"{header}\n{make_csv_line(1)}\n{make_csv_line(1)}\n{make_csv_line(2, 'gratis')}",
        "transactions/windows.csv": "\ufeff\r\n"
        + header
        + "\r\n\r\n"
        + make_csv_line(3, '"1,234.50"')
        + "\r\n  \r\n",
        "transactions/ragged.csv": "\n".join(ragged_lines),
        "transactions/drift.csv": 'amount,"a,b", campaña,STATUS,,transaction_id\n5,1,,ok,z,T\n"",,"x ""y""",,,\n',
        "transactions/header.csv": header + "\n",
        "transactions/empty.csv": "",
        "transactions/empty_too.csv": "",
        "transactions/long.csv": "\n".join(
            [header, *[make_csv_line(10 + n % 700, n) for n in range(2000)]]
        ),
        "users/a.txt": "|".join(reversed(USERS.columns))
        + '\n10/05/2024|vip|PE|1|e|d|"Ana | Sol"|USR-000001\n|x\n',
        "users/quotes.txt": 'user_id|full_name|registration_date\nU1|Ana "Sol" Luz\\|2024-05-10\nU2| |2024-05-10',
        "merchants/array.json": json.dumps(
            [make_merchant_record(1), make_merchant_record(1), mixed_type_record],
            indent=2,
        ),
        "merchants/object.json": " "
        + json.dumps(
            make_merchant_record(3, sede={"piso": [1]}, Risk_Level="alto", nota=None)
        ),
        "merchants/escapes.json": json.dumps(
            [make_merchant_record(4, merchant_name='Ñ "🙂"\n', nota=None), {}]
        ),
        "merchants/cut.json": json.dumps(
            [make_merchant_record(5), make_merchant_record(6)]
        )[:-30],
        "merchants/two.json": json.dumps(make_merchant_record(7))
        + "\n"
        + json.dumps(make_merchant_record(8)),
        "merchants/mixed.json": json.dumps([make_merchant_record(9), 3]),
        "merchants/nulls.json": "[null]",
        "merchants/null.json": "null",
        "merchants/scalar.json": "42",
        "merchants/apostrophes.json": "{'merchant_id': 'MCH-00010'}",
        "merchants/none.json": " [ ] ",
        "merchants/blank.json": " \n",
        "settlements/a.csv": "lote;monto\n1;2",
        "settlements/b.csv": "lote;monto\n1;2",
        "Transactions/a.csv": f"{header}\n{make_csv_line(1)}",
    }
    return [
        landing_file(
            path, text, utc_timestamp("2025-03-30") + timedelta(days=n // 2 % 2)
        )
        for n, (path, text) in enumerate(content_by_path.items())
    ]


def _make_events(rng: random.Random) -> list[dict]:
    def make_count():
        return rng.choice(
            [0, 7, "12", 2**40, -3, 1.5, 12.0, " 4", "n/a", None, 2**70, True]
        )

    def make_expectation():
        return {
            "name": rng.choice(["año", "id_ok", None]),
            "passed_records": make_count(),
            "failed_records": make_count(),
        }

    def make_details(event_type):
        fields = {
            "state": rng.choice(["RUNNING", "COMPLETED", None]),
            "name": rng.choice(
                [
                    "bronze.a",
                    "silver.b",
                    "gold.c",
                    "Gold.c",
                    "x.bronze.a",
                    "silver",
                    None,
                ]
            ),
            "status": rng.choice(["RUNNING", "COMPLETED", "FAILED", "failed", None]),
            "metrics": rng.choice(
                [{"num_output_rows": make_count(), "num_input_rows": make_count()}] * 4
                + [{}, None, "x", 5]
            ),
            "data_quality": rng.choice(
                [
                    {"expectations": value}
                    for value in (
                        [
                            make_expectation(),
                            3,
                            None,
                            [make_expectation()],
                            make_expectation(),
                        ],
                        [],
                        make_expectation(),
                        None,
                        "x",
                    )
                ]
                + [7]
            ),
        }
        payload = json.dumps(
            {
                event_type: {
                    name: value for name, value in fields.items() if rng.random() < 0.9
                }
            },
            indent=1,
        )
        return rng.choice(
            [payload] * 12
            + [None, "", payload[:-3], payload + "}", f"[{payload}]", "{}"]
        )

    def make_event(event_id):
        event_type = rng.choice(
            [
                "flow_progress",
                "flow_progress",
                "flow_progress",
                "update_progress",
                "create_update",
            ]
        )
        origin = {
            "update_id": rng.choice(["u1", "u2", "u3", None]),
            "flow_name": "unused",
            "batch_id": None,
        }
        return {
            "event_id": event_id,
            "event_ts": _random_timestamp(rng),
            "event_type": event_type,
            "log_level": rng.choice(["INFO", "ERROR", "error"]),
            "message": None,
            "origin": rng.choice([origin, origin, None]),
            "details": make_details(rng.choice([event_type] * 9 + ["flow_progress"])),
        }

    return [make_event(event_id) for event_id in rng.sample(range(1000), 400)]
