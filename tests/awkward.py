"""Input tables that satisfy their key constraints but are otherwise filled with edge cases for each type.

All data is synthetic, including the deliberately corrupted files and service replies.
The data is skewed: one hospital, one patient id and one duplicate group each account for about a third of the rows.
"""

import datetime
import json
import math
import random

from tests.support import HIGH_RISK, DEFAULT_STAY
from wardlight.presets import DEPARTMENTS
from wardlight.schema import DISCHARGE_COLUMNS

HEADER = ",".join(DISCHARGE_COLUMNS)
MAX_INT32 = 2**31 - 1

# The emoji sorts after U+FFEE by code point, but before it in UTF-16.
UNICODE_SORT_EDGE_CASES = ["😀", "\uffee"]

EDGE_CASE_VALUES = {
    "patient_id": [
        None,
        None,
        "",
        " ",
        "p12",
        " P0000000007 ",
        "P0000000007\n",
        "P00000000001",
        "P١٢",
        "Mr. X",
    ]
    + UNICODE_SORT_EDGE_CASES,
    "age": [None, -1, 0, 999, MAX_INT32],
    "department": [
        None,
        "",
        "cardiology",
        "Oncology ",
        "Orthopédie",
        "Orthope\u0301die",
        *UNICODE_SORT_EDGE_CASES,
        "ÉTAGE",
        "étage",
    ],
    "admit_date": [None, datetime.date(1970, 1, 1), datetime.date(2030, 1, 1)],
    "discharge_date": [None, datetime.date(2021, 2, 28), datetime.date(1, 2, 1)],
    "length_of_stay": [None, -1, 0, 365, MAX_INT32, -MAX_INT32],
    "discharge_disposition": [
        None,
        "",
        "ama",
        "NA",
        'Home, "family" \\',
        "Home\nwith son\u2003",
        "a\r\nb\r",
    ]
    + ['"', "#1", "x" * 5000],
    "insurance_type": [None, "", "  ", " Private", "Privé", "\\N", "null", "\t"],
    "prev_admissions_12m": [None, -1, 99, MAX_INT32],
    "num_medications": [None, -3],
    "total_bill_usd": [
        None,
        -9999.0,
        -9999.0,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -5.5,
        500.0,
        200000.0,
        1e-7,
        3.5e9,
    ],
    "readmission_30d": [None, None, None, -1, 2, 9],
}
WEIGHTS = [0.11, 0.2, 0.0, None, math.nan, -3.0, math.inf]
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "NA",
        "null",
        "#N/A",
        " NA",
        "1.0",
        "01",
        "+1",
        "1?",
        "10",
        "-1",
        "-0",
        "2.50",
        "5.",
        ".5",
    ],
    *["1e1", "NaN"],
    *[
        " 7 ",
        "\t7",
        "٧",
        "2147483648",
        "-2147483648",
        "1.00",
        "-9999",
        "-9999.0",
        "-9999.00",
        "-9999.000",
        "Infinity",
    ],
    *[
        "2023-02-29",
        "2024-02-29",
        "2023-1-5",
        "0000-01-01",
        "2023-01-05 ",
        "2023-01-05T00",
        "\u00a0x\ufeff",
        "12d",
    ],
    *[
        '"a,b"',
        '"say ""hi"""',
        '""',
        '""""',
        '"open',
        'in"side',
        '"shut"x',
        '" 7"',
        '"NA"',
        "back\\",
        '"back\\"',
    ],
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    tables = {
        "discharges": _generate_discharges(rng),
        "feed_files": _generate_feed_files(rng),
        "export_lines": _generate_export_lines(rng),
        "discharge_corrections": _generate_corrections(rng),
        "rewrite_replies": _generate_replies(rng),
        "facilities": [
            {
                "facility_id": facility_id,
                "facility_name": rng.choice(["North", "South", None]),
                "network": network,
            }
            for facility_id, network in {
                1: "East",
                2: "east",
                3: None,
                4: "UNKNOWN",
                5: "East",
                77: "Idle",
            }.items()
        ],
        "department_weights": [
            {
                "facility_id": facility_id,
                "department": department,
                "weight": rng.choice(WEIGHTS),
            }
            for facility_id in (1, 2, 3, 77)
            for department in (*DEPARTMENTS[1:], "cardiology")
        ],
        "expectation_rules": _generate_rules(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_stay(rng: random.Random, discharge_date: datetime.date) -> dict:
    length_of_stay = rng.choice([1, 2, 7, 8, 10, 13, 14, 20])
    return {
        "patient_id": (
            "P0000000000" if rng.random() < 1 / 3 else f"P{rng.randrange(150):010d}"
        ),
        "age": rng.choice([30, 69, 70, 74, 75, 90]),
        "department": rng.choice(DEPARTMENTS),
        "admit_date": discharge_date - datetime.timedelta(length_of_stay),
        "discharge_date": discharge_date,
        "length_of_stay": length_of_stay,
        "discharge_disposition": rng.choice(
            ["Home", "AMA", "Skilled Nursing", "Rehab Facility"]
        ),
        "insurance_type": rng.choice(["Medicare", "Private"]),
        "prev_admissions_12m": rng.randrange(6),
        "num_medications": rng.choice([2, 9, 10, 11, 12, 18]),
        "total_bill_usd": round(rng.lognormvariate(9, 1), 2),
        "readmission_30d": rng.randrange(2),
    }


def _generate_discharges(rng: random.Random) -> list[dict]:
    rows = [DEFAULT_STAY | HIGH_RISK] * 600
    for _ in range(1200):
        discharge_date = datetime.date(2023, 1, 1) + datetime.timedelta(
            rng.randrange(730)
        )
        received_at = datetime.datetime.combine(
            discharge_date, rng.choice([datetime.time.min, datetime.time.max])
        )
        overrides = {
            column: rng.choice(values)
            for column, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.12
        }
        stay = (
            _generate_stay(rng, discharge_date)
            | overrides
            | {"facility_id": rng.randrange(1, 9)}
        )
        rows.append(
            stay
            | {
                "received_at": received_at
                + datetime.timedelta(rng.choice([1, 1, 2, 40]))
            }
        )
    rows.append(DEFAULT_STAY | dict.fromkeys(DISCHARGE_COLUMNS) | {"facility_id": 50})
    rows.append(
        DEFAULT_STAY
        | {"facility_id": 51, "received_at": datetime.datetime(2024, 12, 1)}
        | HIGH_RISK
    )
    rng.shuffle(rows)
    return [row | {"record_id": record_id} for record_id, row in enumerate(rows, -5)]


def _fields(
    rng: random.Random,
    discharge_date: datetime.date,
    columns: list[str],
    edge_case_rate: float,
) -> list[str]:
    stay = _generate_stay(rng, discharge_date)
    return [
        (
            rng.choice(EDGE_CASE_FIELDS)
            if rng.random() < edge_case_rate
            else str(stay.get(column, "x"))
        )
        for column in columns
    ]


def _generate_feed_files(rng: random.Random) -> list[dict]:
    files = []
    for file_id in range(1, 200):
        run_date = datetime.date(2025, 1, 2) + datetime.timedelta(rng.randrange(12))
        columns = list(DISCHARGE_COLUMNS)
        if rng.random() < 0.4:
            columns = rng.sample(
                [*columns, "ward", "", "age", "age", "AGE", *UNICODE_SORT_EDGE_CASES],
                rng.randrange(15, 20),
            )
        rows = [
            _fields(
                rng,
                run_date - datetime.timedelta(rng.choice([1, 1, 1, 2])),
                columns,
                0.1,
            )
            for _ in range(rng.randrange(9))
        ]
        if rows and rng.random() < 0.2:
            rows.insert(0, rng.choice([[], rows[0], rows[0][:5], [*rows[0], "more"]]))
        delimiter, line_ending = rng.choice([",", ",", " , ", "\u00a0,\t"]), rng.choice(
            ["\n", "\r\n"]
        )
        body = rng.choice(["", "\ufeff", "\n "]) + "".join(
            delimiter.join(row) + line_ending for row in [columns, *rows]
        )
        if rng.random() < 0.1:
            body = rng.choice(
                [
                    None,
                    "",
                    " \r\n",
                    ",",
                    "<html>\n<p>down</p>",
                    HEADER,
                    f"{HEADER}\n\n\n,",
                ]
            )
        elif files and rng.random() < 0.15:
            body = files[len(files) % 3 - 1]["body"]
        pulled_at = datetime.datetime.combine(run_date, datetime.time(7, 30))
        metadata = {
            "facility_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 9]),
            "run_date": run_date,
            "pulled_at": pulled_at,
        }
        files.append({"file_id": file_id, **metadata, "body": body})
    return files + rng.sample(files, 40) + [files[3]] * 100


def _generate_export_lines(rng: random.Random) -> list[dict]:
    lines = []
    for line_id in range(900):
        export_id = line_id % 30
        fields = _fields(
            rng, datetime.date(2023, 5, 1), list(DISCHARGE_COLUMNS), export_id / 200
        )
        if rng.random() < 0.2:
            fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        lines.append(
            {"line_id": line_id, "export_id": export_id, "line": ",".join(fields)}
        )
    edge_case_lines = [
        None,
        "",
        " ",
        HEADER,
        HEADER + " ",
        "," * 10,
        "," * 11,
        "," * 12,
        '"' + 'a""' * 9000 + '"' + "," * 11,
    ]
    return lines + [
        {"line_id": -i, "export_id": 99, "line": line}
        for i, line in enumerate(edge_case_lines, 1)
    ]


def _generate_corrections(rng: random.Random) -> list[dict]:
    corrections = [
        {
            "correction_id": correction_id,
            "record_id": 17 if rng.random() < 1 / 3 else rng.randrange(1000, 1900),
            "corrected_at": datetime.datetime(2025, 1, rng.randrange(1, 4)),
            "patient_id": rng.choice([None, None, "P0000000000", "p0000000000", ""]),
            "total_bill_usd": rng.choice([None, None, 1200.0, -9999.0, math.nan]),
            "readmission_30d": rng.choice([None, 0, 1]),
        }
        for correction_id in range(1800)
    ]
    return corrections + rng.sample(corrections, 100)


def _generate_replies(rng: random.Random) -> list[dict]:
    def build_body(*contents) -> str:
        return json.dumps(
            {
                "choices": [{"message": {"content": content}} for content in contents],
                "usage": {},
            }
        )

    valid = build_body('Held "today".\né😀 ')
    bodies = [
        *[
            valid,
            f" {valid}\n",
            build_body("first", "second"),
            build_body(" "),
            build_body("null"),
            build_body("7"),
            build_body("ok", 7),
        ],
        *[
            None,
            "",
            "null",
            "<html>",
            build_body(),
            build_body(None),
            build_body(""),
            build_body("", "second"),
        ],
        *[build_body(7), build_body({"a": "b"})],
        *[
            valid[:-1],
            valid[:-14],
            valid + "}",
            valid + " x",
            valid + valid,
            f"[{valid}]",
            build_body("quoted").replace('"', "'"),
        ],
        *[
            '{"choices": {"message": {"content": "no list"}}}',
            '{"choices": [{"message": {"content": "ok"}}, 3]}',
        ],
    ]
    replies = [
        {
            "reply_id": reply_id,
            "file_id": rng.randrange(220),
            "replied_at": datetime.datetime(2025, 1, rng.randrange(1, 3)),
            "http_status": rng.choice([200, 200, 200, 200, 429, None]),
            "body": rng.choice(bodies),
        }
        for reply_id in range(700)
    ]
    return replies + rng.sample(replies, 30)


def _generate_rules() -> list[dict]:
    rules = [
        *[
            ("not_null", column, None, None, None)
            for column in (*DISCHARGE_COLUMNS, "record_id", "Age", None)
        ],
        ("between", "age", 18.0, 74.5, None),
        ("between", "age", 90.0, 18.0, None),
        ("between", "total_bill_usd", None, None, None),
        ("between", "total_bill_usd", math.nan, 5000.0, None),
        ("between", "total_bill_usd", 0.0, math.nan, None),
        ("between", "admit_date", 0.0, 1.0, None),
        ("in_set", "department", None, None, ["Oncology", "Oncology", None, ""]),
        ("in_set", "department", None, None, [None]),
        ("in_set", "insurance_type", None, None, []),
        ("in_set", "patient_id", None, None, None),
        ("in_set", "age", None, None, ["30"]),
        ("NOT_NULL", "age", None, None, None),
        (None, "age", None, None, None),
    ]
    columns = ("kind", "column_name", "min_value", "max_value", "allowed_values")
    return [
        {"rule_id": i * 10**9, **dict(zip(columns, rule, strict=True))}
        for i, rule in enumerate(rules)
    ]
