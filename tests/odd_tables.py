"""Small test tables consisting mostly of edge cases. All values, including corrupt ones, are synthetic.

The data satisfies only the constraints the real tables guarantee (IDs, non-null columns, finite doubles).
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from overstrata.schema import (
    ACCOUNT_COLUMNS,
    ACCOUNT_TYPES,
    HEADER_ALIASES,
    REQUIRED_COLUMNS,
    STANDARD_ALIASES,
)
from overstrata.sources.tables import SCHEMAS
from tests.support import make_arrow_table

BOM = "\N{BYTE ORDER MARK}"

_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Grand Total",
    "Unknown",
    'a,"b"\\',
    "x\r\ny",
    "Ｏ",
    "😀",
    "NULL",
]
_ITEM_COUNTS = [
    None,
    -3,
    -1,
    0,
    0,
    0,
    1,
    3,
    4,
    6,
    7,
    12,
    13,
    24,
    25,
    36,
    37,
    48,
    49,
    700,
]
_VALUES_BY_COLUMN = {
    "account_status": ["O", "0"] * 12
    + ["Open", "Active", "C", "o", *_EDGE_CASE_STRINGS],
    "business_flag": ["P", "B"] * 10
    + ["0", "1", "Personal", "Business", *_EDGE_CASE_STRINGS],
    "product_code": ["010", *_EDGE_CASE_STRINGS],
    "od_status": ["ODP Account"] * 8
    + ["Excluded", "odp account", "note " * 400, *_EDGE_CASE_STRINGS],
    "od_limit": [
        None,
        -500.0,
        -0.5,
        -0.0,
        0.0,
        0.25,
        500.0,
        500.75,
        1000.0,
        1e7,
        2.0**40,
    ],
    "reg_e_flag": ["Y", "N"] * 6
    + ["y", " Yes\t", "Y\xa0", "OPT IN", "Default Opt Out", *_EDGE_CASE_STRINGS],
    "open_date": [
        None,
        *(date(year, 12, 31) for year in (1900, 2009, 2010, 2025, 2026, 2099)),
    ],
    "avg_bal": [
        None,
        -1000.0,
        -999.5,
        0.0,
        99.75,
        100.0,
        1000.0,
        10000.0,
        100000.0,
        100000.5,
    ],
    "total_items": _ITEM_COUNTS,
    "paid_items": _ITEM_COUNTS,
    "returned_items": _ITEM_COUNTS,
    "deposit_count": [None, -2, 0, 1, 2, 3, 5, 6, 10, 11, 4000],
    "deposit_amount": [
        None,
        -320.0,
        -0.25,
        0.0,
        0.0,
        45.5,
        99.75,
        999.75,
        1250.0,
        1250000.25,
    ],
    "swipes": [None, -1, 0, 1, 2, 3, 40],
    "spend": [None, -5.5, 0.0, 250.25],
    "segment": ["Student", "student", *_EDGE_CASE_STRINGS],
}
_NUMBER_CELLS = (
    "0|1|2|7|13|49|-1| 6 |12.0|2.9|-0.5|.5|750.|+5|1e1|1.5E3|1e-3|1e999|007|1,024|$500|12d|0x1A|inf"
    "|NaN|NA|| |-|.|e5|１２|3\t7|\t4|x\t2| NA|0.99999999999999999e0"
).split("|")
_DATE_CELLS = (
    "2019-03-07| 2009-12-31 |3/7/2026|03/07/2010 9:05|12/31/2025 23:59|2/29/2020|2/29/2023|3/7/19"
    "|2019-3-7|2021-13-01|3/7/2019 25:00|0000-01-01|43831|2019|N/A|"
).split("|")


def write_edge_case_tables(output_dir: Path) -> None:
    """Generate all seven tables from a fixed seed and write them as Parquet."""
    rng = Random(7)
    files, lines = _generate_delivery(rng)
    rows_by_table = {
        "deposit_accounts": _generate_deposit_accounts(rng),
        "account_refreshes": _generate_refreshes(rng),
        "raw_accounts": _generate_raw_accounts(rng),
        "extract_files": files,
        "extract_lines": lines,
        "header_aliases": [*HEADER_ALIASES.items(), ("it's\\${x}", "segment")],
        "bank_profiles": [
            (
                "0001",
                "One",
                ["O", "0", "0"],
                ["P", None],
                ["B", "P"],
                False,
                date(2027, 1, 1),
            ),
            ("0002", None, None, None, None, None, None),
            ("0003", "Three", [], ["P"], [], True, date(2026, 5, 4)),
            ("7777", "No accounts", ["O"], ["P"], ["B"], True, None),
        ],
    }
    write_tables(output_dir, rows_by_table)


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> None:
    """Write every table as Parquet, leaving those not in ``rows_by_table`` empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def _generate_account(rng: Random, client_id: str, **fixed: object) -> dict:
    acct_no = rng.choice([None, "", "CONVERTED", *(f"{n:03}" for n in range(25))])
    values = {
        column: rng.choice(choices) for column, choices in _VALUES_BY_COLUMN.items()
    }
    return {"client_id": client_id, "acct_no": acct_no, **values, **fixed}


def _generate_deposit_accounts(rng: Random) -> list[dict]:
    client_specs = [
        ("0001", 500, {}),
        ("0002", 150, {}),
        ("0003", 60, {"acct_no": None}),
        ("0004", 60, {"total_items": 0}),
        ("0005", 60, {"total_items": -1}),
        ("0006", 60, {"reg_e_flag": "N", "business_flag": "P"}),
        ("0007", 3, dict.fromkeys(ACCOUNT_COLUMNS)),
        (
            "0008",
            40,
            {c: None for c, dtype in ACCOUNT_TYPES.items() if dtype != "string"},
        ),
        *((f"9{n:03}", n, {}) for n in range(1, 9)),
    ]
    rows = [
        _generate_account(rng, client_id, **fixed)
        for client_id, n, fixed in client_specs
        for _ in range(n)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, -5)]


def _generate_refreshes(rng: Random) -> list[dict]:
    as_of_dates = [
        None,
        date(2026, 4, 30),
        date(2026, 5, 31),
        date(2026, 6, 30),
        date(2026, 9, 30),
    ]
    start = datetime(2026, 5, 1, tzinfo=UTC)
    rows = [
        {
            "refresh_id": refresh_id,
            "as_of": None if client_id == "0004" else rng.choice(as_of_dates),
            "received_at": start + timedelta(days=40 * rng.randrange(4)),
            **_generate_account(rng, client_id),
        }
        for refresh_id, client_id in enumerate(
            rng.choices(["0001", "0002", "0004", "8000"], k=600)
        )
    ]
    return rows + rng.sample(rows, 60)


def _cell(rng: Random, column: str) -> str | None:
    if ACCOUNT_TYPES[column] == "date":
        return rng.choice(_DATE_CELLS)
    if ACCOUNT_TYPES[column] != "string":
        return rng.choice([None, *_NUMBER_CELLS])
    return _generate_account(rng, "")[column]


def _generate_raw_accounts(rng: Random) -> list[dict]:
    paths = [
        "a/0001_x.csv",
        "b/0001_x.csv",
        "0003",
        "1234/relevé.csv",
        "a/",
        "",
        "x" * 300,
    ]
    return [
        {
            "row_id": row_id,
            "source_file": rng.choice(paths),
            **{
                header: _cell(rng, column)
                for header, column in STANDARD_ALIASES.items()
            },
        }
        for row_id in range(700)
    ]


def _format_csv_line(rng: Random, fields: list[str | None]) -> str:
    def format_field(field: str) -> str:
        needs_quotes = "," in field or '"' in field or rng.random() < 0.1
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(
        format_field((field or "").replace("\r\n", " ")) for field in fields
    )


def _generate_delivery(rng: Random) -> tuple[list[tuple], list[tuple]]:
    layouts = [
        ACCOUNT_COLUMNS,
        rng.sample(ACCOUNT_COLUMNS, len(ACCOUNT_COLUMNS)),
        REQUIRED_COLUMNS,
        (*REQUIRED_COLUMNS, "deposit_count", "swipes"),
        (*REQUIRED_COLUMNS, "deposit_amount", "od_limit"),
        (*REQUIRED_COLUMNS, "spend", "spend", "acct_no"),
        REQUIRED_COLUMNS[1:3],
    ]
    malformed_lines = [
        "",
        " ",
        ",",
        '""',
        '1,"open',
        '1,a"b',
        '1,"a"b',
        '1, "a"',
        "," * 40,
        "Page 2",
    ]
    headers, bodies = [], []
    for i, columns in enumerate(layouts):
        names = [f" {column.upper()}" if i % 2 else column for column in columns]
        header = _format_csv_line(rng, [*names, 'Town, "Región"', ""])
        rows = [
            [*(_cell(rng, column) for column in columns), "x", ""] for _ in range(90)
        ]
        headers.append(BOM * (i % 2) + header)
        bodies.append(
            [*(_format_csv_line(rng, row) for row in rows), header, *malformed_lines]
        )
    headers += [
        None,
        "",
        'acct_no,"open',
        "a;b",
        "IT'S \\${x}",
        ",".join(REQUIRED_COLUMNS),
    ]
    bodies += [malformed_lines] * 5 + [[], malformed_lines]
    received_at = datetime(2026, 4, 1, tzinfo=UTC)
    files = [
        (n, f"in/{n:04} list.csv", received_at, header)
        for n, header in enumerate(headers)
    ]
    lines = [
        (n, line_no, line)
        for n, body in enumerate(bodies)
        for line_no, line in enumerate(body, 2)
    ]
    return files, lines
