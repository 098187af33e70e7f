"""Small synthetic tables of edge cases: ties, nulls, duplicates, hot keys and malformed text."""

import hashlib
import json
import random
from datetime import timedelta

from hearthbook.functions.money import MONEY
from hearthbook.functions.replies import REPLY_KEYS
from hearthbook.operators.account_rows import get_layout_columns
from hearthbook.plans.matching.queries import MARKETPLACE_DESCRIPTION
from hearthbook.sources import tables as t
from hearthbook.sources.layouts import LAYOUTS
from hearthbook.sources.specs import DATETIME, NUMERIC, TEXT
from tests.support import at

NAMES = [
    *[MARKETPLACE_DESCRIPTION] * 4,
    "CAFE",
    "CAFE",
    "CAFE ",
    "cafe",
    "LOT  1",
    "LOT 1",
    "Émile",
    "\uffee",
    "\U0001f600",
    "unknown shop",
    "",
    None,
]
CATEGORIES = ["AMAZON", "Food", "Food, Drink", "Drink", "", None]
PLACES = [None, None, None, "", "X"]
AMOUNTS = ["5", "5", "5", "-5", "-5", "10", "-10", "0", "0.0001", "900", None]
PATHS = ["{}/a.csv"] * 9 + ["{}/b c+%.CSV", "{}/2025/a.csv", "{}.csv", "{}/a.txt"]
CELLS = {
    DATETIME: [
        "1/15/2024",
        "01/15/2024",
        "1/15/24",
        " 2024-01-15 ",
        "2024-03-10T02:30:00",
        "2024-11-03 01:30:00",
        "2024-03-31T23:30:00.5-07:00",
        "2024-01-15T10:00:00Z",
        "7:05:09",
        "3/15/2024 9:30",
        "2/30/2024",
        "1/1/1677",
        "1/15/2024 24:00",
        "pending",
        "",
    ],
    NUMERIC: [
        "5",
        "25.0",
        "$5.00",
        '"- $1,234.50"',
        "(12.30)",
        "12.30-",
        "-.00005",
        "1e15",
        "N/A",
    ],
    TEXT: [
        "LOT 1",
        "LOT 12",
        "CAFE",
        " CAFE\u00a0",
        "AMAZON",
        "debit",
        '"a,\r\n ""b"""c',
        'x"y',
        '"null"',
        " ",
        "",
    ],
}


def tables(seed):
    rng = random.Random(seed)
    row_counts = {t.CARD_ROWS: 700, t.BANK_ROWS: 400}
    rows_by_table = {
        table: _generate_account_rows(rng, table, row_counts.get(table, 150))
        for table in t.ACCOUNT_TABLES
        if table != t.OTHER_ROWS
    }
    rows_by_table[t.BANK_ROWS] += _generate_monthly_bills(rows_by_table[t.BANK_ROWS][0])
    return rows_by_table | {
        t.ACCOUNT_SPECS: _build_specs(),
        t.STATEMENT_FILES: _generate_files(rng),
        t.MERCHANTS: _generate_merchants(rng),
        t.PROVIDER_REPLIES: _generate_replies(rng),
    }


def _random_timestamp(rng):
    start = at(rng.choice(["2023-12-30", "2024-03-30", "2024-03-30", "2024-10-30"]))
    return start + timedelta(
        days=rng.randrange(5), hours=rng.choice([0, 4, 4.5, 5, 23])
    )


def _generate_account_rows(rng, table, count):
    accounts = [name for name, layout in LAYOUTS.items() if layout.table == table]
    choices = {
        "household_id": [1, 1, 1, 1, 2, 3],
        "account": [accounts[0]] * 4 + accounts + ["stray"],
        "unique_hash": [f"{i:064x}" for i in range(12)],
        "tags": ["", "", "", "", "duplicate", "Duplicate", None],
        "created": ["2024-02-01", "2024-06-30T23:59:59", "2024-07-01", "2024-12-01"],
        "category": CATEGORIES,
        "tx_type": ["debit", "debit", "Debit", "credit", "", None],
        "order_ref": [None, *map(str, range(60))],
        "from_name": [None, "", *(f"person {i}" for i in range(90))],
    }
    choices["to_name"] = choices["from_name"]

    def generate_value(name, data_type):
        if name in choices:
            return rng.choice(choices[name])
        if data_type == "timestamp":
            return _random_timestamp(rng) if rng.random() < 0.9 else None
        return rng.choice({"string": NAMES, MONEY: AMOUNTS}.get(data_type, [None]))

    return [
        {
            name: generate_value(name, data_type)
            for name, data_type in table.columns.items()
        }
        | {"row_id": row_id}
        for row_id in rng.sample(range(1, 5000), count)
    ]


def _generate_monthly_bills(template_row):
    bill = template_row | {"account": "psecuch", "tags": "", "description": "RENT"}
    days = [
        "2023-09-30",
        "2023-10-31",
        "2023-11-10",
        "2023-12-15",
        "2024-01-10",
        "2024-02-09",
    ]
    return [
        bill | {"row_id": 9000 + i, "tx_date": f"{day}T12:00", "amount": -70 - i // 3}
        for i, day in enumerate(days)
    ]


def _build_specs():
    overrides = {
        "amexcc": {"hash_columns": ["Description", "Absent", "Amount"]},
        "amexsv": {"headers": ["Date", "Type", "Amount"], "header_row": 2},
        "chasecc": {
            "header_row": 0,
            "headers": [],
            "required_columns": ["Memo", "Amount", "Memo"],
        },
        "citicc": {
            "hash_columns": ["Debit", "Debit", None],
            "ignore_hashes": [
                None,
                "nothing",
                hashlib.sha256(b"citicc5.05.0").hexdigest(),
            ],
        },
        "chasemo": {"numeric_columns": ["Date"], "hash_columns": ["Absent"]},
        "venmo": {"header_row": 3, "required_columns": ["ID", "Absent"]},
    }
    specs = []
    for account in LAYOUTS:
        column_types = get_layout_columns(account).items()
        spec = {
            "account": account,
            "datetime_columns": [
                name for name, data_type in column_types if data_type == DATETIME
            ],
            "numeric_columns": [
                name for name, data_type in column_types if data_type == NUMERIC
            ],
        }
        specs.append(spec | overrides.get(account, {}))
    return specs


def _generate_files(rng):
    files = []
    for file_id in rng.sample(range(1, 999), 150):
        account = rng.choice(["amexcc"] * 6 + list(LAYOUTS))
        path = rng.choice(PATHS)
        file = {
            "file_path": path.format(account),
            "csv_text": _generate_csv_text(rng, account),
        }
        if files and rng.random() < 0.15:
            file = rng.choice(files)
        offset = timedelta(minutes=15 * rng.randrange(80))
        metadata = {"file_id": file_id, "arrived_at": at("2025-04-05T12:00") + offset}
        files.append(file | metadata | {"household_id": rng.choice([1, 1, 1, 2])})
    return files


def _generate_csv_text(rng, account):
    columns = list(get_layout_columns(account).items())
    schema_change = rng.randrange(14)
    if schema_change == 0:
        rng.shuffle(columns)
    elif schema_change in (1, 2, 3):
        columns.append((["Extra ", "NA", columns[0][0]][schema_change - 1], TEXT))
    elif schema_change == 4:
        columns[-1] = ("Renamed", TEXT)
    lines = [",".join(name for name, _ in columns)] * {"amexsv": 0, "venmo": 3}.get(
        account, 1
    )
    for _ in range(rng.choice([0, 1, 5, 31, 32, 70])):
        cells = [rng.choice(CELLS[data_type]) for _, data_type in columns]
        lines.append(",".join(cells[: rng.choice([2, *[None] * 9])]))
        lines += rng.choice([[]] * 8 + [[""], [" \t"]])
    lines += rng.choice([[]] * 14 + [['1,"never closed'], ["," * len(columns)], [""]])
    return rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n", "\r"]).join(lines)


def _generate_merchants(rng):
    names = sorted(set(NAMES) - {None, "unknown shop", "Émile"}) + [
        f"m{n}" for n in range(60)
    ]
    return [
        {
            "merchant_id": name,
            **{key: rng.choice(PLACES) for key in ("city", "region", "country")},
            "phone_number": rng.choice(
                [None, "-", *(f"({rng.randrange(25)})" for _ in range(6))]
            ),
            "url": rng.choice(
                [None, "", "7", *(f"{c}{rng.randrange(25)}" for c in "ÉéÉé")]
            ),
            "category": rng.choice(CATEGORIES + [None] * 25),
            "tx_category": rng.choice(CATEGORIES + ["Drink,Food"]),
            "gpt_category": rng.choice(CATEGORIES),
        }
        for name in names
    ]


def _generate_replies(rng):
    names = ["CAFE", " CAFE\n", "", *(f"m{i}" for i in range(25))]
    replies = []
    for reply_id in range(1, 200):
        items = [
            {
                key: rng.choice(names)
                for key in [*REPLY_KEYS, "url"]
                if rng.random() < 0.8
            }
            for _ in range(rng.randrange(4))
        ]
        text = json.dumps(items, indent=rng.choice([None, 1]))
        malformed_texts = [
            None,
            text[:-1],
            f" {text}",
            f"{text} []",
            '[{"city": null}]',
            '[{"city": 1}]',
            "[null]",
            "[[]]",
            '[{"city": "a",}]',
            '[{"x": NaN}]',
            "[{'city': 'a'}]",
            "{}",
            "",
        ]
        duplicate_key_texts = ['[{"merchant": 1, "merchant": "m1", "x": [null]}]']
        reply = {
            "reply_id": reply_id,
            "request_id": rng.choice([1, rng.randrange(40), rng.randrange(40)]),
            "received_at": _random_timestamp(rng),
            "requested": rng.choices([*names, None], k=rng.randrange(5)),
            "reply_text": rng.choice(
                [text] * 8 + malformed_texts + duplicate_key_texts
            ),
        }
        replies += [reply] * rng.choice([1, 1, 1, 2])
    return replies
