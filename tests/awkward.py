"""Small test tables that cover the audit's edge cases and boundary conditions.

All data is synthetic, including the deliberately malformed IDs and CSV text. Values are
sampled from short lists to produce many duplicates, ties and chains of similar rows.
"""

import random
from datetime import datetime, timedelta

from tests.rows import timestamp_at, entry, make_txn_id

LONG_MEMO = " ".join(f"pallet{number % 37}" for number in range(45))

TIMES = [
    *(
        timestamp_at(hours, micros)
        for hours in range(0, 480, 24)
        for micros in (0, 0, -1, 1)
    ),
    *(timestamp_at(hours) for hours in (1, 47, 49, 71, 73, 95, 97)),
    *[timestamp_at(48)] * 12,
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 1, 31, 23, 59, 59, 999999),
    datetime(2023, 2, 1),
    datetime(2024, 10, 3),
    datetime(2024, 12, 2),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 0, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1970, 1, 1),
    datetime(2044, 6, 1),
    *[None] * 3,
]
AMOUNTS = [
    *("10", "10", "20", "25", "30", "45", "60", "100", "100", "135", "175"),
    *("0", "-20", "0.0001", "0.07", "0.005", "4995", "123456789.1234", None),
]
DESCRIPTIONS = [
    *["Till takings"] * 6,
    *(
        "TAKINGS/TILL",
        "TRF TILL TAKINGS",
        " Till  takings ",
        "till taking",
        "Tilltakings",
    ),
    *(
        "Acme invoice 1001",
        "ACME, INVOICE #1002",
        "acme inv 1001",
        "invoice 2071 Acme Ltd",
    ),
    *("sale", "sales", "abcde", "abcdx", 'say "hi", c:\\x\\', "line\nbreak\r\nagain\t"),
    *(
        "Café Zoë 7",
        "Cafe\u0301 Zoe_7",
        "Платёж аренда",
        "ПЛАТЁЖ АРЕНДЫ",
        "ペラ 𠀀 🧾 ﬁ",
        "ペラ 𠀀 ﬁx",
    ),
    *(LONG_MEMO, LONG_MEMO + "x", "a" * 161 + "b" * 39, "a" * 161 + "c" * 39),
    *("a" * 151 + "d" * 49, "", " ", "***", "N/A", None),
]
SHARED_IDS = [make_txn_id(0)] * 8 + [make_txn_id(number) for number in range(1, 40)]
LEDGER_IDS = [
    "TX1234567890",
    "TX1234567890",
    "tx0000000001",
    "TX555",
    "TX",
    "",
    "TX000000000٧",
]
BANK_IDS = [
    "TX1234567809",
    "TX1234567891",
    "TX123456789",
    "1234567890",
    "TX1234567890\n",
    "N/A",
]

HEADER = "Date,Amount,Description,Transaction_ID"
EDGE_CASE_RECORDS = [
    "2024-01-05,10,plain,TX0000000001",
    '"2024-01-05 10:00:00","  +7.50 ","say ""hi"", twice","TX0000000002"',
    '2024-01-05T10:00:00.123456,.5,"line\nbreak",N/A',
    '2024-01-05T10:00:00.1234567,5.,"",""',
    "2025-01-01 00:00:00,0.00005, padded ,None",
    "2025-01-01 00:00:00.000001,0.00004,future,tx0000000003",
    "2024-02-30,1e3,no such day,TX0000000004 ",
    "2024-1-5,１２,loose,TX12",
    "2024-01-05 24:00:00,99999999999999.99995,overflow,",
    '2024-01-05 10:00,"1,000",no seconds,null',
    " 2024-01-05,-3,back\\slash,nan",
    "0000-01-01,- 3,year zero,",
    "NULL,NaN,NA,n/a",
    "2024-01-05,10",
    "2024-01-05,10,one,TX0000000005,too many",
    '2024-01-05,10,"unclosed,TX0000000006',
    '2024-01-05,10,in"side,TX0000000007',
    '2024-01-05,10,"after"wards,TX0000000008',
    ",,,",
    " ",
    "",
    HEADER,
]
EDGE_CASE_FILES = [
    [HEADER, *EDGE_CASE_RECORDS],
    ['\ufeff"Date","Amount","Description","Transaction_ID",Amount', *EDGE_CASE_RECORDS],
    ["Date,amount,Description,Payment", *EDGE_CASE_RECORDS[:3], EDGE_CASE_RECORDS[15]],
    ['Date,"Amount,Description,Transaction_ID', *EDGE_CASE_RECORDS[:2]],
    [HEADER, "2024-01-05,10,warned only,TX12"],
    [HEADER],
    [],
]


def _generate_book(
    rng: random.Random, num_rows: int, side_ids: list[str], own_account: int
) -> list[dict]:
    row_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-200, 2000), num_rows - 2)]
    txn_ids = [None] * 70 + SHARED_IDS + side_ids * 3
    rows = [
        entry(
            row_id,
            rng.choice(txn_ids) if index >= 40 else make_txn_id(100 + index),
            rng.choice(AMOUNTS),
            rng.choice(DESCRIPTIONS),
            rng.choice(TIMES),
            rng.choice([1, 1, 1, 1, 1, -2, -2, own_account]),
            datetime(2024, 6, 25) + timedelta(days=rng.randrange(12)),
        )
        for index, row_id in enumerate(row_ids)
    ]
    for row in rows[-15:]:
        row.update(
            txn_ts=timestamp_at(48),
            amount=rows[-1]["amount"],
            description="Till takings",
        )
    for row in rows[-19:-15]:
        row.update(txn_ts=None, amount=None, description=None)
    return rows


def _generate_valid_file(rng: random.Random, side: str) -> list[str]:
    amounts = ["900", "95.5", "9", "0.9"] + (["0", "-4"] if side == "bank" else [])
    txn_ids = [make_txn_id(number) for number in range(30)] + [""] * rng.randrange(
        2
    ) * 5
    records = (
        f"x,{rng.choice(txn_ids)},Sale,{rng.choice(amounts)},{timestamp_at(rng.randrange(30))}"
        for _ in range(rng.choice([3, 45]))
    )
    return ["Branch,Transaction_ID,Description,Amount,Date", *records]


def _generate_exports(rng: random.Random) -> tuple[list[dict], list[dict]]:
    deliveries = [(1, "ledger", 0, [HEADER]), (2, "bank", 0, [HEADER])]
    for case_no, csv_lines in enumerate(EDGE_CASE_FILES):
        deliveries += [
            (10 + case_no, "ledger", 3, csv_lines),
            (10 + case_no, "bank", 1, _generate_valid_file(rng, "bank")),
            (20 + case_no, "bank", 3, csv_lines),
            (20 + case_no, "ledger", 1, _generate_valid_file(rng, "ledger")),
            (10 + case_no, "ledger", 2, _generate_valid_file(rng, "ledger")),
        ]
    for audit_id in range(30, 35):
        for side in ("ledger", "bank") * 3:
            deliveries.append(
                (audit_id, side, rng.randrange(4), _generate_valid_file(rng, side))
            )
    rng.shuffle(deliveries)

    files = []
    lines = [{"file_id": 9999, "line_no": 2, "line_text": "of an unlisted file"}]
    for file_id, (audit_id, side, day, csv_lines) in enumerate(deliveries):
        metadata = {"file_name": "books.csv", "received_ts": timestamp_at(24 * day)}
        files.append(
            {"file_id": file_id, "audit_id": audit_id, "side": side, **metadata}
        )
        lines += [
            {"file_id": file_id, "line_no": 1 + 2 * index, "line_text": line}
            for index, line in enumerate(csv_lines)
        ]
    return files, lines + lines[::7]


def _generate_findings(rng: random.Random) -> list[dict]:
    base_findings = [
        {
            "finding_type": rng.choice(
                ["Ledger Only"] * 8 + ["Bank Only", "Duplicate in Bank"]
            ),
            **entry(
                0,
                rng.choice([None, "N/A", "", make_txn_id(1)]),
                *map(rng.choice, (AMOUNTS, DESCRIPTIONS, TIMES)),
            ),
        }
        for _ in range(170)
    ]
    base_findings += [{"finding_type": "Zero Bank Amount", **entry(0, amount=0)}] * 4
    base_findings += [
        {"finding_type": "Benford Anomaly", **entry(0, "N/A", None, txn_ts=None)}
    ] * 9
    return [
        {
            **rng.choice(base_findings),
            "finding_id": finding_id,
            "run_no": rng.choice([1, 2, 3, 7, 9]),
            "severity": rng.choice(["High", "Low"]),
            "notes": rng.choice(["", "N/A", 'marked "open", again']),
        }
        for finding_id in rng.sample(range(5000), 500)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    files, lines = _generate_exports(rng)
    return {
        "ledger_entries": _generate_book(rng, 420, LEDGER_IDS, own_account=3),
        "bank_entries": _generate_book(rng, 380, BANK_IDS, own_account=4),
        "export_files": files,
        "export_lines": lines,
        "prior_findings": _generate_findings(rng),
        "payables_ledger": _generate_book(rng, 700, LEDGER_IDS, own_account=3),
        "payables_bank": _generate_book(rng, 250, BANK_IDS, own_account=4),
    }
