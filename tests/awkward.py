"""Synthetic input tables sampled from small value pools so ties, boundary values, nulls and malformed text are common."""

import math
import random
from datetime import date, timedelta, timezone

from tests.records import (
    ABUJA,
    ACCRA,
    DAY,
    HOUR,
    LAGOS,
    MINUTE,
    NULL_POSITION,
    as_json,
    message,
    moment,
    payment,
)
from txwatch.schemas import TRANSACTION_FIELDS

ACCOUNT_IDS = [
    *["ACC1"] * 12,
    *(f"ACC{number}" for number in range(2, 12)),
    "acc2",
    " ACC3 ",
    "",
    None,
]
POSITIONS = [
    *[LAGOS, ABUJA, ACCRA] * 3,
    NULL_POSITION,
    {"latitude": 0.0, "longitude": 0.0},
    {"latitude": 89.9, "longitude": 170.0},
    {"latitude": -16.8, "longitude": -180.0},
    {"latitude": 91.0, "longitude": 3.4},
    {"latitude": math.nan, "longitude": 3.4},
]
PLACE_COORDINATES = [
    (None, 1.0),
    (6.6, 3.4),
    (6.6, 3.4),
    (6.5, 3.7),
    (9.5, 7.5),
    (5.6, 0.26),
    (89.9, -20.0),
    (-16.8, 179.8),
]
AMOUNTS = [
    0.5,
    0.5,
    0.99,
    0.0,
    -3.0,
    1.0,
    20.125,
    100.0,
    100.0,
    170.3,
    4e4,
    1e5,
    4e5,
    1e12,
    math.nan,
    math.inf,
    None,
]
READERS = ["ana", "bo", "cy", "di", None]
COLUMN_VALUES = {
    "customer_name": ["Test Holder", 'Zoë "Q"\nO\'Test', "𝒜", "ﬁ", " ", None],
    "amount": AMOUNTS,
    "currency": ["NGN", "NGN", "NGN", "USD", "USD ", "ngn", "ZZZ", "", None],
    "transaction_type": [
        "PURCHASE",
        "PURCHASE",
        "REFUND",
        "TRANSFER",
        "purchase",
        "GIFT",
        None,
    ],
    "channel": ["POS", "ATM", "ATM", " atm\t", None],
    "merchant_name": ["Corner Shop", " CORNER SHOP", "CAFÉ ÉLAN", "Unlisted", "", None],
    "merchant_category": ["GROCERY", "FUEL", "fuel", None],
    "location_country": [
        "Nigeria",
        "Nigeria",
        " nigeria\t",
        "Ghana",
        "Iran",
        "*",
        "",
        None,
    ],
    "status": ["SUCCESS", "FAILED", None],
    "ip_address": [
        "192.0.2.7",
        "192.0.2.256",
        "192.000.2.07",
        "192.0.2.7\n",
        "2001:db8::1",
        "",
        None,
    ],
}
# Day offsets from the start time that fall on or near rule window boundaries and job cutoffs.
DAY_OFFSETS = [-200, -70, -10, -9, 0, 0, 0, 20, 21, 22, 30, 30]
SECOND_OFFSETS = [
    0,
    0,
    0,
    1e-6,
    MINUTE,
    5 * MINUTE,
    5 * MINUTE + 1e-6,
    35 * MINUTE,
    HOUR,
    2 * HOUR,
    12 * HOUR,
    14 * HOUR,
]
DELAYS = [
    0,
    1,
    1,
    1,
    2,
    7,
    9 * MINUTE,
    10 * MINUTE,
    10 * MINUTE + 1e-6,
    -1e-6,
    -365 * DAY / 12,
    3 * DAY,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "try later",
    '{"transaction_id": "cut',
    "[]",
    "{}",
    "7",
    "null",
    '{"transaction_id": "a"} x',
]


def generate_edge_case_tables(seed: int = 0, size: int = 600) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice
    ids = [*(f"t{i}" for i in range(size)), "", " ", " t1", "T2"]

    def random_payment() -> dict:
        seconds = choice(DAY_OFFSETS) * DAY + choice(SECOND_OFFSETS)
        account_id = choice(ACCOUNT_IDS)
        aware_ts = moment(seconds).astimezone(timezone(timedelta(hours=13)))
        naive_ts = moment(seconds).replace(tzinfo=None)
        return payment(
            choice(ids),
            seconds,
            choice(DELAYS),
            account_id=account_id,
            timestamp=choice(
                [
                    *[moment(seconds).isoformat()] * 12,
                    aware_ts.isoformat(),
                    str(naive_ts),
                    "soon",
                    None,
                ]
            ),
            device_id=choice(
                [
                    f"DEV-{account_id}",
                    f"DEV{ACCOUNT_IDS.index(account_id) // 3}",
                    " ",
                    None,
                ]
            ),
            **choice(POSITIONS),
            **{name: choice(values) for name, values in COLUMN_VALUES.items()},
        )

    def random_payload() -> str | None:
        row = {
            **random_payment(),
            "transaction_id": choice([choice(ids), choice(ids[:40]) + "m"]),
        }
        field = choice(TRANSACTION_FIELDS)
        well_formed = as_json(
            payment(row["transaction_id"], amount=choice([5, 0.5, math.nan])),
            fee=1.5,
            auth_method="PIN",
        )
        wrong_type = as_json({**row, field: choice([7, "7.5", True])})
        return choice(
            [
                well_formed,
                well_formed,
                as_json(row),
                as_json(row, field),
                wrong_type,
                choice(MALFORMED_PAYLOADS),
            ]
        )

    def random_account_state() -> dict | None:
        return choice(
            [
                None,
                {},
                *(
                    {"segment": name, "opened_on": date(2020, 2, 29)}
                    for name in ("RETAIL", "PREMIUM")
                ),
            ]
        )

    transactions = [random_payment() for _ in range(size)]
    for row in transactions[: size // 4]:
        field = choice(list(COLUMN_VALUES))
        reingested_at = row["ingested_at"] + timedelta(
            seconds=choice([0, 0, 2, 220 * DAY])
        )
        transactions.append(
            {
                **row,
                field: choice([row[field], *COLUMN_VALUES[field]]),
                "ingested_at": reingested_at,
            }
        )
    changes = [
        {
            "change_id": i,
            "account_id": choice(ACCOUNT_IDS) or "ACC77",
            "op": choice("cuuurdU"),
            "ts_ms": int(
                moment(choice(DAY_OFFSETS) * DAY + choice([0, HOUR])).timestamp()
            )
            * 1000,
            "row_after": random_account_state(),
        }
        for i in range(-5, size // 2)
    ]
    feed_records = [
        {
            "record_id": i,
            "feed": choice(["ATM", "POS"]),
            "schema_version": choice(range(5)),
            "payload": random_payload(),
        }
        for i in range(size // 4)
    ]
    offsets = sorted(
        {choice([0, 20_000, 2**32 - 70]) + choice(range(130)) for _ in range(size)}
    )
    tables = {
        "transactions": transactions,
        "raw_messages": [
            *(
                message(
                    n,
                    random_payload(),
                    choice([40, 50, 64]) * DAY + choice(SECOND_OFFSETS),
                    choice([0, 0, 0, 1]),
                )
                for n in offsets
            ),
            message(5, b'{"transaction_id": "\xff"}', partition=2),
        ],
        "channel_feeds": feed_records + feed_records[:9],
        "ledger_entries": [
            {
                "entry_id": i,
                "transaction_id": choice(
                    [*[row["transaction_id"]] * 6, "elsewhere", None]
                ),
                "account_id": "ACC1",
                "amount": choice([100, 1]),
                "currency": choice(["NGN", "NGN", "USD"]),
                "booked_at": row["ingested_at"]
                + timedelta(seconds=choice([-1, HOUR - 1, -HOUR - 1, HOUR, DAY])),
            }
            for i, row in enumerate(transactions[::2])
        ],
        "fraud_labels": [
            {
                "label_id": i,
                "transaction_id": choice(ids),
                "label": choice([0, 0, 1, 2, None]),
                "labelled_at": moment(
                    choice(DAY_OFFSETS) * DAY + choice([12 * HOUR, 12 * HOUR - 1e-6])
                ),
            }
            for i in range(size)
        ],
        "accounts": [
            {"account_id": f"ACC{i}", **(random_account_state() or {})}
            for i in (*range(1, 10), 99)
        ],
        "account_changes": changes + changes[::7],
        "consumer_commits": [
            {
                "commit_id": i,
                "sink": choice(["bronze", "bronze", "Bronze", ""]),
                "msg_partition": choice([0, 0, 1, 9]),
                "next_offset": choice([-4, 0, 10_100, 2**33]),
                "committed_at": moment(
                    choice([39, 40, 50, 64]) * DAY + choice(SECOND_OFFSETS)
                ),
            }
            for i in range(size // 3)
        ],
        "erasure_requests": [
            {"request_id": i, "account_id": account_id}
            for i, account_id in enumerate(["Acc2 ", "ACC3", " ", None] * 2)
        ],
        "merchants": [
            {
                "merchant_id": i,
                "merchant_name": name,
                "merchant_category": choice(["GROCERY", None]),
            }
            for i, name in enumerate(
                [None, " ", "corner shop ", "Corner Shop", "Café Élan"]
            )
        ],
        "places": [
            {
                "place_id": i,
                "city": f"Town {i}",
                "latitude": latitude,
                "longitude": longitude,
            }
            for i, (latitude, longitude) in enumerate(PLACE_COORDINATES)
        ],
        "reader_grants": [
            {
                "grant_id": i,
                "reader": choice(READERS),
                "country": choice(COLUMN_VALUES["location_country"]),
            }
            for i in range(14)
        ],
    }
    # Use each payment's ingestion time as its broker time so these messages interleave with the stored payments.
    for offset, row in enumerate(random_payment() for _ in range(size // 4)):
        raw_message = message(
            offset, row | {"transaction_id": f"live{offset // 2}"}, partition=5
        )
        tables["raw_messages"].append(raw_message | {"broker_time": row["ingested_at"]})
    return tables
