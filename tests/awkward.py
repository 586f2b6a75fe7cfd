"""Small edge-case tables with frequent nulls, duplicates, ties, late rows and extreme values.

All data is synthetic, including the deliberately malformed file lines.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from slotwise.dataset import TABLE_SCHEMAS
from tests.builders import (
    PAYS_HEADER,
    DeliveryFile,
    make_archive_rows,
    make_arrow_table,
    make_event,
    make_json_line,
    nov,
    make_payment,
)

USERS = [1, 1, 2, 3, 4, -5, 2**63 - 1, None]
OFFERS = [
    "a",
    "a",
    "a",
    "A",
    "a ",
    "",
    "null",
    "café",
    "café",
    "～",
    "\U0001f381",
    None,
]
POSITIONS = [0, 0, 0, 1, 3, -1, 99, None]
TOTALS = [
    "10.00",
    "10.00",
    "0.00",
    "-10.00",
    "0.99",
    "1.00",
    "8.00",
    "1234567.89",
    None,
]
LOAD_LAG_DAYS = [1, 1, 1, 1, 1, 1, 0, 2, 7, 8, 20]
INVALID_DATES = [None, date(1970, 1, 1), date(2037, 12, 31)]


def _dates(rng: random.Random) -> tuple[date | None, date]:
    day = nov(rng.randint(-12, 37))
    load_day = min(day + timedelta(days=rng.choice(LOAD_LAG_DAYS)), nov(38))
    return rng.choice(INVALID_DATES) if rng.random() < 0.03 else day, load_day


def _random_impression(rng: random.Random) -> tuple:
    return rng.choice(USERS), rng.choice(OFFERS), rng.choice(POSITIONS), *_dates(rng)


def _random_payment(rng: random.Random) -> tuple:
    return rng.choice(USERS), rng.choice(OFFERS), rng.choice(TOTALS), *_dates(rng)


def _files(rng: random.Random) -> list[DeliveryFile]:
    def make_json_lines(count: int, **extra_fields: object) -> list[str]:
        return [
            make_json_line(*_random_impression(rng)[:4], **extra_fields)
            for _ in range(count)
        ]

    def make_csv_lines(count: int) -> list[str]:
        records = [
            (day, total, user, offer)
            for user, offer, total, day, _ in (
                _random_payment(rng) for _ in range(count)
            )
        ]
        return [
            ",".join("" if value is None else str(value) for value in record)
            for record in records
        ]

    return [
        DeliveryFile(
            "prints",
            "1/prints.json",
            [*make_json_lines(300), "", *make_json_lines(5, app=None)],
            nov(2),
        ),
        DeliveryFile("prints", "2/prints.json", make_json_lines(20), nov(10)),
        DeliveryFile(
            "prints",
            "2/prints.json",
            [*make_json_lines(20, app={"build": 1}), '{"day":'],
            nov(20),
        ),
        DeliveryFile("prints", "3/prints.json", [], nov(11)),
        DeliveryFile("prints", "3/prints.json", make_json_lines(20), nov(21)),
        DeliveryFile("taps", "1/taps.json", [*make_json_lines(10), "[]"], nov(3)),
        DeliveryFile("taps", "1/taps.json", make_json_lines(300), nov(3)),
        DeliveryFile(
            "pays", "1/pays.csv", ["  ", PAYS_HEADER, *make_csv_lines(200)], nov(4)
        ),
        DeliveryFile(
            "pays",
            "2/pays.csv",
            [PAYS_HEADER, *make_csv_lines(5), PAYS_HEADER],
            nov(17),
        ),
        DeliveryFile("pays", "3/pays.csv", make_csv_lines(5), nov(18)),
        DeliveryFile(
            "pays", "4/pays.csv", ["total,pay_date,user_id,value_prop"], nov(18)
        ),
        DeliveryFile("pays", "5/pays.csv", [PAYS_HEADER], nov(19)),
        DeliveryFile(
            "prints", "1/prints.json", make_json_lines(20, tags=[]), nov(25), "dev"
        ),
        DeliveryFile(
            "pays",
            "6/pays.csv",
            [PAYS_HEADER, "2020-11-29,1,1,a", ",2,,a", "2020-11-30,3,2,a"],
            nov(31),
        ),
        DeliveryFile(
            "pays", "6/pays.csv", [PAYS_HEADER, "2020-11-29,1,1,a", "cut off"], nov(33)
        ),
        DeliveryFile("pays", "6/pays.csv", [PAYS_HEADER, "2020-11-30,4,2,a"], nov(34)),
        DeliveryFile("refunds", "1/pays.csv", ["not one of the sources"], nov(26)),
    ]


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(11)
    hot_key = (1, "a", 0, nov(25))
    reloads = [
        (nov(2), nov(33)),
        (nov(17), nov(33)),
        (nov(17), nov(35)),
        (nov(60), nov(34)),
        (None, nov(34)),
    ]
    listing, lines = make_archive_rows(_files(rng))
    tables = {
        "prints": [
            *(make_event(*_random_impression(rng)) for _ in range(1200)),
            *[make_event(*hot_key)] * 600,
            *(make_event(user, "a", 0, nov(user % 40)) for user in range(100, 140)),
            (nov(26), None, 2, nov(27)),
        ],
        "taps": [
            *(make_event(*_random_impression(rng)) for _ in range(900)),
            *[make_event(*hot_key)] * 3,
            make_event(110, "a", 0, nov(30)),
            (nov(26), None, 2, nov(27)),
        ],
        "pays": [
            *(make_payment(*_random_payment(rng)) for _ in range(700)),
            *[make_payment(1, "a", "5.00", nov(25))] * 300,
        ],
        "tap_reloads": [
            make_event(*_random_impression(rng)[:3], *reload)
            for reload in reloads
            for _ in range(25)
        ],
        "experiment_users": [
            (user, user in (3, -5, 9)) for user in (1, 2, 3, -5, 8, 9)
        ],
        "holdout_pays": [make_payment(*_random_payment(rng)) for _ in range(60)],
        "source_files": listing,
        "source_lines": [*lines, (999, 1, "a line of a file that is not listed")],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
