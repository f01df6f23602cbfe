"""Random input tables built from a few edge-case values, mixing nulls, duplicates and near matches.

All values, including the malformed text, are synthetic test data.
"""

from datetime import date, timedelta
from random import Random

from tests.support import parse_utc_timestamp
from tieout.fields import EXCLUDED_FIELDS, RECONCILED_FIELDS

EDGE_CASE_DATES = [
    None,
    *map(date.fromisoformat, ["1582-10-10", "2023-07-31", "2023-08-31", "2023-09-30"]),
    *map(date.fromisoformat, ["2023-11-15", "2023-11-30", "2023-12-31", "2024-01-31"]),
    *map(date.fromisoformat, ["2024-02-29", "2024-02-29", "2024-04-15"]),
]
DATE_WITHOUT_RUN = date(2024, 4, 15)
DATE_WITHOUT_LEDGER = date(2023, 10, 31)

FIELDS = [
    *RECONCILED_FIELDS,
    *EXCLUDED_FIELDS,
    "BOOK VALUE",
    "book value",
    "Book Value ",
]
FIELDS += ["CASH", "Fees", "FEES", "Gebühren Ü", "", None]
ACCOUNTS = ["0011000010", *[f"00{number}" for number in range(1, len(FIELDS))]]
UNMAPPED_ACCOUNTS = ["11000010", " 001", "--", "", None]
PRODUCTS = ["MP1", "MP2", "MP3", "MP4", "PF2", "", None]
UNMAPPED_PRODUCTS = ["mp-1", "MP9", "0MP2"]
PORTFOLIOS = [
    "PF0000001",
    "PF2",
    "PF2 ",
    " PF3",
    "PF'4",
    "PF5",
    "～",
    "\U0001f4b6",
    "",
    None,
]
UNMAPPED_PORTFOLIOS = [
    "PF3",
    "PF0000001 ",
    "PF0000001\t",
    "PF5 ",
    "pf5",
    "PF-NONE",
    " ",
]
CURRENCIES = ["USD", "USD", "EUR", "usd", "", None]
AMOUNTS = [
    "10",
    "-10",
    "10",
    "20",
    "-20",
    "30",
    "10.005",
    "-10.005",
    "9.9901",
    "0.005",
    "0",
    None,
]
HUGE_AMOUNTS = ["99999999999999.9999", "-99999999999999.9999", "90071992547409.93"]

CUTOFFS = [
    parse_utc_timestamp("2024-03-10 00:00"),
    parse_utc_timestamp("2024-03-20 00:00"),
]
LOAD_TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (-600, -60, -30, 0, 30, 59, 330, 345, 390)
]
MICROSECOND_OFFSETS = [timedelta(microseconds=micros) for micros in (-1, 0, 0, 1)]

DATE_STRINGS = [str(day) for day in EDGE_CASE_DATES if day] * 3 + [
    *[
        None,
        "",
        " 2024-02-29",
        "2024-02-29\n",
        "２０２４-02-29",
        "29-02-2024",
        "2024-2-9",
    ],
    *[
        "2024-02-28",
        "2024-02-30",
        "2023-11-99",
        "2024-13-01",
        "2024-00-10",
        "2024-02-00",
    ],
    *[
        "0000-01-01",
        "0000-13-00",
        "0001-01-01",
        "1900-02-29",
        "2024-06-29",
        "9999-12-99",
    ],
]
EXTRACT_FIELDS = (
    ["2024-05-31"] * 8
    + ["", "2024-02-30", "0000-01-01", "0001-01-01", "2024-5-31", "period"],
    ["7"] * 8 + ["", "007", "-7", "9" * 18, "9" * 19, "７", "7\n"],
    ["001", "", ' "001" '],
    ["MP1", "", "MP|1", "MP1 ", "MP2", "MP3"],
    [
        "1.5",
        "-0",
        "",
        "1.",
        ".5",
        "1.23456",
        "5-",
        "1e3",
        "1,000",
        "2\n",
        "9" * 15,
        *HUGE_AMOUNTS,
    ],
)


def generate_edge_case_tables(seed):
    """Generate rows for all eight input tables, deterministically for a given seed."""
    rng = Random(seed)
    choice = rng.choice

    def random_amount():
        return choice(HUGE_AMOUNTS if rng.random() < 0.01 else AMOUNTS)

    def random_timestamp():
        return choice(CUTOFFS) + choice(LOAD_TIME_OFFSETS) + choice(MICROSECOND_OFFSETS)

    def random_ledger_row():
        period = choice(EDGE_CASE_DATES)
        run_id = (
            None
            if period == DATE_WITHOUT_RUN
            else choice([None, -1, 9, 10, 10, 10, 10])
        )
        account = choice(ACCOUNTS[:5] * 4 + ACCOUNTS + UNMAPPED_ACCOUNTS)
        return (
            period,
            run_id,
            account,
            choice(PRODUCTS * 3 + UNMAPPED_PRODUCTS),
            random_amount(),
            random_timestamp(),
        )

    def random_lot_values():
        portfolio = choice(PORTFOLIOS * 3 + UNMAPPED_PORTFOLIOS)
        return (
            portfolio,
            choice(CURRENCIES),
            random_amount(),
            random_amount(),
            random_amount(),
            random_amount(),
        )

    def random_position_row():
        day = choice([*EDGE_CASE_DATES, DATE_WITHOUT_LEDGER])
        flag = choice(["Y"] * 9 + ["N", "N", "y", "Y ", None])
        return day, flag, *random_lot_values(), rng.randrange(25), random_timestamp()

    def random_correction_row(correction_id):
        lot_key = rng.randrange(5, 30), choice(
            EDGE_CASE_DATES[:1] + EDGE_CASE_DATES[6:]
        )
        return (
            correction_id,
            *lot_key,
            choice(["Y", "N", "N", "y", None]),
            *random_lot_values(),
            choice(CUTOFFS),
        )

    def random_extract_line():
        return choice([None, "", "a|b", *["|".join(map(choice, EXTRACT_FIELDS))] * 20])

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    labels = ["Core", 'Say "cash",\nplease', "", None]
    account_fields = zip(ACCOUNTS, FIELDS, strict=True)
    accounts = [(account, choice(labels), field) for account, field in account_fields]
    accounts += [
        (choice([*ACCOUNTS, None]), choice(labels), choice(FIELDS)) for _ in range(4)
    ]
    portfolios = [("PF0000001", "MP1", "Core")]
    portfolios += [
        (portfolio, choice(PRODUCTS), choice(labels))
        for portfolio in PORTFOLIOS + PORTFOLIOS[:3]
    ]
    requested_portfolios = PORTFOLIOS + UNMAPPED_PORTFOLIOS + [None, "PF0000001"]
    return {
        "ledger": with_duplicates([random_ledger_row() for _ in range(900)]),
        "positions": with_duplicates([random_position_row() for _ in range(350)]),
        "accounts": with_duplicates(accounts),
        "portfolios": with_duplicates(portfolios),
        "position_corrections": with_duplicates(
            [random_correction_row(i) for i in range(100)]
        ),
        "requests": [
            (
                i,
                choice(requested_portfolios),
                choice(DATE_STRINGS),
                choice([None, choice(FIELDS)]),
                random_timestamp(),
            )
            for i in range(300)
        ],
        "account_requests": [
            (
                i,
                choice(ACCOUNTS + UNMAPPED_ACCOUNTS + ["00%"]),
                choice(DATE_STRINGS),
                random_timestamp(),
            )
            for i in range(150)
        ],
        "ledger_extract": [
            (i, f"file-{i % 3}", random_extract_line()) for i in range(200)
        ],
    }
