"""Input tables small enough to reconcile by hand. All names and amounts are synthetic."""

from datetime import date

from tests.support import parse_utc_timestamp

PERIOD = date(2023, 10, 1)
MONTH_END = date(2023, 10, 31)
TODAY = date(2024, 6, 29)
LOADED_AT = parse_utc_timestamp("2023-11-02 06:00")

SMALL_TABLES = {
    "accounts": [
        ("1000", "Bonds", "Book Value"),
        ("1010", "Loans", "Book Value"),
        ("1100", "Interest receivable", "Accrued Interest - Asset"),
        ("4100", "Accrual income", "Accrued Interest - Income"),
        ("1200", "Valuation allowance", "Unrealized Gain/Loss - Asset"),
        ("1900", "Bank", "Cash"),
        ("5000", "Custody fees", "Fees"),
        ("9000", "Suspense", None),
    ],
    "portfolios": [
        ("Portfolio123", "MP1", "Core"),
        ("Portfolio456", "MP2", "Credit"),
        ("Portfolio789", "MP3", "Closed"),
        ("Portfolio900", "MP2", "Mirror"),
    ],
    "ledger": [
        (PERIOD, 1, "1000", "MP1", 900, LOADED_AT),
        (PERIOD, 1, "1000", "MP3", 70, LOADED_AT),
        (PERIOD, 2, "1000", "MP1", "1000.005", LOADED_AT),
        (PERIOD, 2, "1010", "MP1", -200, LOADED_AT),
        (PERIOD, 2, "1100", "MP1", 30, LOADED_AT),
        (PERIOD, 2, "4100", "MP1", -30, LOADED_AT),
        (PERIOD, 2, "1200", "MP1", -12, LOADED_AT),
        (PERIOD, 2, "1900", "MP1", 55, LOADED_AT),
        (PERIOD, 2, "5000", "MP1", 7, LOADED_AT),
        (PERIOD, 2, "9000", "MP1", 3, LOADED_AT),
        (PERIOD, 2, "7777", "MP1", 1, LOADED_AT),
        (PERIOD, 2, "1000", "MP2", 500, LOADED_AT),
        (MONTH_END, 1, "1000", "MP1", 1100, LOADED_AT),
    ],
    "positions": [
        (PERIOD, "Y", "Portfolio123", "USD", 700, 690, 30, -10, 1, LOADED_AT),
        (PERIOD, "Y", "Portfolio123", "EUR", 100, 95, None, None, 2, LOADED_AT),
        (PERIOD, "N", "Portfolio123", "USD", 999, 999, 999, 999, 1, LOADED_AT),
        (PERIOD, "Y", "Portfolio456 ", "USD", 480, 480, 0, 0, 3, LOADED_AT),
        (PERIOD, "Y", "Portfolio789", "USD", 70, 70, 0, 0, 4, LOADED_AT),
        (PERIOD, "Y", "Unlisted", "USD", 5, 5, 0, 0, 5, LOADED_AT),
    ],
}
