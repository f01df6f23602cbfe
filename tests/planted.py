"""Build test books from individual ledger lines and lots. All names and amounts are synthetic."""

from datetime import date, timedelta

from tests.small_tables import LOADED_AT

BEFORE = date(2024, 1, 31)
CLOSE = date(2024, 2, 29)
AFTER = date(2024, 3, 31)
ACCOUNTS = [
    ("1", None, "Book Value"),
    ("2", None, None),
    ("3", None, "Book Value "),
    ("4", None, "Fees"),
]


class BooksBuilder:
    """Builder for test input tables. By default, a portfolio maps to a product of the same name."""

    def __init__(self):
        self.tables = {
            "ledger": [],
            "positions": [],
            "portfolios": [],
            "accounts": [*ACCOUNTS],
        }

    def portfolio(self, name, lines=(), lots=()):
        self.co_owner(name, name, lots)
        for amount in lines:
            self.line(name, amount)

    def co_owner(self, name, product, lots=()):
        self.tables["portfolios"].append((name, product, None))
        for amount in lots:
            self.lot(name, amount)

    def line(
        self, product, amount, account="1", run_id=2, period=CLOSE, loaded_at=LOADED_AT
    ):
        self.tables["ledger"].append(
            (period, run_id, account, product, amount, loaded_at)
        )

    def lot(
        self, portfolio, amount, lot_id=None, flag="Y", period=CLOSE, loaded_at=None
    ):
        """Add a lot with both book values set to ``amount``. Default load times increase per lot."""
        count = len(self.tables["positions"])
        values = (portfolio, "USD", amount, amount, None, None)
        loaded_at = loaded_at or LOADED_AT + timedelta(seconds=count)
        self.tables["positions"].append(
            (period, flag, *values, lot_id or -count, loaded_at)
        )
