"""Root causes that can be assigned to a break, and the team responsible for each."""

from dataclasses import dataclass
from decimal import Decimal

LEDGER_TEAM = "ledger accounting"
HOLDINGS_TEAM = "investment operations"
MAPPING_TEAM = "master data"
LOADING_TEAM = "data engineering"


@dataclass(frozen=True)
class Cause:
    """A root cause's category and owning team.

    If ``adds_up`` is set, the findings are definite data errors, so their fixes are tested together.
    Other findings are single-row hypotheses, kept only if that row alone closes the gap.
    """

    category: str
    team: str
    adds_up: bool = False


# In priority order: ties between equally supported causes go to the first listed.
CAUSES = {
    "rounding": Cause("rounding", LEDGER_TEAM),
    "shared_product": Cause("mapping", MAPPING_TEAM),
    "misspelled_field": Cause("mapping", MAPPING_TEAM),
    "field_without_holdings": Cause("mapping", MAPPING_TEAM),
    "repeated_mapping": Cause("mapping", MAPPING_TEAM, adds_up=True),
    "doubled_line": Cause("doubled_row", LOADING_TEAM, adds_up=True),
    "doubled_lot": Cause("doubled_row", HOLDINGS_TEAM, adds_up=True),
    "lost_live_flag": Cause("missing_row", HOLDINGS_TEAM, adds_up=True),
    "mistyped_portfolio": Cause("wrong_portfolio", HOLDINGS_TEAM, adds_up=True),
    "posted_to_other_portfolio": Cause("wrong_portfolio", LEDGER_TEAM),
    "mistyped_product": Cause("mapping", LEDGER_TEAM),
    "unclassified_account": Cause("mapping", MAPPING_TEAM),
    "line_without_run": Cause("missing_row", LOADING_TEAM),
    "restated_lot": Cause("timing", HOLDINGS_TEAM),
    "unbooked_lot": Cause("timing", LEDGER_TEAM),
    "wrong_sign": Cause("wrong_amount", LEDGER_TEAM),
    "decimal_slip": Cause("wrong_amount", LEDGER_TEAM),
    "unsupported_line": Cause("wrong_amount", LEDGER_TEAM),
    "broken_by_reload": Cause("reload", LOADING_TEAM),
    "missing_balance": Cause("wrong_amount", LOADING_TEAM),
    "missing_lot": Cause("missing_row", HOLDINGS_TEAM),
    "nothing_booked": Cause("missing_row", LEDGER_TEAM),
    "nothing_held": Cause("missing_row", HOLDINGS_TEAM),
    "standing_adjustment": Cause("wrong_amount", LEDGER_TEAM),
    "unexplained": Cause("unexplained", LEDGER_TEAM),
}

# Ledger lines are rounded to cents and holdings are not, which leaves gaps up to this size.
TOLERANCE = Decimal("0.05")

# Significance level: reject a match whose probability of occurring by chance exceeds this.
SIGNIFICANCE = 0.01
