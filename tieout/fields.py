"""The financial fields of the chart of accounts, and how they map to holdings measures."""

# Maps each reconciled field to the holdings measure that it is compared with.
FIELD_MEASURES = {
    "Book Value": "book_value",
    "Accrued Interest - Income": "accrued_income",
    "Accrued Interest - Asset": "accrued_income",
    "Unrealized Gain/Loss - Income": "unrealized_gain_loss",
    "Unrealized Gain/Loss - Asset": "unrealized_gain_loss",
}
RECONCILED_FIELDS = tuple(FIELD_MEASURES)

# Fields that have no counterpart in the holdings and are excluded from the comparisons.
EXCLUDED_FIELDS = ("Interest Income", "Realized Gain/Loss", "Cash")

# The amount columns of a lot. The field comparison and the summary use different book values.
MEASURES = ("book_value", "ifrs_book_value", "accrued_income", "unrealized_gain_loss")
COMPARED_MEASURES = ("book_value", "accrued_income", "unrealized_gain_loss")
SUMMARY_MEASURES = ("ifrs_book_value", "accrued_income", "unrealized_gain_loss")
