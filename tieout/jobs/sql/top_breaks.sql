-- Each period's 25 largest breaks.
SELECT
    period,
    row_number() OVER (
        PARTITION BY period ORDER BY abs(difference) DESC, portfolio_number, financial_field
    )::INT AS break_rank,
    * EXCLUDE (period)
FROM $field_breaks
QUALIFY break_rank <= 25
