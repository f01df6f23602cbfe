-- The summary's measures per date, portfolio and currency.
SELECT
    position_date,
    portfolio_number,
    currency,
    coalesce(sum(COLUMNS('ifrs_book_value|accrued_income|unrealized_gain_loss')), 0)
FROM $live_positions
GROUP BY position_date, portfolio_number, currency
