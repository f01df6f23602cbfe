-- Each measure's live total per date, portfolio and currency.
SELECT
    position_date,
    portfolio_number,
    currency,
    measure,
    coalesce(sum(amount), 0) AS measure_total,
    count(amount) AS filled_count
FROM $live_positions
UNPIVOT INCLUDE NULLS (
    amount FOR measure IN (book_value, ifrs_book_value, accrued_income, unrealized_gain_loss)
)
GROUP BY ALL
