-- The live holdings totals once all corrections have arrived.
SELECT
    position_date,
    portfolio_number,
    currency,
    count(*) AS row_count,
    coalesce(sum(book_value), 0) AS book_value,
    coalesce(sum(ifrs_book_value), 0) AS ifrs_book_value,
    coalesce(sum(accrued_income), 0) AS accrued_income,
    coalesce(sum(unrealized_gain_loss), 0) AS unrealized_gain_loss
FROM $apply_position_corrections
WHERE most_recent_ind = 'Y' AND position_date IS NOT NULL
GROUP BY ALL
