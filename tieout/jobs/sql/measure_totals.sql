-- Each measure's live total per date.
SELECT position_date, coalesce(sum(COLUMNS('book_value|accrued_income|unrealized_gain_loss')), 0)
FROM $live_positions
GROUP BY position_date
