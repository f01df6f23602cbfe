-- Each live lot once per reconciled field, with that field's measure as its value.
SELECT
    position_date AS period,
    portfolio_number,
    lot_id,
    field,
    label,
    CASE measure
        WHEN 'book_value' THEN book_value
        WHEN 'accrued_income' THEN accrued_income
        ELSE unrealized_gain_loss
    END AS value
FROM $live_positions, $reconciled_fields
