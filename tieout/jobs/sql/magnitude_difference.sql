-- By how much each lot's two book values differ in size.
SELECT
    lot_id,
    position_date,
    portfolio_number,
    round(coalesce(abs(book_value), 0)::DECIMAL(38, 4) - coalesce(abs(ifrs_book_value), 0), 2)
        AS basis_difference
FROM positions
