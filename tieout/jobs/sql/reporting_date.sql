-- Each positions row's age on the reporting date.
SELECT lot_id, position_date, portfolio_number, (DATE '2024-06-29' - position_date)::INT AS days_old
FROM positions
