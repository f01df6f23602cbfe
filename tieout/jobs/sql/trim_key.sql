-- Each positions row with its trimmed portfolio number.
SELECT lot_id, position_date, portfolio_number, trim(portfolio_number, ' ') AS matched_as
FROM positions
