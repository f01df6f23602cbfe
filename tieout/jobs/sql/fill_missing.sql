-- Each positions row with its missing currency and accrual filled in.
SELECT
    lot_id,
    position_date,
    portfolio_number,
    coalesce(currency, '') AS currency,
    coalesce(accrued_income, 0) AS accrued_income
FROM positions
