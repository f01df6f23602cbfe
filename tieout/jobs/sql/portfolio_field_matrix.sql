-- Each portfolio's latest-run ledger with a column per field.
SELECT
    period,
    portfolio_number,
    sum(if(financial_field = 'Book Value', amount, 0)) AS book_value,
    sum(if(financial_field = 'Accrued Interest - Income', amount, 0)) AS accrued_income,
    sum(if(financial_field = 'Accrued Interest - Asset', amount, 0)) AS accrued_asset,
    sum(if(financial_field = 'Unrealized Gain/Loss - Income', amount, 0)) AS unrealized_income,
    sum(if(financial_field = 'Unrealized Gain/Loss - Asset', amount, 0)) AS unrealized_asset,
    sum(if(financial_field = 'Interest Income', amount, 0)) AS interest_income,
    sum(if(financial_field = 'Realized Gain/Loss', amount, 0)) AS realized_gain_loss,
    sum(if(financial_field = 'Cash', amount, 0)) AS cash,
    sum(amount) - book_value - accrued_income - accrued_asset - unrealized_income
        - unrealized_asset - interest_income - realized_gain_loss - cash AS other_fields,
    accrued_income + accrued_asset AS accrued_net,
    unrealized_income + unrealized_asset AS unrealized_net
FROM (SELECT *, coalesce(balance, 0) AS amount FROM $latest_enriched_ledger)
WHERE portfolio_number IS NOT NULL
GROUP BY period, portfolio_number
