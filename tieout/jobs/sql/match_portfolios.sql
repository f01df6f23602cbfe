-- Each listed portfolio with the holdings totals of the same trimmed number.
SELECT listed.portfolio_number, held.* EXCLUDE (portfolio_number)
FROM $listed_portfolios AS listed
LEFT JOIN $currency_totals AS held
    ON trim(held.portfolio_number, ' ') = trim(listed.portfolio_number, ' ')
