-- The holdings totals in portfolio order.
SELECT * FROM $currency_totals ORDER BY portfolio_number NULLS LAST
