-- Every portfolio's signed total over all runs of one period.
SELECT portfolio_number, portfolio_description, sum(balance) AS total_value
FROM ledger
JOIN portfolios USING (major_product)
WHERE period = DATE '2024-02-29'
GROUP BY ALL
