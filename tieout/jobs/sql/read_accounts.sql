-- The chart of accounts with the number of ledger lines of each row.
SELECT
    *,
    (SELECT count(*) FROM ledger WHERE ledger.account_number = chart.account_number) AS line_count
FROM accounts AS chart
