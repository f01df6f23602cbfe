-- The lines for each distinct account and date asked for.
SELECT period, request_count, account_number, account_description, balance AS value
FROM (
    SELECT period, account_number, count(*) AS request_count
    FROM account_requests
    JOIN $validate_dates USING (request_id)
    GROUP BY ALL
)
JOIN ledger USING (period, account_number)
JOIN accounts USING (account_number)
