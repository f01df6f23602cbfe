-- The lines for each distinct line-level question.
SELECT questions.*, account_number, account_description, balance AS value
FROM (
    SELECT period, portfolio_number, financial_field, count(*) AS request_count
    FROM $accepted_requests
    GROUP BY ALL
) AS questions
JOIN $latest_enriched_ledger USING (period, portfolio_number, financial_field)
