-- The outcome of every request, with the size and total of its answer.
WITH accepted AS $accepted_requests,
answers (request_id, amount) AS (
    SELECT request_id, difference::DECIMAL(38, 4)
    FROM accepted
    JOIN $portfolio_reconciliation_history USING (period)
    WHERE accepted.portfolio_number IS NULL
    UNION ALL
    SELECT request_id, difference::DECIMAL(38, 4) FROM $answer_field_requests
    UNION ALL
    SELECT request_id, balance
    FROM accepted
    JOIN $latest_enriched_ledger USING (period, portfolio_number, financial_field)
)
SELECT
    request_id,
    drill_level,
    period,
    status,
    reason,
    CASE WHEN status = 'OK' THEN coalesce(row_count, 0) END AS answer_rows,
    CASE WHEN status = 'OK' THEN coalesce(total, 0) END AS answer_total
FROM $resolve_runs
JOIN $route_requests USING (request_id)
LEFT JOIN (
    SELECT request_id, count(*) AS row_count, sum(amount) AS total FROM answers GROUP BY ALL
) USING (request_id)
