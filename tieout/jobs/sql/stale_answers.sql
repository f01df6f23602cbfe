-- The requests made before their period's latest run was fully loaded.
SELECT
    request_id,
    period,
    max(loads.run_id) FILTER (loaded_at <= requested_at) AS seen_run_id,
    calls.run_id AS latest_run_id,
    CASE
        WHEN seen_run_id IS NULL THEN 'no_run_yet'
        WHEN seen_run_id < latest_run_id THEN 'superseded'
        ELSE 'incomplete_run'
    END AS staleness,
    (sum(lines) FILTER (loaded_at > requested_at AND loads.run_id = calls.run_id))::BIGINT
        AS unseen_lines
FROM $accepted_requests AS calls
JOIN (SELECT period, run_id, loaded_at, count(*) AS lines FROM ledger GROUP BY ALL) AS loads
    USING (period)
GROUP BY request_id, period, calls.run_id
HAVING unseen_lines > 0
