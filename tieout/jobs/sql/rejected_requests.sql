-- The failed calls of both logs.
SELECT 'requests' AS source_table, request_id, date_text, status, reason
FROM requests
JOIN $resolve_runs USING (request_id)
WHERE status = 'FAILED'
UNION ALL
SELECT 'account_requests', request_id, date_text, status, reason
FROM $validate_dates
WHERE status = 'FAILED'
