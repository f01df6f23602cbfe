-- Every request, checked and routed.
SELECT request_id, drill_level, period, run_id, status, reason
FROM $resolve_runs
JOIN $route_requests USING (request_id)
