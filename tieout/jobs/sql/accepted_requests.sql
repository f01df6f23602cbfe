-- The drill-down requests that pass all checks, with their period and run.
SELECT * FROM requests JOIN $resolve_runs USING (request_id) WHERE status = 'OK'
