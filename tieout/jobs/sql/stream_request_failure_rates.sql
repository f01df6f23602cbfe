-- Failed and repaired dates per UTC hour.
SELECT
    time_bucket(INTERVAL 1 HOUR, requested_at) AS hour_start,
    count(*) AS request_count,
    count(reason) AS failed_count,
    count(*) FILTER (period::VARCHAR <> requests.date_text) AS repaired_count,
    failed_count / request_count AS failure_rate
FROM requests
JOIN $normalize_periods USING (request_id)
GROUP BY 1
