-- Live holdings loaded after the first line of their period's latest run.
SELECT
    period,
    run_id,
    closed_at,
    portfolio_number,
    count(*) AS row_count,
    count(*) FILTER (loaded_at > closed_at) AS late_count,
    coalesce(sum(book_value) FILTER (loaded_at > closed_at), 0) AS late_book_value,
    max(loaded_at) AS last_loaded_at
FROM $live_positions
JOIN (SELECT period, run_id, first_loaded_at AS closed_at FROM $run_inventory WHERE is_latest)
    ON period = position_date
GROUP BY ALL
HAVING late_count > 0
