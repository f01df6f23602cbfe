-- Each run's lines, split wherever more than 30 minutes pass between two of them.
SELECT
    period,
    run_id,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    count(*) AS line_count,
    coalesce(sum(balance), 0) AS total_balance
FROM (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER in_order AS wave
    FROM (
        SELECT *, epoch_us(loaded_at) - lag(epoch_us(loaded_at)) OVER in_order AS pause
        FROM ledger
        WHERE period IS NOT NULL AND run_id IS NOT NULL
        WINDOW in_order AS (PARTITION BY period, run_id ORDER BY loaded_at)
    )
    WINDOW in_order AS (PARTITION BY period, run_id ORDER BY loaded_at)
)
GROUP BY period, run_id, wave
