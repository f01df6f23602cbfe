-- The summary history from the rows loaded before a moment, each lot's newest rows being live.
WITH known_lines AS (
    SELECT * FROM ledger WHERE loaded_at < TIMESTAMPTZ '2024-03-10 00:00:00+00'
),
known_lots AS (
    SELECT * REPLACE ('Y' AS most_recent_ind)
    FROM positions
    WHERE loaded_at < TIMESTAMPTZ '2024-03-10 00:00:00+00'
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY lot_id, position_date)
)
SELECT *
FROM (
    WITH ledger AS (FROM known_lines), positions AS (FROM known_lots)
    SELECT * FROM $portfolio_reconciliation_history
)
