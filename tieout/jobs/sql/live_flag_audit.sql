-- Lots and dates whose live flag cannot be trusted.
SELECT
    lot_id,
    position_date,
    CASE
        WHEN count(*) FILTER (most_recent_ind = 'Y') > 1 THEN 'several_live'
        WHEN bool_or(coalesce(most_recent_ind NOT IN ('Y', 'N'), true)) THEN 'odd_flag'
        WHEN bool_and(most_recent_ind = 'N') THEN 'none_live'
        WHEN max(loaded_at) > max(loaded_at) FILTER (most_recent_ind = 'Y') THEN 'stale_live'
    END AS issue,
    count(*) AS version_count,
    count(*) FILTER (most_recent_ind = 'Y') AS live_count,
    max(loaded_at) AS newest_loaded_at
FROM positions
WHERE position_date IS NOT NULL
GROUP BY lot_id, position_date
HAVING issue IS NOT NULL
