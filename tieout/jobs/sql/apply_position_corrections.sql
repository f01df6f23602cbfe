-- The position history with each lot and date's winning correction applied.
WITH winners AS (
    SELECT DISTINCT ON (lot_id, position_date) *
    FROM position_corrections
    WHERE position_date IS NOT NULL
    ORDER BY lot_id, position_date, issued_at DESC, correction_id DESC
)
SELECT positions.* REPLACE (
    CASE
        WHEN most_recent_ind = 'Y' AND correction_id IS NOT NULL THEN 'N'
        ELSE most_recent_ind
    END AS most_recent_ind
)
FROM positions
LEFT JOIN winners
    ON winners.lot_id = positions.lot_id AND winners.position_date = positions.position_date
UNION ALL BY NAME
SELECT
    * EXCLUDE (correction_id, cancel_ind, issued_at),
    'Y' AS most_recent_ind,
    issued_at AS loaded_at
FROM winners
WHERE cancel_ind IS DISTINCT FROM 'Y'
