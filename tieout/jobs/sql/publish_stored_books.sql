-- The control totals of all published reports, over the rows loaded before the cutoff and over all.
WITH early_ledger AS (FROM ledger WHERE loaded_at < TIMESTAMPTZ '2024-03-10 00:00:00+00'),
early_positions AS (FROM positions WHERE loaded_at < TIMESTAMPTZ '2024-03-10 00:00:00+00')
SELECT 1 AS stage, *
FROM (
    WITH ledger AS (FROM early_ledger), positions AS (FROM early_positions)
    FROM $report_controls
)
UNION ALL
SELECT 2, * FROM $report_controls
