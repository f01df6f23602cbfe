-- The summary history, marking the periods that rows from the cutoff on have touched.
SELECT
    *,
    period IN (
        SELECT period
        FROM (
            SELECT period, loaded_at FROM ledger
            UNION ALL
            SELECT position_date, loaded_at FROM positions
        )
        WHERE period IS NOT NULL AND loaded_at >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
    ) AS refreshed
FROM $portfolio_reconciliation_history
