-- Live holdings that the summary never shows.
SELECT
    position_date,
    holder AS portfolio_number,
    CASE
        WHEN (position_date IN (SELECT period FROM $latest_runs)) IS NOT TRUE THEN 'no_run'
        WHEN (holder IN $listed_portfolios) IS NOT TRUE THEN if(
            trim(holder, ' ') IN (SELECT trim(portfolio_number, ' ') FROM portfolios),
            'padded_key',
            'unlisted'
        )
        WHEN NOT EXISTS (
            FROM $portfolio_reconciliation_history AS shown
            WHERE shown.period = position_date
                AND trim(shown.portfolio_number, ' ') = trim(holder, ' ')
        ) THEN 'no_ledger_lines'
    END AS cause,
    row_count,
    ifrs_book_total
FROM (
    SELECT
        position_date,
        portfolio_number AS holder,
        count(*) AS row_count,
        coalesce(sum(ifrs_book_value), 0) AS ifrs_book_total
    FROM $live_positions
    GROUP BY ALL
)
WHERE cause IS NOT NULL
