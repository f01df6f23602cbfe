-- The unrounded totals that meet per period, portfolio and field.
SELECT
    period,
    portfolio_number,
    coalesce(spelling, financial_field) AS financial_field,
    balance,
    position_total
FROM (
    SELECT period, portfolio_number, financial_field, lower(financial_field), sum(balance)
    FROM $latest_enriched_ledger
    WHERE portfolio_number IS NOT NULL AND financial_field NOT IN $excluded_fields
    GROUP BY ALL
) AS booked (period, portfolio_number, spelling, financial_field, balance)
FULL JOIN $measures_to_fields USING (period, portfolio_number, financial_field)
